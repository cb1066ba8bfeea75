"""Team performance: clutch totals, side dominance, lineups and spike control."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clutchspark.functions.numeric import (fraction, half_up_sql, int_div, int_div_sql,
                                           ratio_half_up)
from clutchspark.functions.text import SUMMARY_STAGE, sorted_join
from clutchspark.operators.ranking import top_n
from clutchspark.operators.reshape import unpivot_sides

EVENT_KEYS = ["tournament", "stage", "map", "team"]


def team_clutch_totals(kills_stats: DataFrame) -> DataFrame:
    """Clutch rounds won (1v1 to 1v3) per team; a row with a blank cell adds nothing."""
    return (kills_stats.groupBy("team")
            .agg(F.sum(F.col("_1v1") + F.col("_1v2") + F.col("_1v3")).cast("long")
                 .alias("clutch_numbers")))


TEAM_CLUTCH_TOTALS_SQL = """
SELECT team, CAST(sum(_1v1 + _1v2 + _1v3) AS BIGINT) AS clutch_numbers
FROM kills_stats GROUP BY team
"""


def side_dominance(maps_scores: DataFrame) -> DataFrame:
    """Per map and side, the team(s) with the best round win rate on that side.

    Teams are ranked on the unrounded rate; the reported rate is 100 x rate
    rounded half up to 2 places.
    """
    sums = (unpivot_sides(maps_scores).groupBy("map", "team", "side")
            .agg(F.sum("rounds_won").alias("won"), F.sum("rounds_played").alias("played"))
            .withColumn("rate", fraction("won", "played")))
    best = top_n(sums, ["map", "side"], [F.desc("rate")], 1)
    return best.select("map", "side", F.col("team").alias("best_team"),
                       ratio_half_up(F.col("won") * 100, F.col("played")).alias("best_win_rate"))


SIDE_DOMINANCE_SQL = f"""
WITH entries AS (
  SELECT map, team_a AS team, 'attacker' AS side,
         team_a_attacker_score + 0 * team_b_defender_score AS won,
         team_a_attacker_score + team_b_defender_score AS played FROM maps_scores
  UNION ALL
  SELECT map, team_a, 'defender', team_a_defender_score + 0 * team_b_attacker_score,
         team_a_defender_score + team_b_attacker_score FROM maps_scores
  UNION ALL
  SELECT map, team_b, 'attacker', team_b_attacker_score + 0 * team_a_defender_score,
         team_b_attacker_score + team_a_defender_score FROM maps_scores
  UNION ALL
  SELECT map, team_b, 'defender', team_b_defender_score + 0 * team_a_attacker_score,
         team_b_defender_score + team_a_attacker_score FROM maps_scores),
sums AS (
  SELECT map, team, side, sum(won) AS won, sum(played) AS played,
         CAST(sum(won) AS DOUBLE) / CAST(NULLIF(sum(played), 0) AS DOUBLE) AS rate
  FROM entries GROUP BY map, team, side),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY map, side ORDER BY rate DESC NULLS LAST) AS r FROM sums)
SELECT map, side, team AS best_team, {half_up_sql('won * 100', 'played')} AS best_win_rate
FROM ranked WHERE r = 1
"""


def composition_efficiency(teams_picked_agents: DataFrame, team_size: int = 5,
                           exact: bool = False) -> DataFrame:
    """For each agent lineup, the event, map and team where it won best.

    Read from the tournament summary rows, one row per agent picked. By default
    the figures follow the season report's integer arithmetic: maps played is
    the agent-row count div ``team_size``, and the win rate is (Σ wins div
    Σ maps played) x 100, so 0 or 100. ``exact=True`` counts maps from the
    summed maps played and reports a fractional percentage. Lineups with no
    win are dropped after the ranking.
    """
    groups = (teams_picked_agents.where(F.col("stage") == SUMMARY_STAGE)
              .groupBy(*EVENT_KEYS)
              .agg(sorted_join("agent", ",").alias("agent_composition"),
                   F.count(F.lit(1)).alias("agent_rows"),
                   F.sum("total_wins_by_map").alias("wins"),
                   F.sum("total_maps_played").alias("maps")))
    if exact:
        rated = groups.select(
            *EVENT_KEYS, "agent_composition",
            int_div("maps", F.lit(team_size)).alias("total_maps_played"),
            int_div("wins", F.lit(team_size)).alias("total_wins"),
            ratio_half_up(F.col("wins") * 100, F.col("maps")).alias("win_rate"))
    else:
        rated = groups.select(
            *EVENT_KEYS, "agent_composition",
            int_div("agent_rows", F.lit(team_size)).alias("total_maps_played"),
            int_div("wins", F.lit(team_size)).alias("total_wins"),
            (int_div("wins", "maps") * 100).alias("win_rate"))
    best = top_n(rated, ["agent_composition"], [F.desc("win_rate"), F.desc("total_wins")], 1)
    return (best.where(~F.col("total_wins").eqNullSafe(0))
            .select(*EVENT_KEYS, "agent_composition", "total_maps_played", "total_wins",
                    "win_rate", "rank"))


_COMPOSITION_GROUPS_SQL = """
  SELECT tournament, stage, map, team,
         coalesce(string_agg(agent, ',' ORDER BY agent), '') AS agent_composition,
         count(*) AS agent_rows, sum(total_wins_by_map) AS wins, sum(total_maps_played) AS maps
  FROM teams_picked_agents WHERE stage = 'All Stages'
  GROUP BY tournament, stage, map, team"""

COMPOSITION_EFFICIENCY_SQL = f"""
WITH g AS ({_COMPOSITION_GROUPS_SQL}),
rated AS (
  SELECT tournament, stage, map, team, agent_composition,
         {int_div_sql('agent_rows', '5')} AS total_maps_played,
         {int_div_sql('wins', '5')} AS total_wins,
         {int_div_sql('wins', 'maps')} * 100 AS win_rate
  FROM g),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY agent_composition
                         ORDER BY win_rate DESC NULLS LAST, total_wins DESC NULLS LAST) AS "rank"
  FROM rated)
SELECT * FROM ranked WHERE "rank" = 1 AND total_wins IS DISTINCT FROM 0
"""

COMPOSITION_EFFICIENCY_EXACT_SQL = f"""
WITH g AS ({_COMPOSITION_GROUPS_SQL}),
rated AS (
  SELECT tournament, stage, map, team, agent_composition,
         {int_div_sql('maps', '5')} AS total_maps_played,
         {int_div_sql('wins', '5')} AS total_wins,
         {half_up_sql('wins * 100', 'maps')} AS win_rate
  FROM g),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY agent_composition
                         ORDER BY win_rate DESC NULLS LAST, total_wins DESC NULLS LAST) AS "rank"
  FROM rated)
SELECT * FROM ranked WHERE "rank" = 1 AND total_wins IS DISTINCT FROM 0
"""


def _spike_surplus(win_loss: DataFrame, plus: str, minus: str, name: str) -> DataFrame:
    sums = (win_loss.groupBy(*EVENT_KEYS)
            .agg((F.sum(plus) - F.sum(minus)).cast("long").alias(name)))
    best = top_n(sums, ["map"], [F.desc(name)], 1)
    return best.select(*EVENT_KEYS, name, "rank")


def map_control_defense(win_loss_methods_count: DataFrame) -> DataFrame:
    """Per map, the event and team with the largest Σ defused - Σ detonated."""
    return _spike_surplus(win_loss_methods_count, "defused", "detonated", "defense_success")


def map_control_attack(win_loss_methods_count: DataFrame) -> DataFrame:
    """Per map, the event and team with the largest Σ defused_failed - Σ detonation_denied.

    The name follows the season report, which labels this difference as attack
    control.
    """
    return _spike_surplus(win_loss_methods_count, "defused_failed", "detonation_denied",
                          "detonation")


def _spike_surplus_sql(plus: str, minus: str, name: str) -> str:
    return f"""
WITH sums AS (
  SELECT tournament, stage, map, team, CAST(sum({plus}) - sum({minus}) AS BIGINT) AS {name}
  FROM win_loss_methods_count GROUP BY tournament, stage, map, team),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY map ORDER BY {name} DESC NULLS LAST) AS "rank" FROM sums)
SELECT * FROM ranked WHERE "rank" = 1
"""


MAP_CONTROL_DEFENSE_SQL = _spike_surplus_sql("defused", "detonated", "defense_success")
MAP_CONTROL_ATTACK_SQL = _spike_surplus_sql("defused_failed", "detonation_denied", "detonation")
