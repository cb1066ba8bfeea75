"""Tournament trends: KD progression, grand finals and lineup history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clutchspark.functions.numeric import half_up_sql, scaled_half_up
from clutchspark.functions.text import SUMMARY_STAGE, series_score, sorted_join
from clutchspark.operators.ranking import lag_delta
from clutchspark.operators.reshape import lookup

# Stages in the order they are played within a tournament.
DEFAULT_STAGE_ORDER = ("Regular Season", "Play-In Stage", "Play-Ins", "Swiss Stage",
                       "Group Stage", "Playoffs")


def _kd_hundredths(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    # KD kept in exact hundredths so the change between stages is exact.
    return df.groupBy(*keys).agg(scaled_half_up(F.sum("kills"), F.sum("deaths")).alias("kd"))


def _as_report(df: DataFrame) -> DataFrame:
    return (df.where(F.col("delta").isNotNull())
            .select("player", "tournament", "stage",
                    (F.col("kd") / 100.0).alias("current_stage_kd"),
                    (F.col("prev") / 100.0).alias("previous_stage_kd"),
                    (F.col("delta") / 100.0).alias("kd_progression")))


def player_progression(players_stats: DataFrame) -> DataFrame:
    """Each player's KD per tournament and stage and its change from the previous entry.

    Follows the season report: every row counts (summary rows included) and
    "previous" is the entry before in alphabetical stage order, then
    tournament, across tournaments. :func:`player_progression_stage_order`
    orders stages as they are played instead.
    """
    kd = _kd_hundredths(players_stats, ["player", "tournament", "stage"])
    changed = lag_delta(kd, ["player"], [F.asc_nulls_first("stage"), F.asc_nulls_first("tournament")],
                        "kd", "prev", "delta")
    return _as_report(changed)


PLAYER_PROGRESSION_SQL = f"""
WITH kd AS (
  SELECT player, tournament, stage,
         {half_up_sql('sum(kills)', 'sum(deaths)')} AS current_stage_kd,
         (CASE WHEN sum(deaths) = 0 THEN NULL ELSE
            (CASE WHEN (sum(kills) < 0) <> (sum(deaths) < 0) THEN -1 ELSE 1 END)
            * ((200 * abs(sum(kills)) + abs(sum(deaths))) // (2 * abs(sum(deaths)))) END) AS h
  FROM players_stats GROUP BY player, tournament, stage),
lagged AS (
  SELECT *, lag(h) OVER (PARTITION BY player ORDER BY stage ASC NULLS FIRST,
                                                   tournament ASC NULLS FIRST) AS prev_h
  FROM kd)
SELECT player, tournament, stage, current_stage_kd,
       CAST(prev_h AS DOUBLE) / 100 AS previous_stage_kd,
       CAST(h - prev_h AS DOUBLE) / 100 AS kd_progression
FROM lagged WHERE h - prev_h IS NOT NULL
"""


def player_progression_stage_order(players_stats: DataFrame,
                                   stage_order: Sequence[str] = DEFAULT_STAGE_ORDER) -> DataFrame:
    """KD change from the previous stage of the same tournament, in playing order.

    Uses the detail rows only (no ``All Stages`` rows, no multi-agent
    restatements); stages not named in ``stage_order`` are left out.
    """
    position = lookup(F.col("stage"), {s: str(i) for i, s in enumerate(stage_order)})
    detail = (players_stats
              .where((F.col("stage") != SUMMARY_STAGE) & ~F.col("agents").contains(","))
              .withColumn("stage_pos", position.cast("int"))
              .where(F.col("stage_pos").isNotNull()))
    kd = _kd_hundredths(detail, ["player", "tournament", "stage", "stage_pos"])
    changed = lag_delta(kd, ["player", "tournament"], ["stage_pos"], "kd", "prev", "delta")
    return _as_report(changed)


def stage_order_sql(stage_order: Sequence[str] = DEFAULT_STAGE_ORDER) -> str:
    """Reference SQL for :func:`player_progression_stage_order`."""
    cases = " ".join(f"WHEN '{s}' THEN {i}" for i, s in enumerate(stage_order))
    return f"""
WITH detail AS (
  SELECT *, CASE stage {cases} END AS stage_pos FROM players_stats
  WHERE stage <> 'All Stages' AND agents NOT LIKE '%,%'),
kd AS (
  SELECT player, tournament, stage, stage_pos,
         (CASE WHEN sum(deaths) = 0 THEN NULL ELSE
            (CASE WHEN (sum(kills) < 0) <> (sum(deaths) < 0) THEN -1 ELSE 1 END)
            * ((200 * abs(sum(kills)) + abs(sum(deaths))) // (2 * abs(sum(deaths)))) END) AS h
  FROM detail WHERE stage_pos IS NOT NULL GROUP BY player, tournament, stage, stage_pos),
lagged AS (
  SELECT *, lag(h) OVER (PARTITION BY player, tournament ORDER BY stage_pos) AS prev_h FROM kd)
SELECT player, tournament, stage, CAST(h AS DOUBLE) / 100 AS current_stage_kd,
       CAST(prev_h AS DOUBLE) / 100 AS previous_stage_kd,
       CAST(h - prev_h AS DOUBLE) / 100 AS kd_progression
FROM lagged WHERE h - prev_h IS NOT NULL
"""


PLAYER_PROGRESSION_STAGE_ORDER_SQL = stage_order_sql()


def grand_final_results(scores: DataFrame, match_type: str = "Grand Final") -> DataFrame:
    """Every grand final with its series score written ``a:b`` and the stated result."""
    return (scores.where(F.col("match_type") == match_type)
            .select("tournament", "match_name",
                    series_score("team_a_score", "team_b_score").alias("final_score"),
                    "match_result"))


GRAND_FINAL_RESULTS_SQL = """
SELECT tournament, match_name,
       coalesce(CAST(team_a_score AS VARCHAR), '') || ':' || coalesce(CAST(team_b_score AS VARCHAR), '')
         AS final_score,
       match_result
FROM scores WHERE match_type = 'Grand Final'
"""


def composition_history(teams_picked_agents: DataFrame) -> DataFrame:
    """The agents each team fielded per event, match type and map, as one sorted list."""
    return (teams_picked_agents.where(F.col("stage") != SUMMARY_STAGE)
            .groupBy("tournament", "stage", "match_type", "map", "team")
            .agg(sorted_join("agent", ", ").alias("team_compositions")))


COMPOSITION_HISTORY_SQL = """
SELECT tournament, stage, match_type, map, team,
       coalesce(string_agg(agent, ', ' ORDER BY agent), '') AS team_compositions
FROM teams_picked_agents WHERE stage <> 'All Stages'
GROUP BY tournament, stage, match_type, map, team
"""
