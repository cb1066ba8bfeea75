"""Building the summary tables that the season analyses read, from the per-map feeds.

``player_stats`` makes the player statistics (``players_stats``) and
``agent_picks`` the picked agents (``teams_picked_agents``), each with the rows
that restate a whole tournament. Both give the same layout as the delivered
tables, so every analysis over those also runs on the built ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clutchspark.functions.numeric import scaled_half_up
from clutchspark.functions.text import SUMMARY_MATCH_TYPE, SUMMARY_STAGE, trimmed

_COUNTS = ["kills", "deaths", "assists", "first_kills", "first_deaths"]
_MEANS = ["average_combat_score", "average_damage_per_round"]


def _agent() -> Column:
    return F.lower(trimmed("agent"))


def player_stats(overview: DataFrame, maps_scores: DataFrame) -> DataFrame:
    """Rounds, kills, deaths and mean scores per tournament, stage, player, team and agent.

    Reads the rows that cover both sides of a map. A row delivered twice counts
    once, with the larger of differing numbers; a missing agent is ``unknown``.
    Means are weighted by the rounds of each map and rounded half up. A player
    with several agents has one more row that covers them all, and everything
    is restated for the whole tournament (stage ``All Stages``).

    The maps are summed per agent and stage first; the covering rows add up
    those sums, so the per-map rows are shuffled once only.
    """
    who = ["tournament", "stage", "player", "team", "agent"]
    appearances = (overview.where((F.col("side") == "both") & (F.col("stage") != SUMMARY_STAGE))
                   .withColumn("agent", F.coalesce(_agent(), F.lit("unknown")))
                   .groupBy("game_id", "map", *who).agg(*[F.max(c).cast("long").alias(c) for c in _COUNTS + _MEANS]))
    rounds = maps_scores.groupBy("game_id", "map").agg(
        F.max(F.col("team_a_score") + F.col("team_b_score")).cast("long").alias("rounds"))
    played = appearances.join(rounds, ["game_id", "map"], "left").withColumn("rounds", F.coalesce("rounds", F.lit(0)))
    weights = [c for m in _MEANS for c in (F.sum(F.col(m) * F.col("rounds")).alias(m),
                                           F.sum(F.when(F.col(m).isNotNull(), F.col("rounds"))).alias(f"{m}_rounds"))]
    base = played.groupBy(*who).agg(F.sum("rounds").alias("rounds_played"), *[F.sum(c).alias(c) for c in _COUNTS], *weights)
    levels = (base.withColumn("stage", F.explode(F.array("stage", F.lit(SUMMARY_STAGE))))
              .withColumn("covers_all", F.explode(F.array(F.lit(False), F.lit(True))))
              .withColumn("one_agent", F.when(~F.col("covers_all"), F.col("agent"))))
    amounts = [c for c in base.columns if c not in who]
    summed = (levels.groupBy("tournament", "stage", "player", "team", "covers_all", "one_agent")
              .agg(F.sort_array(F.collect_set("agent")).alias("agents"), *[F.sum(c).alias(c) for c in amounts])
              .where(~F.col("covers_all") | (F.size("agents") > 1)))
    mean = {m: scaled_half_up(m, f"{m}_rounds", 0).alias(m) for m in _MEANS}
    return summed.select("tournament", "stage", "player", F.col("team").alias("teams"),
                         F.array_join("agents", ", ").alias("agents"), "rounds_played", mean["average_combat_score"],
                         *_COUNTS, mean["average_damage_per_round"])


PLAYER_STATS_SQL = """
WITH a AS (
  SELECT game_id, map, tournament, stage, player, team, coalesce(lower(trim(agent)), 'unknown') AS agent,
         max(kills) AS kills, max(deaths) AS deaths, max(assists) AS assists, max(first_kills) AS first_kills,
         max(first_deaths) AS first_deaths, max(average_combat_score) AS acs, max(average_damage_per_round) AS adr
  FROM overview WHERE side = 'both' AND stage <> 'All Stages' GROUP BY ALL),
r AS (SELECT game_id, map, max(team_a_score + team_b_score) AS rounds FROM maps_scores GROUP BY ALL),
p AS (SELECT a.*, coalesce(rounds, 0) AS rounds FROM a LEFT JOIN r USING (game_id, map)),
s AS (SELECT * FROM p UNION ALL SELECT * REPLACE ('All Stages' AS stage) FROM p),
g AS (
  SELECT *, agent AS agents FROM s
  UNION ALL
  SELECT s.*, n.agents FROM s JOIN (
    SELECT tournament, stage, player, team, string_agg(DISTINCT agent, ', ' ORDER BY agent) AS agents
    FROM s GROUP BY ALL HAVING count(DISTINCT agent) > 1) n USING (tournament, stage, player, team))
SELECT tournament, stage, player, team AS teams, agents, CAST(sum(rounds) AS BIGINT) AS rounds_played,
       CAST(floor(sum(acs * rounds) / nullif(sum(rounds) FILTER (acs IS NOT NULL), 0) + 0.5) AS BIGINT) AS average_combat_score,
       CAST(sum(kills) AS BIGINT) AS kills, CAST(sum(deaths) AS BIGINT) AS deaths, CAST(sum(assists) AS BIGINT) AS assists,
       CAST(sum(first_kills) AS BIGINT) AS first_kills, CAST(sum(first_deaths) AS BIGINT) AS first_deaths,
       CAST(floor(sum(adr * rounds) / nullif(sum(rounds) FILTER (adr IS NOT NULL), 0) + 0.5) AS BIGINT) AS average_damage_per_round
FROM g GROUP BY tournament, stage, player, team, agents
"""


def winning_sides(maps_scores: DataFrame) -> DataFrame:
    """game_id, map and team of every side that is shown with more rounds than its opponent."""
    a, b = F.col("team_a_score"), F.col("team_b_score")
    return (maps_scores.select("game_id", "map", F.when(a > b, F.col("team_a")).when(b > a, F.col("team_b")).alias("team"))
            .where("team is not null").distinct())


def agent_picks(overview: DataFrame, maps_scores: DataFrame) -> DataFrame:
    """Maps played and won per tournament, stage, match type, map, team and agent.

    A team picked an agent on a map if any of its rows there names it. Rows
    with ``All Stages`` and ``All Match Types`` restate the whole tournament.
    A map without a result counts as played only.
    """
    level = F.struct("stage", "match_type")
    whole = F.struct(F.lit(SUMMARY_STAGE).alias("stage"), F.lit(SUMMARY_MATCH_TYPE).alias("match_type"))
    keys = ["tournament", "stage", "match_type", "map", "team", "agent"]
    # Both levels come from one scan; a map counts once in each, however many rows name the agent.
    games = (overview.where("agent is not null").withColumn("agent", _agent())
             .select("game_id", "tournament", "map", "team", "agent", F.inline(F.array(level, whole))).distinct())
    won = winning_sides(maps_scores).withColumn("won", F.lit(1))
    return (games.join(won, ["game_id", "map", "team"], "left").groupBy(*keys)
            .agg(F.count("won").alias("total_wins_by_map"), F.count(F.lit(1)).alias("total_maps_played")))


AGENT_PICKS_SQL = """
WITH p AS (SELECT DISTINCT game_id, tournament, stage, match_type, map, team, lower(trim(agent)) AS agent
           FROM overview WHERE agent IS NOT NULL),
w AS (SELECT DISTINCT game_id, map, team_a AS team FROM maps_scores WHERE team_a_score > team_b_score
      UNION SELECT game_id, map, team_b FROM maps_scores WHERE team_b_score > team_a_score),
g AS (SELECT p.*, w.game_id AS won FROM p LEFT JOIN w USING (game_id, map, team))
SELECT tournament, stage, match_type, map, team, agent, count(DISTINCT won) AS total_wins_by_map,
       count(DISTINCT game_id) AS total_maps_played
FROM g GROUP BY ALL
UNION ALL
SELECT tournament, 'All Stages', 'All Match Types', map, team, agent, count(DISTINCT won), count(DISTINCT game_id)
FROM g GROUP BY tournament, map, team, agent
"""
