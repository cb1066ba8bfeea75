"""What teams choose before a map starts: their five agents, and the maps they ban and pick."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clutchspark.functions.numeric import fraction
from clutchspark.functions.text import trimmed

LINEUP_SIZE = 5


def lineup_win_rates(overview: DataFrame, maps_scores: DataFrame) -> DataFrame:
    """Per map and five-agent line-up: maps played and won with it, and the win rate.

    A team's line-up on a map is the agents of its players there, in order and
    joined by commas. Sides count only if exactly five players are named, each
    with exactly one agent; agents are compared without case and surrounding
    white space. A map on which both teams field a line-up counts twice for it.
    """
    a, b = F.col("team_a_score"), F.col("team_b_score")
    sides = (maps_scores.select("game_id", "map", "team_a", "team_b", "team_a_score", "team_b_score").distinct()
             .select("game_id", "map", F.inline(F.array(
                 F.struct(F.col("team_a").alias("team"), (a > b).alias("won")),
                 F.struct(F.col("team_b").alias("team"), (b > a).alias("won"))))))
    agent = F.lower(trimmed("agent"))
    players = (overview.where(F.col("player").isNotNull()).groupBy("game_id", "map", "team", "player")
               .agg(F.min(agent).alias("agent"), F.max(agent).alias("other")))
    lineups = (players.groupBy("game_id", "map", "team")
               .agg(F.count(F.lit(1)).alias("players"),
                    F.count_if(F.col("agent") == F.col("other")).alias("settled"),
                    F.array_join(F.sort_array(F.collect_list("agent")), ",").alias("lineup"))
               .where((F.col("players") == LINEUP_SIZE) & (F.col("settled") == LINEUP_SIZE)))
    return (sides.join(lineups, ["game_id", "map", "team"]).groupBy("map", "lineup")
            .agg(F.count(F.lit(1)).alias("maps_played"), F.count_if("won").alias("maps_won"))
            .withColumn("win_rate", fraction("maps_won", "maps_played")))


LINEUP_WIN_RATES_SQL = """
WITH g AS (SELECT DISTINCT game_id, map, team_a, team_b, team_a_score, team_b_score FROM maps_scores),
s AS (
  SELECT game_id, map, team_a AS team, team_a_score > team_b_score AS won FROM g
  UNION ALL
  SELECT game_id, map, team_b, team_b_score > team_a_score FROM g),
p AS (SELECT DISTINCT game_id, map, team, player, lower(trim(agent)) AS agent FROM overview
      WHERE player IS NOT NULL),
l AS (
  SELECT game_id, map, team, string_agg(agent, ',' ORDER BY agent) AS lineup FROM p
  GROUP BY game_id, map, team
  HAVING count(DISTINCT player) = 5 AND count(agent) = 5
     AND count(DISTINCT player) FILTER (WHERE agent IS NOT NULL) = 5)
SELECT map, lineup, count(*) AS maps_played, count(*) FILTER (WHERE won) AS maps_won,
       CAST(count(*) FILTER (WHERE won) AS DOUBLE) / count(*) AS win_rate
FROM s JOIN l USING (game_id, map, team) GROUP BY map, lineup
"""


def map_veto_patterns(vetoes: DataFrame) -> DataFrame:
    """Per team and map: series in which the team banned or picked it, and their shares.

    Shares are of the series in which the team banned or picked any map.
    Deciders belong to no team and are left out. Everything counts series, so
    veto steps delivered twice change nothing.
    """
    action = F.lower(trimmed("action"))
    chosen = (vetoes.where(F.col("team").isNotNull() & action.isin("ban", "pick"))
              .groupBy("team", "map", "match_id")
              .agg(F.max((action == "ban").cast("long")).alias("banned"),
                   F.max((action == "pick").cast("long")).alias("picked")))
    matches = (vetoes.where(F.col("team").isNotNull() & action.isin("ban", "pick"))
               .select("team", "match_id").distinct().groupBy("team").agg(F.count(F.lit(1)).alias("matches")))
    per_map = chosen.groupBy("team", "map").agg(F.sum("banned").alias("bans"), F.sum("picked").alias("picks"))
    return (per_map.join(matches, "team")
            .select("team", "map", "matches", "bans", "picks",
                    fraction("bans", "matches").alias("ban_rate"), fraction("picks", "matches").alias("pick_rate")))


MAP_VETO_PATTERNS_SQL = """
WITH v AS (
  SELECT DISTINCT team, map, match_id, lower(trim(action)) AS action FROM map_vetoes
  WHERE team IS NOT NULL AND lower(trim(action)) IN ('ban', 'pick')),
m AS (SELECT team, count(DISTINCT match_id) AS matches FROM v GROUP BY team)
SELECT team, map, matches, count(DISTINCT match_id) FILTER (WHERE action = 'ban') AS bans,
       count(DISTINCT match_id) FILTER (WHERE action = 'pick') AS picks,
       CAST(count(DISTINCT match_id) FILTER (WHERE action = 'ban') AS DOUBLE) / matches AS ban_rate,
       CAST(count(DISTINCT match_id) FILTER (WHERE action = 'pick') AS DOUBLE) / matches AS pick_rate
FROM v JOIN m USING (team) GROUP BY team, map, matches
"""
