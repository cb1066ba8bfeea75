"""Rounds and agents seen through the kill events: kill-by-kill timelines and agent against agent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clutchspark.functions.numeric import fraction
from clutchspark.functions.text import trimmed

ROUND = ("match_id", "game_id", "map", "round_number")
#: What tells one kill of a round from another; deliveries that agree in these are copies.
KILL = ("kill_time", "eliminator", "eliminator_team", "eliminated", "eliminated_team")


def round_timelines(kills: DataFrame) -> DataFrame:
    """One row per round with its kills in order and the running lead of the killer's team.

    ``lead`` is the number of kills so far by the killer's team minus those by
    others. Copies of a kill are dropped inside each task before the shuffle,
    and the lead is counted inside the row, over the few kills of one round.
    """
    ordered = F.sort_array(F.collect_set(F.struct(*KILL)))

    def with_lead(kill, position):
        so_far = F.slice("kills", 1, position + 1)
        own = F.size(F.filter(so_far, lambda k: k["eliminator_team"].eqNullSafe(kill["eliminator_team"])))
        return F.struct(*[kill[c].alias(c) for c in KILL], (2 * own - position - 1).cast("long").alias("lead"))

    return kills.groupBy(*ROUND).agg(ordered.alias("kills")).withColumn("kills", F.transform("kills", with_lead))


ROUND_TIMELINES_SQL = """
WITH k AS (
  SELECT DISTINCT match_id, game_id, map, round_number, kill_time, eliminator, eliminator_team, eliminated, eliminated_team
  FROM rounds_kills),
l AS (
  SELECT *, 2 * count(*) OVER (PARTITION BY match_id, game_id, map, round_number, eliminator_team ORDER BY kill_time,
                                 eliminator, eliminator_team, eliminated, eliminated_team ROWS UNBOUNDED PRECEDING)
            - count(*) OVER (PARTITION BY match_id, game_id, map, round_number ORDER BY kill_time,
                               eliminator, eliminator_team, eliminated, eliminated_team ROWS UNBOUNDED PRECEDING) AS lead
  FROM k)
SELECT match_id, game_id, map, round_number,
       list({'kill_time': kill_time, 'eliminator': eliminator, 'eliminator_team': eliminator_team, 'eliminated': eliminated,
             'eliminated_team': eliminated_team, 'lead': lead}
            ORDER BY kill_time, eliminator, eliminator_team, eliminated, eliminated_team) AS kills
FROM l GROUP BY ALL
"""


def agent_matchups(kills: DataFrame, overview: DataFrame) -> DataFrame:
    """How often players of each agent eliminate those of every other, and the reverse.

    Kills are counted once however often they were delivered, and are left out
    where a player's agent on that map is unknown or recorded in two ways. They
    are summed per pair of players before they meet the agents.
    """
    agent = F.lower(trimmed("agent"))
    played = (overview.where("agent is not null").groupBy("game_id", "map", "player", "team")
              .agg(F.min(agent).alias("agent"), F.max(agent).alias("other")).where("agent = other"))

    def agents_of(role: str, name: str) -> DataFrame:
        return played.select("game_id", "map", F.col("player").alias(role), F.col("team").alias(f"{role}_team"),
                             F.col("agent").alias(name))

    players = ["game_id", "map", "eliminator", "eliminator_team", "eliminated", "eliminated_team"]
    pairs = (kills.select(*players, "round_number", "kill_time").distinct()
             .groupBy(*players).agg(F.count(F.lit(1)).alias("n"))
             .join(agents_of("eliminator", "killer"), players[:4])
             .join(agents_of("eliminated", "victim"), players[:2] + players[4:])
             .groupBy("killer", "victim").agg(F.sum("n").alias("n")))
    none = F.lit(0).cast("long")
    both = F.array(*[F.struct(F.col(a).alias("agent"), F.col(b).alias("opponent"), k.alias("kills"), d.alias("deaths"))
                     for a, b, k, d in (("killer", "victim", F.col("n"), none), ("victim", "killer", none, F.col("n")))])
    return (pairs.select(F.inline(both)).groupBy("agent", "opponent")
            .agg(F.sum("kills").alias("kills"), F.sum("deaths").alias("deaths"))
            .withColumn("kill_share", fraction(F.col("kills"), F.col("kills") + F.col("deaths"))))


AGENT_MATCHUPS_SQL = """
WITH a AS (
  SELECT game_id, map, player, team, min(lower(trim(agent))) AS agent FROM overview WHERE agent IS NOT NULL
  GROUP BY ALL HAVING count(DISTINCT lower(trim(agent))) = 1),
k AS (
  SELECT DISTINCT game_id, map, round_number, kill_time, eliminator, eliminator_team, eliminated, eliminated_team FROM rounds_kills),
p AS (
  SELECT x.agent AS killer, y.agent AS victim FROM k
  JOIN a x ON x.game_id = k.game_id AND x.map = k.map AND x.player = eliminator AND x.team = eliminator_team
  JOIN a y ON y.game_id = k.game_id AND y.map = k.map AND y.player = eliminated AND y.team = eliminated_team),
b AS (SELECT killer AS agent, victim AS opponent, 1 AS k, 0 AS d FROM p UNION ALL SELECT victim, killer, 0, 1 FROM p)
SELECT agent, opponent, CAST(sum(k) AS BIGINT) AS kills, CAST(sum(d) AS BIGINT) AS deaths,
       CAST(sum(k) AS DOUBLE) / count(*) AS kill_share
FROM b GROUP BY agent, opponent
"""
