"""Which agents win together, and when an agent's popularity changed for good."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clutchspark.functions.numeric import fraction
from clutchspark.functions.text import trimmed
from clutchspark.functions.utc import utc_date
from clutchspark.plans.lineups import LINEUP_SIZE

#: Agents in a set that is looked at.
SET_SIZES = (2, 3, 4)
#: What a further change of popularity must explain to be believed, in units of log-likelihood.
CHANGE_COST = 10.0


def _picks(overview: DataFrame) -> DataFrame:
    """Distinct game_id, map, team and agent."""
    return (overview.where("agent is not null")
            .select("game_id", "map", "team", F.lower(trimmed("agent")).alias("agent")).distinct())


def winning_agent_sets(overview: DataFrame, maps_scores: DataFrame) -> DataFrame:
    """Maps played and won with every set of two to four agents, and what the set gains over its members.

    ``gain`` is the set's win rate minus the mean win rate of its single
    agents. Only sides with exactly five different agents count. Maps are first
    summed per line-up, so the sets of a line-up are formed once, not per map.
    """
    a, b = F.col("team_a_score"), F.col("team_b_score")
    sides = (maps_scores.select("game_id", "map", "team_a", "team_b", "team_a_score", "team_b_score").distinct()
             .select("game_id", "map", F.inline(F.array(
                 F.struct(F.col("team_a").alias("team"), (a > b).alias("won")),
                 F.struct(F.col("team_b").alias("team"), (b > a).alias("won"))))))
    lineups = (_picks(overview).groupBy("game_id", "map", "team").agg(F.sort_array(F.collect_set("agent")).alias("lineup"))
               .where(F.size("lineup") == LINEUP_SIZE))
    totals = (sides.join(lineups, ["game_id", "map", "team"]).groupBy("lineup")
              .agg(F.count(F.lit(1)).alias("played"), F.count_if("won").alias("won")))
    members = F.array(*[F.array(*[F.col("lineup")[k] for k in chosen])
                        for size in (1, *SET_SIZES) for chosen in combinations(range(LINEUP_SIZE), size)])
    sets = (totals.select(F.explode(members).alias("members"), "played", "won").groupBy("members")
            .agg(F.sum("played").alias("maps_played"), F.sum("won").alias("maps_won"))
            .withColumn("win_rate", fraction("maps_won", "maps_played")))
    alone = sets.where(F.size("members") == 1).select(F.col("members")[0].alias("agent"), F.col("win_rate").alias("alone"))
    expected = (sets.where(F.size("members") > 1).select("members", F.explode("members").alias("agent")).join(alone, "agent")
                .groupBy("members").agg(F.avg("alone").alias("expected")))
    return sets.join(expected, "members").select(
        F.array_join("members", ",").alias("agents"), "maps_played", "maps_won", "win_rate",
        (F.col("win_rate") - F.col("expected")).alias("gain"))


WINNING_AGENT_SETS_SQL = """
WITH g AS (SELECT DISTINCT game_id, map, team_a, team_b, team_a_score, team_b_score FROM maps_scores),
s AS (SELECT game_id, map, team_a AS team, team_a_score > team_b_score AS won FROM g
      UNION ALL SELECT game_id, map, team_b, team_b_score > team_a_score FROM g),
p AS (SELECT DISTINCT game_id, map, team, lower(trim(agent)) AS agent FROM overview WHERE agent IS NOT NULL),
f AS (SELECT game_id, map, team FROM p GROUP BY ALL HAVING count(*) = 5),
x AS (SELECT row_number() OVER () AS side, s.* FROM s SEMI JOIN f USING (game_id, map, team)),
a AS (SELECT side, won, agent FROM x JOIN p USING (game_id, map, team)),
r AS (SELECT agent, avg(CAST(won AS INT)) AS rate FROM a GROUP BY agent),
c AS (
  SELECT a.side, a.won, [a.agent, b.agent] AS m FROM a JOIN a b ON a.side = b.side AND a.agent < b.agent
  UNION ALL
  SELECT a.side, a.won, [a.agent, b.agent, c.agent] FROM a JOIN a b ON a.side = b.side AND a.agent < b.agent
    JOIN a c ON a.side = c.side AND b.agent < c.agent
  UNION ALL
  SELECT a.side, a.won, [a.agent, b.agent, c.agent, d.agent] FROM a JOIN a b ON a.side = b.side AND a.agent < b.agent
    JOIN a c ON a.side = c.side AND b.agent < c.agent JOIN a d ON a.side = d.side AND c.agent < d.agent),
t AS (SELECT m, count(*) AS n, count(*) FILTER (won) AS w FROM c GROUP BY m),
e AS (SELECT m, avg(rate) AS expected FROM (SELECT m, unnest(m) AS agent FROM t) JOIN r USING (agent) GROUP BY m)
SELECT array_to_string(m, ',') AS agents, n AS maps_played, w AS maps_won, w / CAST(n AS DOUBLE) AS win_rate,
       w / CAST(n AS DOUBLE) - expected AS gain
FROM t JOIN e USING (m)
"""


def _log_likelihood(picked: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """k ln(k/n) + (n-k) ln((n-k)/n), where 0 ln 0 is 0."""
    def part(k: np.ndarray) -> np.ndarray:
        return k * np.log(np.where(k > 0, k, 1) / sides)
    return part(picked) + part(sides - picked)


def best_periods(picked: np.ndarray, sides: np.ndarray, cost: float = CHANGE_COST) -> tuple[int, ...]:
    """First days of the periods, but for the first, that explain the daily picks best.

    ``sides`` and the picks among them are given per day, in order. Ties go to
    fewer changes, then to earlier days.
    """
    k, n = (np.concatenate([[0.0], np.cumsum(v, dtype=float)]) for v in (picked, sides))
    score, changes = np.zeros(len(n)), [()]
    for end in range(1, len(n)):
        total = score[:end] + _log_likelihood(k[end] - k[:end], n[end] - n[:end])
        total[1:] -= cost
        score[end] = total.max()
        equal = np.flatnonzero(total >= score[end] - 1e-9 * (1 + abs(score[end]))).tolist()
        changes.append(min(((*changes[s], s) if s else () for s in equal), key=lambda c: (len(c), c)))
    return changes[-1]


def agent_popularity_shifts(overview: DataFrame, maps_scores: DataFrame, cost: float = CHANGE_COST) -> DataFrame:
    """The days on which the share of sides that pick an agent changed lastingly.

    For each agent the days are cut into periods of steady popularity; a cut
    must explain the picks better by ``cost``. Returns agent, changed_on (a
    period's first day) and the shares in the periods before and after it.
    Agents are looked at side by side; each needs one row per day of play.
    """
    days = maps_scores.groupBy("game_id", "map").agg(F.min("played_at").alias("at")).select(
        "game_id", "map", utc_date("at").alias("day"))
    sides = overview.select("game_id", "map", "team").distinct().join(days, ["game_id", "map"])
    # One row per calendar day.
    totals = sides.groupBy("day").agg(F.count(F.lit(1)).alias("sides")).orderBy("day").toPandas()
    picks = (_picks(overview).join(days, ["game_id", "map"]).groupBy("agent", "day")
             .agg(F.count(F.lit(1)).alias("picked")))

    def cut(found: pd.DataFrame) -> pd.DataFrame:
        daily = totals.merge(found[["day", "picked"]], on="day", how="left").fillna({"picked": 0})
        first = [0, *best_periods(daily["picked"].to_numpy(), daily["sides"].to_numpy(), cost)]
        share = np.add.reduceat(daily["picked"].to_numpy(), first) / np.add.reduceat(daily["sides"].to_numpy(), first)
        return pd.DataFrame({"agent": found["agent"].iloc[0], "changed_on": daily["day"].iloc[first[1:]].to_numpy(),
                             "share_before": share[:-1], "share_after": share[1:]})

    return picks.groupBy("agent").applyInPandas(cut, "agent string, changed_on date, share_before double, share_after double")
