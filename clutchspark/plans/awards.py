"""Season awards and pick popularity.

Each award is one row: the best group by its score, ties broken by player then
team in code-point order. Awards are computed with one aggregation and a
global top-1 (every task keeps its best row; only those are merged).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clutchspark.functions.numeric import half_up_sql, int_div_sql, int_mean, ratio_half_up
from clutchspark.functions.text import SUMMARY_STAGE, label_rtrim_nocase
from clutchspark.operators.ranking import top_n, top_one
from clutchspark.operators.reshape import lookup, weighted_counts

# Weights of the multi-kill award: kills in 3k, 4k and 5k rounds.
MULTIKILL_WEIGHTS = {"3k": 2, "4k": 4, "5k": 6}
# Weights of the clutch award: kills in 1v1, 1v2 and 1v3 rounds.
CLUTCH_WEIGHTS = {"1v1": 1, "1v2": 3, "1v3": 5}

# Agent roles; any other agent is reported as Unknown.
AGENT_ROLES = {
    "Duelist": ("iso", "jett", "neon", "phoenix", "raze", "reyna", "yoru"),
    "Initiator": ("breach", "fade", "gekko", "kayo", "skye", "sova"),
    "Sentinel": ("chamber", "cypher", "deadlock", "killjoy", "sage"),
    "Controller": ("astra", "brimstone", "clove", "harbor", "omen", "viper"),
}
UNKNOWN_ROLE = "Unknown"


def _kill_award(rounds_kills: DataFrame, weights: dict[str, int]) -> DataFrame:
    scored = weighted_counts(
        rounds_kills.select(F.col("eliminator").alias("player"),
                            F.col("eliminator_team").alias("team"), "kill_type"),
        ["player", "team"], label_rtrim_nocase("kill_type"), weights)
    return top_one(scored, [F.desc("total_score")], ["player", "team"])


def key_player_award(rounds_kills: DataFrame) -> DataFrame:
    """The player with the highest weighted count of kills in 3k, 4k and 5k rounds."""
    return _kill_award(rounds_kills, MULTIKILL_WEIGHTS)


def clutch_player_award(rounds_kills: DataFrame) -> DataFrame:
    """The player with the highest weighted count of kills in 1v1, 1v2 and 1v3 rounds."""
    return _kill_award(rounds_kills, CLUTCH_WEIGHTS)


def _kill_award_sql(weights: dict[str, int]) -> str:
    counts = ",\n         ".join(
        f"count(*) FILTER (WHERE rtrim(lower(kill_type)) = '{k}') AS count_{k}" for k in weights)
    score = " + ".join(f"{w} * count_{k}" for k, w in weights.items())
    return f"""
WITH c AS (
  SELECT eliminator AS player, eliminator_team AS team,
         {counts}
  FROM rounds_kills GROUP BY eliminator, eliminator_team)
SELECT *, CAST({score} AS BIGINT) AS total_score FROM c
ORDER BY total_score DESC NULLS LAST, player ASC NULLS FIRST, team ASC NULLS FIRST
LIMIT 1
"""


KEY_PLAYER_AWARD_SQL = _kill_award_sql(MULTIKILL_WEIGHTS)
CLUTCH_PLAYER_AWARD_SQL = _kill_award_sql(CLUTCH_WEIGHTS)


def _rate_award(players_stats: DataFrame, numerator: str, total: str, rate: str) -> DataFrame:
    sums = (players_stats.groupBy("player", "teams")
            .agg(F.sum("rounds_played").cast("long").alias("rounds_played"),
                 F.sum(numerator).cast("long").alias(total)))
    rated = sums.withColumn(rate, ratio_half_up(total, "rounds_played"))
    return top_one(rated, [F.desc(rate)], ["player", "teams"])


def entry_fragger_award(players_stats: DataFrame) -> DataFrame:
    """The player with the most first kills per round (2 places) over all rows."""
    return _rate_award(players_stats, "first_kills", "total_first_kills", "first_kill_per_round")


def assist_award(players_stats: DataFrame) -> DataFrame:
    """The player with the most assists per round (2 places) over all rows."""
    return _rate_award(players_stats, "assists", "total_assists", "assist_per_round")


def _rate_award_sql(numerator: str, total: str, rate: str) -> str:
    return f"""
WITH s AS (
  SELECT player, teams, CAST(sum(rounds_played) AS BIGINT) AS rounds_played,
         CAST(sum({numerator}) AS BIGINT) AS {total}
  FROM players_stats GROUP BY player, teams)
SELECT *, {half_up_sql(total, 'rounds_played')} AS {rate} FROM s
ORDER BY {rate} DESC NULLS LAST, player ASC NULLS FIRST, teams ASC NULLS FIRST
LIMIT 1
"""


ENTRY_FRAGGER_AWARD_SQL = _rate_award_sql("first_kills", "total_first_kills", "first_kill_per_round")
ASSIST_AWARD_SQL = _rate_award_sql("assists", "total_assists", "assist_per_round")


def kd_mvp_award(players_stats: DataFrame) -> DataFrame:
    """The player with the best Σ kills / Σ deaths, compared after rounding to 2 places."""
    rated = (players_stats.groupBy("player", "teams")
             .agg(ratio_half_up(F.sum("kills"), F.sum("deaths")).alias("kd_ratio")))
    return top_one(rated, [F.desc("kd_ratio")], ["player", "teams"])


KD_MVP_AWARD_SQL = f"""
SELECT player, teams, {half_up_sql('sum(kills)', 'sum(deaths)')} AS kd_ratio
FROM players_stats GROUP BY player, teams
ORDER BY kd_ratio DESC NULLS LAST, player ASC NULLS FIRST, teams ASC NULLS FIRST
LIMIT 1
"""


def _side_kills_award(overview: DataFrame, side: str, name: str) -> DataFrame:
    sums = (overview.where(F.col("side") == side).groupBy("player", "team")
            .agg(F.sum("kills").cast("long").alias(name)))
    return top_one(sums, [F.desc(name)], ["player", "team"])


def defender_award(overview: DataFrame) -> DataFrame:
    """The player with the most kills on the defending side."""
    return _side_kills_award(overview, "defend", "total_defense_side_kills")


def attacker_award(overview: DataFrame) -> DataFrame:
    """The player with the most kills on the attacking side."""
    return _side_kills_award(overview, "attack", "total_attack_side_kills")


def _side_kills_sql(side: str, name: str) -> str:
    return f"""
SELECT player, team, CAST(sum(kills) AS BIGINT) AS {name}
FROM overview WHERE side = '{side}' GROUP BY player, team
ORDER BY {name} DESC NULLS LAST, player ASC NULLS FIRST, team ASC NULLS FIRST
LIMIT 1
"""


DEFENDER_AWARD_SQL = _side_kills_sql("defend", "total_defense_side_kills")
ATTACKER_AWARD_SQL = _side_kills_sql("attack", "total_attack_side_kills")


def damage_award(overview: DataFrame) -> DataFrame:
    """The player with the highest truncated mean damage per round over side rows."""
    means = (overview.where(F.col("side") != "both").groupBy("player", "team")
             .agg(int_mean("average_damage_per_round").alias("average_damage_per_round")))
    return top_one(means, [F.desc("average_damage_per_round")], ["player", "team"])


DAMAGE_AWARD_SQL = f"""
SELECT player, team,
       {int_div_sql('sum(average_damage_per_round)', 'count(average_damage_per_round)')}
         AS average_damage_per_round
FROM overview WHERE side <> 'both' GROUP BY player, team
ORDER BY average_damage_per_round DESC NULLS LAST, player ASC NULLS FIRST, team ASC NULLS FIRST
LIMIT 1
"""


def top_agent_per_map(teams_picked_agents: DataFrame) -> DataFrame:
    """The most picked agent(s) on each map, counting pick rows (summary rows included)."""
    picks = (teams_picked_agents.groupBy("map", F.col("agent").alias("most_picked_agent"))
             .agg(F.count(F.lit(1)).alias("total_picks")))
    return top_n(picks, ["map"], [F.desc("total_picks")], 1).drop("rank")


TOP_AGENT_PER_MAP_SQL = """
WITH p AS (SELECT map, agent AS most_picked_agent, count(*) AS total_picks
           FROM teams_picked_agents GROUP BY map, agent),
r AS (SELECT *, rank() OVER (PARTITION BY map ORDER BY total_picks DESC) AS k FROM p)
SELECT map, most_picked_agent, total_picks FROM r WHERE k = 1
"""


def agent_role(agent, roles: dict[str, tuple[str, ...]] = AGENT_ROLES) -> F.Column:
    """The role of an agent, matched ignoring case; Unknown for anything else."""
    by_agent = {a: role for role, agents in roles.items() for a in agents}
    return lookup(F.lower(agent if not isinstance(agent, str) else F.col(agent)), by_agent,
                  UNKNOWN_ROLE)


def top_agent_per_role(teams_picked_agents: DataFrame,
                       roles: dict[str, tuple[str, ...]] = AGENT_ROLES) -> DataFrame:
    """The most picked agent(s) of each role in the tournament summary rows.

    The role table is a literal map inside the plan: no second scan and no join.
    """
    picks = (teams_picked_agents
             .where((F.col("stage") == SUMMARY_STAGE) & F.col("agent").isNotNull())
             .groupBy(F.col("agent").alias("most_picked_agent"))
             .agg(F.count(F.lit(1)).alias("total_picks"))
             .withColumn("role", agent_role("most_picked_agent", roles)))
    best = top_n(picks, ["role"], [F.desc("total_picks")], 1)
    return best.select("role", "most_picked_agent", "total_picks")


def _role_case_sql() -> str:
    arms = " ".join(
        "WHEN lower(agent) IN (" + ", ".join(f"'{a}'" for a in agents) + f") THEN '{role}'"
        for role, agents in AGENT_ROLES.items())
    return f"CASE {arms} ELSE '{UNKNOWN_ROLE}' END"


TOP_AGENT_PER_ROLE_SQL = f"""
WITH p AS (
  SELECT agent AS most_picked_agent, {_role_case_sql()} AS role, count(*) AS total_picks
  FROM teams_picked_agents WHERE stage = 'All Stages' AND agent IS NOT NULL GROUP BY agent),
r AS (SELECT *, rank() OVER (PARTITION BY role ORDER BY total_picks DESC) AS k FROM p)
SELECT role, most_picked_agent, total_picks FROM r WHERE k = 1
"""


def detail_rate_awards(players_stats: DataFrame, min_rounds: int = 100) -> DataFrame:
    """Entry, assist and KD awards from detail rows, with a minimum of rounds played.

    Summary rows and multi-agent restatements are left out so nothing is
    counted twice. The three awards share one aggregation; each is then the
    top row of its own window partition.
    """
    detail = players_stats.where((F.col("stage") != SUMMARY_STAGE) & ~F.col("agents").contains(","))
    sums = (detail.groupBy("player", "teams")
            .agg(F.sum("rounds_played").cast("long").alias("rounds_played"),
                 F.sum("first_kills").alias("fk"), F.sum("assists").alias("ast"),
                 F.sum("kills").alias("k"), F.sum("deaths").alias("d"))
            .where(F.col("rounds_played") >= min_rounds))

    def award(name, num, den):
        return F.struct(F.lit(name).alias("award"), ratio_half_up(num, den).alias("value"))

    entries = sums.select("player", "teams", "rounds_played",
                          F.inline(F.array(award("entry", "fk", "rounds_played"),
                                           award("assist", "ast", "rounds_played"),
                                           award("kd", "k", "d"))))
    best = top_n(entries, ["award"], [F.desc("value"), F.asc("player"), F.asc("teams")], 1)
    return best.select("award", "player", "teams", "rounds_played", "value")


DETAIL_RATE_AWARDS_SQL = f"""
WITH s AS (
  SELECT player, teams, CAST(sum(rounds_played) AS BIGINT) AS rounds_played,
         sum(first_kills) AS fk, sum(assists) AS ast, sum(kills) AS k, sum(deaths) AS d
  FROM players_stats WHERE stage <> 'All Stages' AND agents NOT LIKE '%,%'
  GROUP BY player, teams HAVING sum(rounds_played) >= 100),
e AS (
  SELECT 'entry' AS award, player, teams, rounds_played, {half_up_sql('fk', 'rounds_played')} AS value FROM s
  UNION ALL
  SELECT 'assist', player, teams, rounds_played, {half_up_sql('ast', 'rounds_played')} FROM s
  UNION ALL
  SELECT 'kd', player, teams, rounds_played, {half_up_sql('k', 'd')} FROM s),
r AS (SELECT *, row_number() OVER (PARTITION BY award ORDER BY value DESC NULLS LAST,
                                   player ASC NULLS FIRST, teams ASC NULLS FIRST) AS k FROM e)
SELECT award, player, teams, rounds_played, value FROM r WHERE k = 1
"""
