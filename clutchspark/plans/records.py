"""Team records, rosters and per-player season profiles.

Series (``scores``) and maps (``maps_scores``) are collapsed to one row per
``match_id`` and ``game_id`` first; the per-map player rows (``overview``) are
counted once per game, player and team.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clutchspark.functions.numeric import fraction
from clutchspark.functions.text import SUMMARY_MATCH_TYPE, SUMMARY_STAGE, percent_value, winner_name
from clutchspark.operators.dedupe import one_per_key
from clutchspark.operators.ranking import top_n


def one_per_match(scores: DataFrame) -> DataFrame:
    """Series collapsed to one row per match_id (copies are identical)."""
    return one_per_key(scores, ["match_id"])


def one_per_game(maps_scores: DataFrame) -> DataFrame:
    """Maps collapsed to one row per game_id (smallest row where copies differ)."""
    return one_per_key(maps_scores, ["game_id"])


def _winner_key() -> F.Column:
    return F.trim(F.lower(winner_name("match_result")))


def _name_key(c: str) -> F.Column:
    return F.trim(F.lower(F.col(c)))


def team_match_records(series: DataFrame) -> DataFrame:
    """Per tournament and team: series played, won, lost and win share.

    ``series`` is one row per match. The winner is the result text before
    ``' won'``, ignoring case and surrounding spaces; a match whose winner is
    neither team counts as played only.
    """
    winner = _winner_key()
    a_won = F.coalesce(_name_key("team_a") == winner, F.lit(False))
    b_won = F.coalesce(_name_key("team_b") == winner, F.lit(False))
    sides = F.array(
        F.struct(F.col("team_a").alias("team"), a_won.alias("won"), b_won.alias("lost")),
        F.struct(F.col("team_b").alias("team"), b_won.alias("won"), a_won.alias("lost")))
    counts = (series.select("tournament", F.inline(sides)).groupBy("tournament", "team")
              .agg(F.count(F.lit(1)).alias("played"), F.count_if("won").alias("won"),
                   F.count_if("lost").alias("lost")))
    return counts.withColumn("win_share", fraction("won", "played"))


def _winner_sql(col: str = "match_result") -> str:
    return (f"trim(lower(CASE WHEN strpos({col}, ' won') > 0 "
            f"THEN left({col}, strpos({col}, ' won') - 1) END))")


ONE_PER_MATCH_SQL = """
  SELECT DISTINCT ON (match_id) * FROM scores
  ORDER BY match_id, tournament NULLS FIRST, stage NULLS FIRST, match_type NULLS FIRST,
           match_name NULLS FIRST, team_a NULLS FIRST, team_b NULLS FIRST,
           team_a_score NULLS FIRST, team_b_score NULLS FIRST, match_result NULLS FIRST,
           played_at NULLS FIRST"""

ONE_PER_GAME_SQL = """
  SELECT DISTINCT ON (game_id) * FROM maps_scores
  ORDER BY game_id, match_id NULLS FIRST, tournament NULLS FIRST, stage NULLS FIRST,
           match_type NULLS FIRST, map NULLS FIRST, team_a NULLS FIRST, team_b NULLS FIRST,
           team_a_score NULLS FIRST, team_a_attacker_score NULLS FIRST,
           team_a_defender_score NULLS FIRST, team_b_score NULLS FIRST,
           team_b_attacker_score NULLS FIRST, team_b_defender_score NULLS FIRST,
           duration NULLS FIRST, played_at NULLS FIRST"""

TEAM_MATCH_RECORDS_SQL = f"""
WITH s AS ({ONE_PER_MATCH_SQL}),
e AS (
  SELECT tournament, team_a AS team,
         coalesce(trim(lower(team_a)) = {_winner_sql()}, false) AS won,
         coalesce(trim(lower(team_b)) = {_winner_sql()}, false) AS lost FROM s
  UNION ALL
  SELECT tournament, team_b,
         coalesce(trim(lower(team_b)) = {_winner_sql()}, false),
         coalesce(trim(lower(team_a)) = {_winner_sql()}, false) FROM s)
SELECT tournament, team, count(*) AS played, count(*) FILTER (WHERE won) AS won,
       count(*) FILTER (WHERE lost) AS lost,
       CAST(count(*) FILTER (WHERE won) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS win_share
FROM e GROUP BY tournament, team
"""


def head_to_head_records(series: DataFrame, games: DataFrame) -> DataFrame:
    """Series and map results between every pair of teams that met.

    ``team_1`` is the smaller name by code point. Map wins count the maps
    played between the pair where a team scored more rounds.
    """
    t1 = F.least("team_a", "team_b")
    t2 = F.greatest("team_a", "team_b")
    winner = _winner_key()
    pairs = (series.select(t1.alias("team_1"), t2.alias("team_2"), winner.alias("w"))
             .groupBy("team_1", "team_2")
             .agg(F.count(F.lit(1)).alias("series"),
                  F.count_if(F.trim(F.lower("team_1")) == F.col("w")).alias("team_1_series_wins"),
                  F.count_if(F.trim(F.lower("team_2")) == F.col("w")).alias("team_2_series_wins")))
    a_first = F.col("team_a") <= F.col("team_b")
    s1 = F.when(a_first, F.col("team_a_score")).otherwise(F.col("team_b_score"))
    s2 = F.when(a_first, F.col("team_b_score")).otherwise(F.col("team_a_score"))
    map_wins = (games.select(t1.alias("team_1"), t2.alias("team_2"), s1.alias("s1"), s2.alias("s2"))
                .groupBy("team_1", "team_2")
                .agg(F.count_if(F.col("s1") > F.col("s2")).alias("team_1_map_wins"),
                     F.count_if(F.col("s2") > F.col("s1")).alias("team_2_map_wins")))
    joined = pairs.join(map_wins, ["team_1", "team_2"], "left")
    return joined.select("team_1", "team_2", "series", "team_1_series_wins", "team_2_series_wins",
                         F.coalesce("team_1_map_wins", F.lit(0)).alias("team_1_map_wins"),
                         F.coalesce("team_2_map_wins", F.lit(0)).alias("team_2_map_wins"))


HEAD_TO_HEAD_RECORDS_SQL = f"""
WITH s AS ({ONE_PER_MATCH_SQL}),
g AS ({ONE_PER_GAME_SQL}),
p AS (
  SELECT least(team_a, team_b) AS team_1, greatest(team_a, team_b) AS team_2,
         {_winner_sql()} AS w FROM s),
pairs AS (
  SELECT team_1, team_2, count(*) AS series,
         count(*) FILTER (WHERE trim(lower(team_1)) = w) AS team_1_series_wins,
         count(*) FILTER (WHERE trim(lower(team_2)) = w) AS team_2_series_wins
  FROM p GROUP BY team_1, team_2),
m AS (
  SELECT least(team_a, team_b) AS team_1, greatest(team_a, team_b) AS team_2,
         CASE WHEN team_a <= team_b THEN team_a_score ELSE team_b_score END AS s1,
         CASE WHEN team_a <= team_b THEN team_b_score ELSE team_a_score END AS s2 FROM g),
mw AS (
  SELECT team_1, team_2, count(*) FILTER (WHERE s1 > s2) AS team_1_map_wins,
         count(*) FILTER (WHERE s2 > s1) AS team_2_map_wins
  FROM m GROUP BY team_1, team_2)
SELECT pairs.team_1, pairs.team_2, series, team_1_series_wins, team_2_series_wins,
       coalesce(team_1_map_wins, 0) AS team_1_map_wins, coalesce(team_2_map_wins, 0) AS team_2_map_wins
FROM pairs LEFT JOIN mw ON pairs.team_1 = mw.team_1 AND pairs.team_2 = mw.team_2
"""


def team_side_win_rates(games: DataFrame) -> DataFrame:
    """Per team and map: attack and defence rounds won and played, and their rates."""
    a_att, a_def = F.col("team_a_attacker_score"), F.col("team_a_defender_score")
    b_att, b_def = F.col("team_b_attacker_score"), F.col("team_b_defender_score")

    def entry(team, att_won, att_lost, def_won, def_lost):
        return F.struct(F.col(team).alias("team"), att_won.alias("aw"), (att_won + att_lost).alias("ap"),
                        def_won.alias("dw"), (def_won + def_lost).alias("dp"))

    rows = games.select("map", F.inline(F.array(entry("team_a", a_att, b_def, a_def, b_att),
                                                entry("team_b", b_att, a_def, b_def, a_att))))
    sums = (rows.groupBy("team", "map")
            .agg(F.count(F.lit(1)).alias("maps"),
                 F.sum("aw").cast("long").alias("attack_won"), F.sum("ap").cast("long").alias("attack_played"),
                 F.sum("dw").cast("long").alias("defense_won"), F.sum("dp").cast("long").alias("defense_played")))
    return sums.select("*", fraction("attack_won", "attack_played").alias("attack_rate"),
                       fraction("defense_won", "defense_played").alias("defense_rate"))


TEAM_SIDE_WIN_RATES_SQL = f"""
WITH g AS ({ONE_PER_GAME_SQL}),
e AS (
  SELECT team_a AS team, map, team_a_attacker_score AS aw, team_a_attacker_score + team_b_defender_score AS ap,
         team_a_defender_score AS dw, team_a_defender_score + team_b_attacker_score AS dp FROM g
  UNION ALL
  SELECT team_b, map, team_b_attacker_score, team_b_attacker_score + team_a_defender_score,
         team_b_defender_score, team_b_defender_score + team_a_attacker_score FROM g),
s AS (
  SELECT team, map, count(*) AS maps, CAST(sum(aw) AS BIGINT) AS attack_won,
         CAST(sum(ap) AS BIGINT) AS attack_played, CAST(sum(dw) AS BIGINT) AS defense_won,
         CAST(sum(dp) AS BIGINT) AS defense_played
  FROM e GROUP BY team, map)
SELECT *, CAST(attack_won AS DOUBLE) / CAST(NULLIF(attack_played, 0) AS DOUBLE) AS attack_rate,
       CAST(defense_won AS DOUBLE) / CAST(NULLIF(defense_played, 0) AS DOUBLE) AS defense_rate
FROM s
"""


def series_score_check(series: DataFrame, games: DataFrame) -> DataFrame:
    """Series whose reported score is missing or disagrees with the maps played."""
    per_match = (games.groupBy("match_id")
                 .agg(F.count_if(F.col("team_a_score") > F.col("team_b_score")).alias("maps_won_a"),
                      F.count_if(F.col("team_b_score") > F.col("team_a_score")).alias("maps_won_b"),
                      F.lit(True).alias("has_maps")))
    joined = series.select("match_id", "team_a_score", "team_b_score").join(per_match, "match_id", "left")
    won_a = F.coalesce("maps_won_a", F.lit(0).cast("long"))
    won_b = F.coalesce("maps_won_b", F.lit(0).cast("long"))
    missing = F.col("team_a_score").isNull() | F.col("team_b_score").isNull()
    disagrees = missing | (F.col("team_a_score") != won_a) | (F.col("team_b_score") != won_b)
    status = (F.when(missing, F.lit("missing_score"))
              .when(F.col("has_maps").isNull(), F.lit("no_maps"))
              .otherwise(F.lit("mismatch")))
    return (joined.where(disagrees)
            .select("match_id", "team_a_score", "team_b_score", won_a.alias("maps_won_a"),
                    won_b.alias("maps_won_b"), status.alias("status")))


SERIES_SCORE_CHECK_SQL = f"""
WITH s AS ({ONE_PER_MATCH_SQL}),
g AS ({ONE_PER_GAME_SQL}),
m AS (
  SELECT match_id, count(*) FILTER (WHERE team_a_score > team_b_score) AS maps_won_a,
         count(*) FILTER (WHERE team_b_score > team_a_score) AS maps_won_b
  FROM g GROUP BY match_id),
j AS (
  SELECT s.match_id, s.team_a_score, s.team_b_score, coalesce(m.maps_won_a, 0) AS maps_won_a,
         coalesce(m.maps_won_b, 0) AS maps_won_b, m.match_id IS NOT NULL AS has_maps
  FROM s LEFT JOIN m ON s.match_id = m.match_id)
SELECT match_id, team_a_score, team_b_score, maps_won_a, maps_won_b,
       CASE WHEN team_a_score IS NULL OR team_b_score IS NULL THEN 'missing_score'
            WHEN NOT has_maps THEN 'no_maps' ELSE 'mismatch' END AS status
FROM j
WHERE team_a_score IS NULL OR team_b_score IS NULL OR team_a_score <> maps_won_a
   OR team_b_score <> maps_won_b
"""


def player_transfers(overview: DataFrame, maps_scores: DataFrame) -> DataFrame:
    """Players seen with two or more teams, with maps and dates per team.

    Only overview rows whose game_id appears in ``maps_scores`` count; where
    that has several times for it, all of them do. The per-team rows
    are small (one per player and team), so the "two or more teams" test is a
    window over them rather than a second pass over the raw rows.
    """
    times = maps_scores.groupBy("game_id").agg(F.min("played_at").alias("first"), F.max("played_at").alias("last"))
    played = overview.select("game_id", "player", "team").join(times, "game_id")
    per_team = (played.groupBy("player", "team")
                .agg(F.count_distinct("game_id").alias("maps"),
                     F.min("first").alias("first_played"),
                     F.max("last").alias("last_played")))
    teams_seen = F.count(F.lit(1)).over(Window.partitionBy("player"))
    return (per_team.withColumn("teams_seen", teams_seen).where(F.col("teams_seen") >= 2)
            .select("player", "team", "maps", "first_played", "last_played"))


PLAYER_TRANSFERS_SQL = """
WITH p AS (
  SELECT o.player, o.team, count(DISTINCT o.game_id) AS maps, min(g.played_at) AS first_played,
         max(g.played_at) AS last_played
  FROM overview o JOIN maps_scores g ON o.game_id = g.game_id GROUP BY o.player, o.team)
SELECT player, team, maps, first_played, last_played FROM (
  SELECT *, count(*) OVER (PARTITION BY player) AS n FROM p) WHERE n >= 2
"""


def _both_sides(overview: DataFrame) -> DataFrame:
    return overview.where(F.col("side") == "both")


def tournament_rosters(overview: DataFrame) -> DataFrame:
    """The players each team fielded per tournament, with distinct maps played."""
    return (_both_sides(overview).groupBy("tournament", "team", "player")
            .agg(F.count_distinct("game_id").alias("maps")))


TOURNAMENT_ROSTERS_SQL = """
SELECT tournament, team, player, count(DISTINCT game_id) AS maps
FROM overview WHERE side = 'both' GROUP BY tournament, team, player
"""


def agent_map_win_rates(teams_picked_agents: DataFrame) -> DataFrame:
    """Per map and agent (case and spaces folded): maps played, won and win rate."""
    detail = teams_picked_agents.where(
        (F.col("stage") != SUMMARY_STAGE) & (F.col("match_type") != SUMMARY_MATCH_TYPE)
        & F.col("agent").isNotNull())
    sums = (detail.groupBy("map", F.lower(F.trim("agent")).alias("agent"))
            .agg(F.sum("total_maps_played").cast("long").alias("maps_played"),
                 F.sum("total_wins_by_map").cast("long").alias("maps_won")))
    return sums.withColumn("win_rate", fraction("maps_won", "maps_played"))


AGENT_MAP_WIN_RATES_SQL = """
WITH s AS (
  SELECT map, lower(trim(agent)) AS agent, CAST(sum(total_maps_played) AS BIGINT) AS maps_played,
         CAST(sum(total_wins_by_map) AS BIGINT) AS maps_won
  FROM teams_picked_agents
  WHERE stage <> 'All Stages' AND match_type <> 'All Match Types' AND agent IS NOT NULL
  GROUP BY map, lower(trim(agent)))
SELECT *, CAST(maps_won AS DOUBLE) / CAST(NULLIF(maps_played, 0) AS DOUBLE) AS win_rate FROM s
"""


def _per_map_player(overview: DataFrame, *values) -> DataFrame:
    """Side-total rows collapsed to one per game, player and team."""
    return _both_sides(overview).groupBy("game_id", "player", "team").agg(*values)


def combat_score_leaders(overview: DataFrame, min_maps: int = 5, n: int = 10) -> DataFrame:
    """Per tournament, the ``n`` players with the highest mean combat score.

    Each game counts once per player and team; only players with at least
    ``min_maps`` maps in the tournament compete. Ties are kept.
    """
    per_map = (_both_sides(overview).groupBy("tournament", "game_id", "player", "team")
               .agg(F.max("average_combat_score").alias("acs")))
    means = (per_map.groupBy("tournament", "player", "team")
             .agg(F.count(F.lit(1)).alias("maps"),
                  (F.sum("acs").cast("double") / F.count("acs").cast("double")).alias("mean_acs"))
             .where(F.col("maps") >= min_maps))
    return top_n(means, ["tournament"], [F.desc("mean_acs")], n)


COMBAT_SCORE_LEADERS_SQL = """
WITH pm AS (
  SELECT tournament, game_id, player, team, max(average_combat_score) AS acs
  FROM overview WHERE side = 'both' GROUP BY tournament, game_id, player, team),
m AS (
  SELECT tournament, player, team, count(*) AS maps,
         CAST(sum(acs) AS DOUBLE) / CAST(count(acs) AS DOUBLE) AS mean_acs
  FROM pm GROUP BY tournament, player, team HAVING count(*) >= 5),
r AS (SELECT *, rank() OVER (PARTITION BY tournament ORDER BY mean_acs DESC NULLS LAST) AS "rank" FROM m)
SELECT * FROM r WHERE "rank" <= 10
"""


def kast_headshot_profile(overview: DataFrame) -> DataFrame:
    """Per player and team: maps, mean KAST and mean headshot percentage.

    The percent texts are parsed to numbers; per game the largest parsed
    value counts, and the means skip games where nothing parsed.
    """
    per_map = _per_map_player(overview, F.max(percent_value("kast")).alias("kast"),
                              F.max(percent_value("headshot_pct")).alias("hs"))
    return (per_map.groupBy("player", "team")
            .agg(F.count(F.lit(1)).alias("maps"),
                 (F.sum("kast") / F.count("kast")).alias("mean_kast"),
                 (F.sum("hs") / F.count("hs")).alias("mean_headshot_pct")))


KAST_HEADSHOT_PROFILE_SQL = """
WITH pm AS (
  SELECT game_id, player, team,
         max(TRY_CAST(trim(CASE WHEN strpos(kast, '%') > 0 THEN left(kast, strpos(kast, '%') - 1) END) AS DOUBLE)) AS kast,
         max(TRY_CAST(trim(CASE WHEN strpos(headshot_pct, '%') > 0 THEN left(headshot_pct, strpos(headshot_pct, '%') - 1) END) AS DOUBLE)) AS hs
  FROM overview WHERE side = 'both' GROUP BY game_id, player, team)
SELECT player, team, count(*) AS maps, sum(kast) / count(kast) AS mean_kast,
       sum(hs) / count(hs) AS mean_headshot_pct
FROM pm GROUP BY player, team
"""


def season_player_totals(overview: DataFrame) -> DataFrame:
    """Season totals per player and team from side-total rows, each game once."""
    stats = ["kills", "deaths", "assists", "first_kills", "first_deaths"]
    per_map = _per_map_player(overview, *[F.max(c).alias(c) for c in stats])
    totals = (per_map.groupBy("player", "team")
              .agg(F.count(F.lit(1)).alias("maps"), *[F.sum(c).cast("long").alias(c) for c in stats]))
    return totals.withColumn("kd", fraction("kills", "deaths"))


SEASON_PLAYER_TOTALS_SQL = """
WITH pm AS (
  SELECT game_id, player, team, max(kills) AS kills, max(deaths) AS deaths, max(assists) AS assists,
         max(first_kills) AS first_kills, max(first_deaths) AS first_deaths
  FROM overview WHERE side = 'both' GROUP BY game_id, player, team),
t AS (
  SELECT player, team, count(*) AS maps, CAST(sum(kills) AS BIGINT) AS kills,
         CAST(sum(deaths) AS BIGINT) AS deaths, CAST(sum(assists) AS BIGINT) AS assists,
         CAST(sum(first_kills) AS BIGINT) AS first_kills, CAST(sum(first_deaths) AS BIGINT) AS first_deaths
  FROM pm GROUP BY player, team)
SELECT *, CAST(kills AS DOUBLE) / CAST(NULLIF(deaths, 0) AS DOUBLE) AS kd FROM t
"""


def approx_distinct_players(overview: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct (player, team) pairs per tournament and stage.

    HyperLogLog++ sketches are built in every task and merged, so the cost is a
    fixed-size sketch per group regardless of row count. ``rsd`` 0.02 keeps
    the error within 5% with about 95% confidence.
    """
    pair = F.when(F.col("player").isNotNull(), F.struct("player", "team"))
    return (overview.groupBy("tournament", "stage")
            .agg(F.approx_count_distinct(pair, rsd).alias("players")))
