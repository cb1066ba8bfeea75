"""Players map by map: recent form, checks against the kill events, and the sheets of each series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clutchspark.functions.numeric import fraction
from clutchspark.functions.text import series_score

#: Maps that count as a player's recent form.
RECENT_MAPS = 10


def player_form_timeline(overview: DataFrame, maps_scores: DataFrame) -> DataFrame:
    """After every map, the kill-death ratio and mean combat score over the player's latest ten maps.

    One row per player, team and map whose date is known. Repeated rows count
    once, with the larger of differing numbers. Fewer maps count at the start
    of a season, and a player who changes team starts afresh. The window runs
    over the maps of one player in one team.
    """
    lines = (overview.where(F.col("side") == "both").groupBy("game_id", "map", "player", "team")
             .agg(*[F.max(c).alias(c) for c in ("kills", "deaths", "average_combat_score")]))
    dates = maps_scores.groupBy("game_id", "map").agg(F.min("played_at").alias("played_at"))
    recent = (Window.partitionBy("player", "team").orderBy("played_at", "game_id", "map")
              .rowsBetween(1 - RECENT_MAPS, 0))
    return lines.join(dates, ["game_id", "map"]).select(
        "player", "team", "game_id", "map", "played_at",
        fraction(F.sum("kills").over(recent), F.sum("deaths").over(recent)).alias("recent_kd"),
        F.avg("average_combat_score").over(recent).alias("recent_combat_score"))


PLAYER_FORM_TIMELINE_SQL = """
WITH l AS (SELECT game_id, map, player, team, max(kills) AS k, max(deaths) AS d, max(average_combat_score) AS s
           FROM overview WHERE side = 'both' GROUP BY ALL),
t AS (SELECT game_id, map, min(played_at) AS played_at FROM maps_scores GROUP BY ALL)
SELECT player, team, game_id, map, played_at, sum(k) OVER w / nullif(CAST(sum(d) OVER w AS DOUBLE), 0) AS recent_kd,
       avg(s) OVER w AS recent_combat_score
FROM l JOIN t USING (game_id, map)
WINDOW w AS (PARTITION BY player, team ORDER BY played_at, game_id, map ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""


def player_stats_reconciliation(overview: DataFrame, kills: DataFrame) -> DataFrame:
    """Reported kills and deaths of every player on every map beside those of the kill events.

    ``status`` is ``not_reported`` for players whom only the events know,
    ``agrees`` or ``differs``. A kill delivered twice counts once.
    """
    keys = ["game_id", "player", "team"]
    reported = (overview.where(F.col("side") == "both").groupBy(*keys)
                .agg(F.max("kills").cast("long").alias("reported_kills"), F.max("deaths").cast("long").alias("reported_deaths"),
                     F.lit(True).alias("reported")))
    roles = F.array(F.struct(F.col("eliminator").alias("player"), F.col("eliminator_team").alias("team"), F.lit(1).alias("kill")),
                    F.struct(F.col("eliminated").alias("player"), F.col("eliminated_team").alias("team"), F.lit(0).alias("kill")))
    events = (kills.select("kill_id", "game_id", F.inline(roles)).distinct().groupBy(*keys)
              .agg(F.count_if(F.col("kill") == 1).alias("event_kills"), F.count_if(F.col("kill") == 0).alias("event_deaths")))
    both = reported.join(events, keys, "full").withColumns(
        {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("event_kills", "event_deaths")})
    same = (F.col("reported_kills").eqNullSafe(F.col("event_kills"))
            & F.col("reported_deaths").eqNullSafe(F.col("event_deaths")))
    status = F.when(F.col("reported").isNull(), "not_reported").when(same, "agrees").otherwise("differs")
    return both.select(*keys, "reported_kills", "reported_deaths", "event_kills", "event_deaths", status.alias("status"))


PLAYER_STATS_RECONCILIATION_SQL = """
WITH r AS (SELECT game_id, player, team, max(kills) AS k, max(deaths) AS d FROM overview WHERE side = 'both' GROUP BY ALL),
e AS (
  SELECT game_id, player, team, count(DISTINCT killed) AS k, count(DISTINCT died) AS d FROM (
    SELECT game_id, eliminator AS player, eliminator_team AS team, kill_id AS killed, NULL AS died FROM rounds_kills
    UNION ALL
    SELECT game_id, eliminated, eliminated_team, NULL, kill_id FROM rounds_kills) GROUP BY ALL)
SELECT game_id, player, team, CAST(r.k AS BIGINT) AS reported_kills, CAST(r.d AS BIGINT) AS reported_deaths,
       coalesce(e.k, 0) AS event_kills, coalesce(e.d, 0) AS event_deaths,
       CASE WHEN r.k IS NULL THEN 'not_reported' WHEN r.k = coalesce(e.k, 0) AND r.d = coalesce(e.d, 0) THEN 'agrees'
            ELSE 'differs' END AS status
FROM r FULL JOIN e USING (game_id, player, team)
"""


def match_sheets(series: DataFrame, maps_scores: DataFrame, kills: DataFrame) -> DataFrame:
    """One sheet per series: its result, the maps in playing order and the players with the most kills.

    ``series`` has one row per match_id. Maps and kills delivered twice count
    once. A forfeited series has empty lists and no kills. The lists are short:
    the maps of one series, and the players who share its highest number.
    """
    result = F.concat(F.col("map"), F.lit(" "), series_score("team_a_score", "team_b_score"))
    maps = (maps_scores.select("match_id", "played_at", "game_id", result.alias("result")).distinct().groupBy("match_id")
            .agg(F.sort_array(F.collect_list(F.struct("played_at", "game_id", "result"))).alias("maps")))
    per_player = (kills.select("match_id", "eliminator", "eliminator_team", "kill_id").distinct()
                  .groupBy("match_id", "eliminator", "eliminator_team").agg(F.count(F.lit(1)).alias("kills")))
    # Players are gathered by number of kills first, so only those at the top are carried on.
    top = (per_player.groupBy("match_id", "kills").agg(F.sort_array(F.collect_set("eliminator")).alias("players"))
           .groupBy("match_id").agg(F.max(F.struct("kills", "players")).alias("top")))
    none = F.array().cast("array<string>")
    return (series.join(maps, "match_id", "left").join(top, "match_id", "left")
            .select("match_id", "tournament", "match_name", series_score("team_a_score", "team_b_score").alias("final_score"),
                    "match_result", F.coalesce("maps.result", none).alias("maps"), F.coalesce("top.players", none).alias("top_players"),
                    F.coalesce("top.kills", F.lit(0)).cast("long").alias("top_kills")))


MATCH_SHEETS_SQL = """
WITH m AS (
  SELECT match_id, list(r ORDER BY played_at, game_id, r) AS maps FROM (
    SELECT DISTINCT match_id, played_at, game_id, map || ' ' || team_a_score || ':' || team_b_score AS r FROM maps_scores)
  GROUP BY match_id),
k AS (SELECT match_id, eliminator, count(DISTINCT kill_id) AS n FROM rounds_kills GROUP BY match_id, eliminator, eliminator_team),
t AS (SELECT match_id, max(n) AS n FROM k GROUP BY match_id),
p AS (SELECT match_id, n, list(DISTINCT eliminator ORDER BY eliminator) AS players FROM k JOIN t USING (match_id, n) GROUP BY ALL)
SELECT match_id, tournament, match_name,
       coalesce(CAST(team_a_score AS VARCHAR), '') || ':' || coalesce(CAST(team_b_score AS VARCHAR), '') AS final_score,
       match_result, coalesce(maps, []) AS maps, coalesce(players, []) AS top_players, coalesce(n, 0) AS top_kills
FROM (SELECT DISTINCT ON (match_id) * FROM scores) LEFT JOIN m USING (match_id) LEFT JOIN p USING (match_id)
"""
