"""The season by date: award races week by week, and maps of a team that overlap in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clutchspark.functions.text import duration_seconds, label_rtrim_nocase
from clutchspark.functions.utc import DAY_MICROS, HOUR_MICROS, utc_date
from clutchspark.plans.awards import CLUTCH_WEIGHTS, MULTIKILL_WEIGHTS

AWARDS = ("key_player", "clutch_player", "attacker", "defender")


def award_race(kills: DataFrame, overview: DataFrame, maps_scores: DataFrame) -> DataFrame:
    """Who led each of four awards at the end of every week, with the score by then.

    Weeks start on Monday, UTC. An award runs from its first points to the last
    week in which any award gives some; weeks without play repeat the leader.
    Players only gain points, so the leader of a week is the best running total
    of that week or an earlier one: one short row a week is carried on, not
    every player.
    """
    def award(name, points):
        return F.struct(F.lit(name).alias("award"), points.cast("long").alias("points"))

    label = label_rtrim_nocase("kill_type")
    weights = {value: award(name, F.lit(weight)) for name, of in (("key_player", MULTIKILL_WEIGHTS), ("clutch_player", CLUTCH_WEIGHTS))
               for value, weight in of.items()}
    by_label = F.coalesce(*[F.when(label == value, entry) for value, entry in weights.items()])
    from_kills = kills.select(utc_date("kill_time").alias("day"), F.col("eliminator").alias("player"),
                              F.col("eliminator_team").alias("team"), by_label.alias("given"))
    dates = maps_scores.groupBy("game_id", "map").agg(F.min("played_at").alias("played_at"))
    by_side = (F.when(F.col("side") == "attack", award("attacker", F.col("kills")))
               .when(F.col("side") == "defend", award("defender", F.col("kills"))))
    from_maps = (overview.where(F.col("side").isin("attack", "defend")).join(dates, ["game_id", "map"])
                 .select(utc_date("played_at").alias("day"), "player", "team", by_side.alias("given")))
    weekly = (from_kills.unionByName(from_maps).where("given.points > 0")
              .groupBy("given.award", F.trunc("day", "week").alias("week_start"), "player", "team")
              .agg(F.sum("given.points").alias("points")))
    so_far = F.sum("points").over(Window.partitionBy("award", "player", "team").orderBy("week_start"))
    best = (weekly.withColumn("lost", -so_far).groupBy("award", "week_start")
            .agg(F.min(F.struct("lost", "player", "team")).alias("best")))
    # Every award gets a row for each week in which another one gave points.
    weeks = best.select(F.explode(F.array(*map(F.lit, AWARDS))).alias("award"), "week_start",
                        F.lit(None).cast(best.schema["best"].dataType).alias("best"))
    by_week = Window.partitionBy("award").orderBy("week_start")
    until = F.coalesce(F.date_sub(F.lead("week_start").over(by_week), 7), "week_start")
    return (best.unionByName(weeks).groupBy("award", "week_start").agg(F.min("best").alias("best"))
            .select("award", "week_start", until.alias("until"), F.min("best").over(by_week).alias("best")).where("best is not null")
            .select("award", F.explode(F.sequence("week_start", "until", F.expr("interval 7 days"))).alias("week_start"),
                    "best.player", "best.team", (-F.col("best.lost")).alias("score")))


AWARD_RACE_SQL = """
WITH t AS (SELECT game_id, map, min(played_at) AS played_at FROM maps_scores GROUP BY ALL),
w(award, label, weight) AS (VALUES ('key_player', '3k', 2), ('key_player', '4k', 4), ('key_player', '5k', 6),
  ('clutch_player', '1v1', 1), ('clutch_player', '1v2', 3), ('clutch_player', '1v3', 5)),
p AS (
  SELECT award, CAST(date_trunc('week', kill_time) AS DATE) AS week, eliminator AS player, eliminator_team AS team, weight AS points
  FROM rounds_kills JOIN w ON label = rtrim(lower(kill_type))
  UNION ALL
  SELECT CASE side WHEN 'attack' THEN 'attacker' ELSE 'defender' END, CAST(date_trunc('week', played_at) AS DATE), player, team, kills
  FROM overview JOIN t USING (game_id, map) WHERE side IN ('attack', 'defend') AND kills > 0),
span AS (SELECT award, min(week) AS a, (SELECT max(week) FROM p) AS b FROM p GROUP BY award),
weeks AS (SELECT award, CAST(unnest(generate_series(a, b, INTERVAL 7 DAY)) AS DATE) AS week_start FROM span),
total AS (
  SELECT award, week_start, player, team, CAST(sum(points) AS BIGINT) AS score
  FROM weeks JOIN p USING (award) WHERE week <= week_start GROUP BY ALL)
SELECT award, week_start, player, team, score FROM total
QUALIFY row_number() OVER (PARTITION BY award, week_start ORDER BY score DESC, player, team) = 1
"""


def schedule_conflicts(maps_scores: DataFrame) -> DataFrame:
    """Pairs of maps that one team is recorded on at the same time.

    A map lasts from its earliest recorded start to its latest end; rows whose
    duration is not ``mm:ss`` or ``h:mm:ss`` are left out. Maps that only touch
    do not overlap. The later map of a pair starts while the earlier one runs,
    so each map is listed under the hours it covers (days, if it is longer than
    one) and meets only maps that start in these, not all maps of its team.
    """
    known = maps_scores.where(F.col("duration").rlike(r"^([0-9]{2}|[0-9]:[0-9]{2}):[0-9]{2}\z"))
    start = F.unix_micros("played_at")
    maps = (known.select(F.explode(F.array("team_a", "team_b")).alias("team"), "game_id", "map", start.alias("begins"),
                         (start + duration_seconds("duration") * 1_000_000).alias("ends"))
            .groupBy("team", "game_id", "map").agg(F.min("begins").alias("begins"), F.max("ends").alias("ends"))
            .where("ends > begins"))

    def slot(time, width):
        return F.floor(time / width).cast("long")

    width = F.when(F.col("ends") - F.col("begins") > DAY_MICROS, DAY_MICROS).otherwise(HOUR_MICROS).cast("long")
    first = (maps.withColumn("width", width)
             .withColumn("slot", F.explode(F.sequence(slot(F.col("begins"), F.col("width")), slot(F.col("ends") - 1, F.col("width")))))
             .select("team", "width", "slot", F.struct("begins", "game_id", "map").alias("a"), F.col("ends").alias("a_ends")))
    second = (maps.withColumn("width", F.explode(F.array(F.lit(HOUR_MICROS), F.lit(DAY_MICROS)).cast("array<long>")))
              .select("team", "width", slot(F.col("begins"), F.col("width")).alias("slot"),
                      F.struct("begins", "game_id", "map").alias("b"), F.col("ends").alias("b_ends")))
    return (first.join(second, ["team", "width", "slot"]).where("a < b AND b.begins < a_ends")
            .select("team", F.col("a.game_id").alias("first_game_id"), F.col("a.map").alias("first_map"),
                    F.col("b.game_id").alias("second_game_id"), F.col("b.map").alias("second_map"),
                    F.timestamp_micros("b.begins").alias("overlap_start"),
                    F.timestamp_micros(F.least("a_ends", "b_ends")).alias("overlap_end")))


SCHEDULE_CONFLICTS_SQL = """
WITH d AS (
  SELECT *, played_at + to_seconds(list_reduce(CAST(string_split(duration, ':') AS BIGINT[]), lambda a, b: a * 60 + b)) AS ends
  FROM maps_scores WHERE regexp_full_match(duration, '([0-9]{2}|[0-9]:[0-9]{2}):[0-9]{2}')),
m AS (
  SELECT team, game_id, map, min(played_at) AS s, max(ends) AS e FROM (
    SELECT team_a AS team, * FROM d UNION ALL SELECT team_b, * FROM d) GROUP BY ALL HAVING max(ends) > min(played_at))
SELECT team, a.game_id AS first_game_id, a.map AS first_map, b.game_id AS second_game_id, b.map AS second_map,
       b.s AS overlap_start, least(a.e, b.e) AS overlap_end
FROM m a JOIN m b USING (team) WHERE (a.s, a.game_id, a.map) < (b.s, b.game_id, b.map) AND b.s < a.e
"""
