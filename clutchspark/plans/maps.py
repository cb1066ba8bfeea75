"""Map insights: side win shares, durations, popularity, overtime and win methods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clutchspark.functions.numeric import fraction, half_up_sql, ratio_half_up
from clutchspark.functions.text import SUMMARY_STAGE, duration_seconds
from clutchspark.plans.records import ONE_PER_GAME_SQL


def map_win_patterns(maps_scores: DataFrame) -> DataFrame:
    """Per tournament, stage and map, the share of rounds won on attack and on defence.

    A map row with any of its four side scores missing is skipped entirely.
    Shares are fractions rounded half up to 2 places, so the two may add to 1.01.
    """
    a_att, a_def = F.col("team_a_attacker_score"), F.col("team_a_defender_score")
    b_att, b_def = F.col("team_b_attacker_score"), F.col("team_b_defender_score")
    total = a_att + a_def + b_att + b_def
    sums = (maps_scores.groupBy("tournament", "stage", "map")
            .agg(F.sum(F.when(total.isNotNull(), a_att + b_att)).alias("attack"),
                 F.sum(F.when(total.isNotNull(), a_def + b_def)).alias("defense"),
                 F.sum(total).alias("rounds")))
    return sums.select("tournament", "stage", "map",
                       ratio_half_up("attack", "rounds").alias("attack_win_rate"),
                       ratio_half_up("defense", "rounds").alias("defense_win_rate"))


MAP_WIN_PATTERNS_SQL = f"""
WITH s AS (
  SELECT tournament, stage, map,
         sum(team_a_attacker_score + team_b_attacker_score
             + 0 * (team_a_defender_score + team_b_defender_score)) AS attack,
         sum(team_a_defender_score + team_b_defender_score
             + 0 * (team_a_attacker_score + team_b_attacker_score)) AS defense,
         sum(team_a_attacker_score + team_a_defender_score
             + team_b_attacker_score + team_b_defender_score) AS rounds
  FROM maps_scores GROUP BY tournament, stage, map)
SELECT tournament, stage, map, {half_up_sql('attack', 'rounds')} AS attack_win_rate,
       {half_up_sql('defense', 'rounds')} AS defense_win_rate
FROM s
"""


def map_duration_range(maps_scores: DataFrame) -> DataFrame:
    """Per map, the smallest and largest duration compared as text.

    Kept for parity with the season report, where ``'1:02:00'`` sorts below
    ``'38:10'``; see :func:`map_duration_range_parsed` for elapsed-time order.
    """
    return (maps_scores.groupBy("map")
            .agg(F.min("duration").alias("shortest_duration"),
                 F.max("duration").alias("longest_duration")))


MAP_DURATION_RANGE_SQL = """
SELECT map, min(duration) AS shortest_duration, max(duration) AS longest_duration
FROM maps_scores GROUP BY map
"""


def map_duration_range_parsed(maps_scores: DataFrame) -> DataFrame:
    """Per map, the shortest and longest duration by elapsed seconds.

    Each extreme keeps its original text; equal seconds written differently
    resolve to the smaller text. Both come from one aggregation over
    (seconds, text) pairs.
    """
    seconds = duration_seconds("duration")
    known = F.when(seconds.isNotNull(), F.struct(seconds.alias("s"), F.col("duration").alias("d")))
    longest_first = F.when(seconds.isNotNull(), F.struct((-seconds).alias("s"), F.col("duration").alias("d")))
    ext = (maps_scores.groupBy("map")
           .agg(F.min(known).alias("lo"), F.min(longest_first).alias("hi")))
    return ext.select("map",
                      F.col("lo.d").alias("shortest_duration"),
                      F.col("hi.d").alias("longest_duration"),
                      F.col("lo.s").alias("shortest_seconds"),
                      (-F.col("hi.s")).alias("longest_seconds"))


_SECONDS_SQL = """(CASE WHEN regexp_full_match(trim(duration), '[0-9]+:[0-9]{1,2}(:[0-9]{1,2})?') THEN
   CASE WHEN len(string_split(trim(duration), ':')) = 3
        THEN CAST(string_split(trim(duration), ':')[1] AS BIGINT) * 3600
           + CAST(string_split(trim(duration), ':')[2] AS BIGINT) * 60
           + CAST(string_split(trim(duration), ':')[3] AS BIGINT)
        ELSE CAST(string_split(trim(duration), ':')[1] AS BIGINT) * 60
           + CAST(string_split(trim(duration), ':')[2] AS BIGINT) END END)"""

MAP_DURATION_RANGE_PARSED_SQL = f"""
WITH parsed AS (SELECT map, duration, {_SECONDS_SQL} AS secs FROM maps_scores),
ranked AS (
  SELECT map, duration, secs,
         row_number() OVER (PARTITION BY map ORDER BY secs ASC NULLS LAST, duration ASC) AS lo,
         row_number() OVER (PARTITION BY map ORDER BY secs DESC NULLS LAST, duration ASC) AS hi
  FROM parsed)
SELECT map,
       max(CASE WHEN lo = 1 AND secs IS NOT NULL THEN duration END) AS shortest_duration,
       max(CASE WHEN hi = 1 AND secs IS NOT NULL THEN duration END) AS longest_duration,
       max(CASE WHEN lo = 1 THEN secs END) AS shortest_seconds,
       max(CASE WHEN hi = 1 THEN secs END) AS longest_seconds
FROM ranked GROUP BY map
"""


def most_played_maps(maps_stats: DataFrame) -> DataFrame:
    """Rows per map in the map summary, leaving out all summary rows."""
    detail = maps_stats.where(
        F.col("map").isNotNull() & F.col("stage").isNotNull()
        & ~F.lower(F.col("map")).startswith("all") & (F.col("stage") != SUMMARY_STAGE))
    return detail.groupBy("map").agg(F.count(F.lit(1)).alias("total_played"))


MOST_PLAYED_MAPS_SQL = """
SELECT map, count(*) AS total_played FROM maps_stats
WHERE map IS NOT NULL AND stage IS NOT NULL AND lower(map) NOT LIKE 'all%'
  AND stage <> 'All Stages'
GROUP BY map
"""


def overtime_share(maps_by_game: DataFrame) -> DataFrame:
    """Per map, maps that went past 24 rounds and their share of all maps.

    Expects one row per game (see ``operators.dedupe.one_per_key``).
    """
    overtime = (F.col("team_a_score") + F.col("team_b_score")) > 24
    counts = (maps_by_game.groupBy("map")
              .agg(F.count(F.lit(1)).alias("maps"), F.count_if(overtime).alias("overtime_maps")))
    return counts.withColumn("overtime_share", fraction("overtime_maps", "maps"))


OVERTIME_SHARE_SQL = f"""
WITH g AS ({ONE_PER_GAME_SQL}),
c AS (
  SELECT map, count(*) AS maps,
         count(*) FILTER (WHERE team_a_score + team_b_score > 24) AS overtime_maps
  FROM g GROUP BY map)
SELECT map, maps, overtime_maps, CAST(overtime_maps AS DOUBLE) / CAST(maps AS DOUBLE) AS overtime_share
FROM c
"""


def win_method_shares(win_loss_methods_count: DataFrame) -> DataFrame:
    """Per map, the share of rounds won by elimination, detonation, defuse and time."""
    methods = {"eliminations": "elimination_share", "detonated": "detonation_share",
               "defused": "defuse_share", "time_expiry": "time_expiry_share"}
    sums = (win_loss_methods_count.groupBy("map")
            .agg(*[F.sum(F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c) for c in methods]))
    rounds = sum((F.col(c) for c in methods), F.lit(0))
    with_rounds = sums.withColumn("rounds", rounds.cast("long"))
    return with_rounds.select("map", "rounds",
                              *[fraction(c, "rounds").alias(share) for c, share in methods.items()])


WIN_METHOD_SHARES_SQL = """
WITH s AS (
  SELECT map, sum(coalesce(eliminations, 0)) AS e, sum(coalesce(detonated, 0)) AS d,
         sum(coalesce(defused, 0)) AS f, sum(coalesce(time_expiry, 0)) AS t
  FROM win_loss_methods_count GROUP BY map)
SELECT map, CAST(e + d + f + t AS BIGINT) AS rounds,
       CAST(e AS DOUBLE) / CAST(NULLIF(e + d + f + t, 0) AS DOUBLE) AS elimination_share,
       CAST(d AS DOUBLE) / CAST(NULLIF(e + d + f + t, 0) AS DOUBLE) AS detonation_share,
       CAST(f AS DOUBLE) / CAST(NULLIF(e + d + f + t, 0) AS DOUBLE) AS defuse_share,
       CAST(t AS DOUBLE) / CAST(NULLIF(e + d + f + t, 0) AS DOUBLE) AS time_expiry_share
FROM s
"""


def approx_duration_quantiles(maps_by_game: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per map, approximate median and 90th percentile of map duration in seconds.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so each
    task summarises its rows before the shuffle; with ``accuracy`` 10000 the
    returned value's rank is within 1/10000 of the count of the exact rank.
    Expects one row per game, with the non-NULL duration where a copy has one.
    """
    seconds = duration_seconds("duration")
    timed = maps_by_game.select("map", seconds.alias("secs")).where(F.col("secs").isNotNull())
    return (timed.groupBy("map")
            .agg(F.count(F.lit(1)).alias("maps"),
                 F.percentile_approx("secs", [0.5, 0.9], accuracy).alias("q"))
            .select("map", "maps", F.col("q")[0].cast("double").alias("median_seconds"),
                    F.col("q")[1].cast("double").alias("p90_seconds")))
