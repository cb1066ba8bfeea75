"""Structured Streaming jobs over the kill feed.

Hourly counts and sessions deduplicate re-delivered kills in checkpointed state
bounded by a watermark on ``kill_time``; the scoreboard, which counts kills
however late, stores the deliveries themselves. Results leave the query in update mode through
``foreachBatch`` into an append-only log partitioned by ``batch_id``: a
micro-batch replayed after a failure overwrites its own partition with the
same rows, so the sink is exactly-once. The current result is the log read
back, keeping the newest row per key.

Restarting a job with the same checkpoint folder continues from the committed
offsets and state; nothing is counted twice.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StructField, StructType

from clutchspark.functions.utc import utc_hour
from clutchspark.sources.schemas import ROUNDS_KILLS

LATENESS = "10 days"
SESSION_GAP = "5 minutes"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def read_kill_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The kill feed at ``path`` (a folder of Parquet files, or one file) as a stream.

    The file source watches folders (and their subfolders); a single file is
    read through a glob that matches only that file.
    """
    if _is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    # Landing folders often nest files by arrival day; all levels are read.
    reader = spark.readStream.schema(ROUNDS_KILLS).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def hourly_kill_counts(kills: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Distinct kills per tournament, map and UTC hour of ``kill_time``.

    The hour is the event-time column: deduplication state and counts for an
    hour are dropped once the watermark (latest hour seen minus ``lateness`` and one hour)
    passes it, so state stays bounded however long the stream runs.
    """
    return (kills.where(F.col("kill_id").isNotNull() & F.col("kill_time").isNotNull())
            .select("tournament", "map", "kill_id",
                    utc_hour("kill_time").alias("window_start"))
            .withWatermark("window_start", f"{lateness} 1 hour")  # an hour starts before its kills
            .dropDuplicates(["tournament", "map", "window_start", "kill_id"])
            .groupBy("tournament", "map", "window_start")
            .agg(F.count(F.lit(1)).alias("kills")))


def _unique_kills(kills: DataFrame, lateness: str) -> DataFrame:
    """Each kill once. A kill_id used for another player or time is another kill."""
    return (kills.where(F.col("kill_id").isNotNull() & F.col("kill_time").isNotNull())
            .withWatermark("kill_time", lateness)
            .dropDuplicates(["kill_id", "eliminator", "eliminator_team", "kill_time"]))


DELIVERIES = (StructType().add("game_id", "long").add("kill_id", "long").add("kill_time", "timestamp")
              .add("eliminator", "string").add("eliminator_team", "string")
              .add("eliminated", "string").add("eliminated_team", "string"))
SCOREBOARD = (StructType().add("game_id", "long").add("player", "string").add("team", "string")
              .add("kills", "long").add("deaths", "long").add("last_kill_time", "timestamp"))


def scoreboard(kills: DataFrame) -> DataFrame:
    """Kills, deaths and latest kill time per game, player and team.

    Kills and deaths count distinct kill_ids, so repeated deliveries change nothing.
    """
    roles = F.inline(F.array(
        F.struct(F.col("eliminator").alias("player"), F.col("eliminator_team").alias("team"),
                 F.lit(True).alias("is_kill")),
        F.struct(F.col("eliminated").alias("player"), F.col("eliminated_team").alias("team"),
                 F.lit(False).alias("is_kill"))))
    return (kills.select("game_id", "kill_id", "kill_time", roles)
            .groupBy("game_id", "player", "team", "is_kill", "kill_id")
            .agg(F.max("kill_time").alias("kill_time"))
            .groupBy("game_id", "player", "team")
            .agg(F.count_if("is_kill").alias("kills"), F.count_if(~F.col("is_kill")).alias("deaths"),
                 F.max("kill_time").alias("last_kill_time")))


def _write_scores(log_dir: str):
    """Store a micro-batch's deliveries, then score the games that it touches from all stored ones."""
    stored_dir = f"{log_dir}_deliveries"
    with_batch = StructType(DELIVERIES.fields + [StructField("batch_id", LongType(), True)])

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, path = batch.sparkSession, f"{stored_dir}/batch_id={batch_id}"
        (batch.where(F.col("kill_id").isNotNull() & F.col("kill_time").isNotNull())
         .select(DELIVERIES.fieldNames()).write.mode("overwrite").parquet(path))
        touched = spark.read.schema(DELIVERIES).parquet(path).select(F.col("game_id").alias("touched")).distinct()
        stored = spark.read.schema(with_batch).parquet(stored_dir).where(F.col("batch_id") <= batch_id)
        games = stored.join(touched, F.col("game_id").eqNullSafe(F.col("touched")), "left_semi")
        scoreboard(games).write.mode("overwrite").parquet(f"{log_dir}/batch_id={batch_id}")
    return write


def run_scoreboard(kills: DataFrame, log_dir: str, checkpoint: str, available_now: bool = True):
    """Keep the scoreboard of a kill stream in the batch log.

    Deliveries are stored beside the log, so a kill counts once however late it
    or its copies arrive, and no state has to be kept for games that are over.
    """
    return _run(kills, _write_scores(log_dir), "append", checkpoint, available_now)


_SESSION_ROWS = "player string, team string, first long, last long, kills long"
_SESSION_STATE = "firsts array<long>, lasts array<long>, counts array<long>"


def _merge_sessions(runs: list[tuple[int, int, int]], gap: int) -> list[tuple[int, int, int]]:
    """Merge (first, last, count) runs; quiet of more than ``gap`` splits them."""
    merged: list[tuple[int, int, int]] = []
    for first, last, count in sorted(runs):
        if merged and first - merged[-1][1] <= gap:
            start, end, before = merged.pop()
            first, last, count = start, max(end, last), before + count
        merged.append((first, last, count))
    return merged


def _session_updater(gap: int):
    """Update one player's open sessions; all times are microseconds."""
    def update(key, batches, state: GroupState):
        if state.hasTimedOut:
            state.remove()
            return
        stored = [tuple(int(v) for v in run) for run in zip(*state.get)] if state.exists else []
        kills = [(int(t), int(t), 1) for rows in batches for t in rows["at"]]
        sessions = _merge_sessions(stored + kills, gap)
        # A session that the watermark has passed can get no further kill.
        watermark = state.getCurrentWatermarkMs()
        still_open = [s for s in sessions if s[1] + gap >= watermark * 1000]
        if still_open:
            state.update(tuple(list(column) for column in zip(*still_open)))
            state.setTimeoutTimestamp(max((still_open[-1][1] + gap) // 1000, watermark) + 1)
        elif state.exists:
            state.remove()
        changed = [s for s in sessions if s not in stored]
        yield pd.DataFrame([(*key, *s) for s in changed], columns=["player", "team", "first", "last", "kills"])
    return update


def kill_sessions(kills: DataFrame, gap: str = SESSION_GAP, lateness: str = LATENESS) -> DataFrame:
    """Each player's kills grouped into sessions split by more than ``gap`` of quiet.

    A session runs from its first kill to its last kill plus ``gap``; a gap of
    exactly ``gap`` keeps the session going. State per player holds only the
    sessions that a kill up to ``lateness`` late can still reach, so a late
    kill that bridges two sessions merges them. Each update emits the sessions
    that changed; :func:`current_sessions` resolves merged ones.
    """
    gap_micros = pd.Timedelta(gap) // pd.Timedelta("1us")
    return (_unique_kills(kills, lateness)
            .select(F.col("eliminator").alias("player"), F.col("eliminator_team").alias("team"),
                    "kill_time", F.unix_micros("kill_time").alias("at"))
            .groupBy("player", "team")
            .applyInPandasWithState(_session_updater(gap_micros), _SESSION_ROWS, _SESSION_STATE,
                                    "update", GroupStateTimeout.EventTimeTimeout)
            .select("player", "team", F.timestamp_micros("first").alias("session_start"),
                    F.timestamp_micros(F.col("last") + gap_micros).alias("session_end"), "kills"))


def _write_batch(log_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_dir}/batch_id={batch_id}")
    return write


def _run(stream: DataFrame, write, mode: str, checkpoint: str, available_now: bool):
    writer = stream.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception():
            raise query.exception()
        return query
    return writer.start()


def run_to_log(result: DataFrame, log_dir: str, checkpoint: str, available_now: bool = True):
    """Run a streaming aggregate in update mode into the batch log.

    With ``available_now`` the query processes everything present and stops;
    otherwise it keeps running and the handle is returned.
    """
    return _run(result, _write_batch(log_dir), "update", checkpoint, available_now)


def _read_log(spark: SparkSession, log_dir: str, schema: StructType) -> DataFrame:
    with_batch = StructType(schema.fields + [StructField("batch_id", LongType(), True)])
    return spark.read.schema(with_batch).parquet(log_dir)


def latest_rows(spark: SparkSession, log_dir: str, schema, keys: list[str]) -> DataFrame:
    """The newest logged row per key (the stream's current result)."""
    log = _read_log(spark, log_dir, schema)
    values = [c for c in schema.fieldNames() if c not in keys]
    newest = F.max_by(F.struct(*values), "batch_id").alias("v")
    return log.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def current_sessions(spark: SparkSession, log_dir: str, schema) -> DataFrame:
    """The sessions as they stand, from a log where merged sessions were re-emitted.

    When sessions merge, the log keeps the older, smaller sessions too. Every
    logged session lies inside the final session that absorbed it, so the
    final sessions are the islands of overlapping logged intervals per player
    (a running maximum of ``session_end`` ordered by start); each island's row
    is the logged one spanning it, newest batch first.
    """
    log = _read_log(spark, log_dir, schema)
    by_start = Window.partitionBy("player", "team").orderBy("session_start", "session_end", "batch_id")
    before = by_start.rowsBetween(Window.unboundedPreceding, -1)
    islands = (log.withColumn("reach", F.max("session_end").over(before))
               .withColumn("new_island", F.col("reach").isNull() | (F.col("session_start") >= F.col("reach")))
               .withColumn("island", F.sum(F.col("new_island").cast("int"))
                           .over(by_start.rowsBetween(Window.unboundedPreceding, 0))))
    span = islands.groupBy("player", "team", "island").agg(
        F.min("session_start").alias("lo"), F.max("session_end").alias("hi"))
    full = islands.join(span, ["player", "team", "island"]).where(
        (F.col("session_start") == F.col("lo")) & (F.col("session_end") == F.col("hi")))
    newest = F.max_by("kills", "batch_id").alias("kills")
    return (full.groupBy("player", "team", "session_start", "session_end").agg(newest)
            .select("player", "team", "session_start", "session_end", "kills"))


KILL_STREAM_HOURLY_COUNTS_SQL = """
SELECT tournament, map, date_trunc('hour', kill_time) AS window_start, count(DISTINCT kill_id) AS kills
FROM rounds_kills WHERE kill_id IS NOT NULL AND kill_time IS NOT NULL
GROUP BY tournament, map, date_trunc('hour', kill_time)
"""

LIVE_MATCH_SCOREBOARD_SQL = """
WITH r AS (
  SELECT game_id, eliminator AS player, eliminator_team AS team, kill_id, kill_time, true AS is_kill
  FROM rounds_kills WHERE kill_id IS NOT NULL AND kill_time IS NOT NULL
  UNION ALL
  SELECT game_id, eliminated, eliminated_team, kill_id, kill_time, false
  FROM rounds_kills WHERE kill_id IS NOT NULL AND kill_time IS NOT NULL)
SELECT game_id, player, team, count(DISTINCT kill_id) FILTER (WHERE is_kill) AS kills,
       count(DISTINCT kill_id) FILTER (WHERE NOT is_kill) AS deaths, max(kill_time) AS last_kill_time
FROM r GROUP BY game_id, player, team
"""

KILL_STREAM_SESSIONS_SQL = """
WITH k AS (
  SELECT DISTINCT kill_id, eliminator, eliminator_team, kill_time FROM rounds_kills
  WHERE kill_id IS NOT NULL AND kill_time IS NOT NULL),
g AS (
  SELECT eliminator AS player, eliminator_team AS team, kill_time,
         CASE WHEN lag(kill_time) OVER w IS NULL
                OR kill_time - lag(kill_time) OVER w > INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS starts
  FROM k WINDOW w AS (PARTITION BY eliminator, eliminator_team ORDER BY kill_time)),
s AS (
  SELECT *, sum(starts) OVER (PARTITION BY player, team ORDER BY kill_time
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM g)
SELECT player, team, min(kill_time) AS session_start,
       max(kill_time) + INTERVAL 5 MINUTE AS session_end, count(*) AS kills
FROM s GROUP BY player, team, session
"""
