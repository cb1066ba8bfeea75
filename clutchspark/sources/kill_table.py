"""The clean kill table: validated, one row per kill, kept current batch by batch.

A table kept by :func:`upsert_kill_feed` is a folder of finished Parquet tables::

    batches/<name>/           valid deliveries of one batch, or of several in
                              folders ``batch=<name>`` of their own
    versions/<n>/kills/       the days that this version changed, by ``kill_date``
    versions/<n>/days/        the folder of every day, of this version or an earlier one
    versions/<n>/merged/      names of the batches in it, written last

A merge only rewrites the days that its kills belong to, so its cost follows
the new deliveries and not the history.

Nothing that readers use is ever overwritten by a merge. A table counts once
Spark has put its ``_SUCCESS`` file in place, and a version once ``merged`` has
one, so a run can stop anywhere: unfinished folders are passed over and the
next run does that step again. The current kills are those of the last version
and of the batches that it lacks, the earliest delivery of each kill_id. That
rule does not depend on the order or the number of times batches are merged.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from clutchspark.functions.utc import utc_date
from clutchspark.plans.kills import earliest_deliveries, split_valid
from clutchspark.sources.schemas import ROUNDS_KILLS

KILL_COLUMNS = [f.name for f in ROUNDS_KILLS.fields]
PARTITION = "kill_date"
BATCH = "batch"
TABLE_SCHEMA = StructType(ROUNDS_KILLS.fields + [StructField(PARTITION, DateType(), True)])


def _write_by_day(kills: DataFrame, path: str) -> None:
    """Write kills by UTC day; small days share a task and large ones are split."""
    (kills.withColumn(PARTITION, utc_date("kill_time")).hint("rebalance", PARTITION)
     .write.mode("overwrite").partitionBy(PARTITION).parquet(path))


def write_clean_kill_feed(rounds_kills: DataFrame, out_dir: str) -> tuple[str, str]:
    """Validate the raw feed and write the clean table and the rejected rows.

    Returns (clean table path, quarantine path). Rejected rows keep all their
    columns plus a ``reason``. Writing is an overwrite, so a re-run on the same
    input produces the same table.
    """
    valid, rejected = split_valid(rounds_kills)
    clean_path, quarantine_path = f"{out_dir}/clean_kills", f"{out_dir}/quarantine"
    _write_by_day(earliest_deliveries(valid), clean_path)
    rejected.write.mode("overwrite").parquet(quarantine_path)
    return clean_path, quarantine_path


def read_kill_table(spark: SparkSession, path: str) -> DataFrame:
    """A table written by day, with the feed's columns (partition column dropped)."""
    return spark.read.schema(TABLE_SCHEMA).parquet(path).select(*KILL_COLUMNS)


def _names(spark: SparkSession, folder: str, finished: str) -> list[str]:
    """Sorted names of the folders in ``folder`` that hold the file ``finished``."""
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = new_path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(new_path(folder)):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(new_path(folder))]
    return sorted(n for n in names if fs.exists(new_path(f"{folder}/{n}/{finished}")))


def _last_version(spark: SparkSession, target: str) -> tuple[str | None, set[str]]:
    """Path of the last finished version, if any, and the names of the batches in it."""
    versions = _names(spark, f"{target}/versions", "merged/_SUCCESS")
    if not versions:
        return None, set()
    path = f"{target}/versions/{versions[-1]}"
    # One short name per ingestion day.
    return path, {r.value for r in spark.read.text(f"{path}/merged").collect()}


def _version_days(spark: SparkSession, version: str | None) -> dict[str, str]:
    """The folder, below ``versions``, that holds each day of a version: one short name per day."""
    if version is None:
        return {}
    return {r.value.rsplit("=", 1)[-1]: r.value for r in spark.read.text(f"{version}/days").collect()}


def _read_days(spark: SparkSession, target: str, folders: Iterable[str]) -> DataFrame:
    paths = [f"{target}/versions/{f}" for f in folders]
    return spark.read.schema(ROUNDS_KILLS).parquet(*paths) if paths else spark.createDataFrame([], ROUNDS_KILLS)


def merge_kill_batch(spark: SparkSession, target: str, batch: DataFrame, name: str | None = None) -> None:
    """Add one batch of raw deliveries to the table at ``target``.

    A new kill_id is inserted; an existing one is replaced only by an earlier
    delivery. Adding a batch again changes nothing, and one that has grown
    since adds what is new, also if a version already holds its ``name``.
    """
    _, merged = _last_version(spark, target)
    _store_batch(target, batch, f"{name}-{uuid.uuid4().hex}" if name in merged else name or uuid.uuid4().hex)


def _store_batch(target: str, batch: DataFrame, name: str) -> None:
    valid, _ = split_valid(batch)
    earliest_deliveries(valid).write.mode("overwrite").parquet(f"{target}/batches/{name}")


def _stored_batches(spark: SparkSession, target: str) -> dict[str, str]:
    """The folder, below ``batches``, of every finished batch by its name."""
    found = {}
    for folder in _names(spark, f"{target}/batches", "_SUCCESS"):
        inner = [n for n in _names(spark, f"{target}/batches/{folder}", "") if n.startswith(f"{BATCH}=")]
        found |= {n.split("=", 1)[1]: f"{folder}/{n}" for n in inner} or {folder: folder}
    return found


def current_kills(spark: SparkSession, target: str) -> DataFrame:
    """The table kept at ``target`` as it stands: one row per valid kill_id."""
    version, merged = _last_version(spark, target)
    new = [folder for name, folder in _stored_batches(spark, target).items() if name not in merged]
    kills = _read_days(spark, target, _version_days(spark, version).values())
    return earliest_deliveries(kills.unionByName(_read_batches(spark, target, new))) if new else kills


def _read_batches(spark: SparkSession, target: str, folders: Iterable[str]) -> DataFrame:
    return spark.read.schema(ROUNDS_KILLS).parquet(*[f"{target}/batches/{f}" for f in folders])


def _days_of(kills: DataFrame) -> set[str]:
    return {r.day.isoformat() for r in kills.select(utc_date("kill_time").alias("day")).distinct().collect()}


def write_version(spark: SparkSession, target: str) -> None:
    """Merge the batches since the last version into a new version, then switch to it.

    The days to rewrite are those of the new kills and those where the table
    holds other deliveries of them; only ids and times are read to find these.
    """
    version, merged = _last_version(spark, target)
    new = {name: folder for name, folder in _stored_batches(spark, target).items() if name not in merged}
    if not new:
        return
    folders = _version_days(spark, version)
    added = _read_batches(spark, target, new.values())
    stored = _read_days(spark, target, folders.values())
    changed = _days_of(added) | _days_of(stored.join(added.select("kill_id"), "kill_id", "left_semi"))
    # An unfinished version keeps its number; the new one takes the next.
    taken = _names(spark, f"{target}/versions", "")
    number = f"{int(taken[-1]) + 1 if taken else 1:08d}"
    path = f"{target}/versions/{number}"
    before = _read_days(spark, target, [f for day, f in folders.items() if day in changed])
    _write_by_day(earliest_deliveries(before.unionByName(added)), f"{path}/kills")
    written = [f"{number}/kills/{n}" for n in _names(spark, f"{path}/kills", "") if n.startswith(PARTITION)]
    kept = [f for day, f in folders.items() if day not in changed]
    for name, lines in (("days", kept + written), ("merged", [*merged, *new])):
        spark.createDataFrame([(n,) for n in sorted(lines)], "value string").coalesce(1).write.text(f"{path}/{name}")


def batch_days(rounds_kills: DataFrame) -> list:
    """The UTC ingestion days present in the feed with their number of deliveries, oldest first.

    This is one row per day, a short list whatever the volume.
    """
    days = (rounds_kills.groupBy(utc_date("ingested_at").alias("day")).agg(F.count(F.lit(1)).alias("deliveries"))
            .orderBy(F.asc_nulls_last("day")).collect())
    return [(r.day, r.deliveries) for r in days]


def upsert_kill_feed(spark: SparkSession, rounds_kills: DataFrame, target: str,
                     stop_after: int | None = None) -> DataFrame:
    """Merge the feed into ``target`` in batches of one ingestion day, oldest first.

    Days stored by an earlier run are skipped, unless the feed has received
    more valid deliveries of that day since. One pass over the feed stores all
    missing days, each as a batch of its own; they count once all are written.
    They are merged into a new version once, at the end. ``stop_after`` ends
    the run after that many days, before that merge. Returns the table as it
    stands.
    """
    _, merged = _last_version(spark, target)
    stored = merged.union(_stored_batches(spark, target))
    valid, _ = split_valid(rounds_kills)
    days = [(day, f"{'undated' if day is None else day.isoformat()}-{deliveries}") for day, deliveries in batch_days(valid)]
    missing = [(day, name) for day, name in days if name not in stored]
    if missing[:stop_after]:
        names = F.broadcast(spark.createDataFrame(missing[:stop_after], f"day date, {BATCH} string"))
        (valid.join(names, utc_date("ingested_at").eqNullSafe(F.col("day"))).drop("day").hint("rebalance", BATCH)
         .write.partitionBy(BATCH).parquet(f"{target}/batches/{uuid.uuid4().hex}"))
    if stop_after is None or len(missing) <= stop_after:
        write_version(spark, target)
    return current_kills(spark, target)
