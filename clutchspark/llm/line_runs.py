"""Dropping lines that an earlier document already holds, batch after batch.

The lines seen so far are kept as sorted runs: tables of line hashes, bucketed
and sorted by hash. A new batch is shuffled once by hash and merged with every
run in turn; what no run holds becomes a run of its own. Once a level has
``FANOUT`` runs they are merged into one run of the next level, so a corpus of
n batches is never compared with more than about FANOUT * log(n) runs, and each
hash is rewritten only log(n) times.

Everything here is DataFrame code without Python workers.
"""

from __future__ import annotations

import string
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clutchspark.functions.text import trimmed
from clutchspark.session import cut_lineage, new_run_dir, remove_written

#: Shorter lines (brackets, "Yes.", rules) are no sign of copied text.
LEAST_CHARACTERS = 10
#: Runs of one level that are merged into one of the next.
FANOUT = 3
#: Parts in which a whole table is taken when it does not arrive in batches.
BATCHES = 6

_HASH = ["h1", "h2"]


class SeenLines:
    """Levelled runs of line hashes. Runs never share a hash.

    ``buckets`` is the number of files a run has; it defaults to the session's
    shuffle partitions, so that a batch meets the runs without moving them.
    Call :meth:`close` once no further batch follows.
    """

    def __init__(self, spark: SparkSession, buckets: int | None = None):
        self.spark = spark
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]
        self.paths: dict[str, str] = {}

    def without_seen(self, keys: DataFrame) -> DataFrame:
        """Rows of ``keys`` (h1, h2, ...) whose hash is in no run."""
        for name in sum(self.levels, []):
            keys = keys.join(self.spark.table(name).select(_HASH), _HASH, "left_anti")
        return keys

    def add(self, keys: DataFrame) -> DataFrame:
        """Write ``keys``, which no run holds yet, as a new run and return it."""
        name = self._write(keys)
        self.levels[0].append(name)
        return self.spark.table(name)

    def close(self) -> None:
        """Remove all runs."""
        for level in self.levels:
            self._drop(level)
        self.levels = [[]]

    def compact(self, level: int = 0) -> None:
        """Merge the runs of every level that is full. Frames that still read them fail afterwards."""
        if len(self.levels[level]) < FANOUT:
            return
        if len(self.levels) == level + 1:
            self.levels.append([])
        self.compact(level + 1)
        old = self.levels[level]
        merged = self._write(reduce(DataFrame.union, map(self.spark.table, old)))
        self.levels[level + 1].append(merged)
        self.levels[level] = []
        self._drop(old)

    def _write(self, keys: DataFrame) -> str:
        name, path = f"line_run_{uuid.uuid4().hex}", new_run_dir(self.spark, "line_runs")
        (keys.repartition(self.buckets, *_HASH).write.bucketBy(self.buckets, *_HASH).sortBy(*_HASH)
         .option("path", path).saveAsTable(name))
        self.paths[name] = path
        return name

    def _drop(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")  # external: the files stay
            remove_written(self.spark, [self.paths.pop(name)])


def line_key(line: Column) -> Column:
    """What makes two lines equal: the text between white space, ASCII letters in lower case."""
    return F.translate(trimmed(line), string.ascii_uppercase, string.ascii_lowercase)


def drop_seen_lines(batch: DataFrame, seen: SeenLines, least: int = LEAST_CHARACTERS) -> DataFrame:
    """Drop lines of ``batch`` (doc_id, text) that an earlier batch or document holds.

    Within the batch the smallest doc_id keeps its lines, all of them, also if
    it repeats one itself; a null id is the smallest, and rows that share an id
    are one document. Lines whose key is shorter than ``least`` characters stay.
    The batch's own lines are added to ``seen`` before this returns, so each
    batch must be passed once only.

    Returns doc_id, kept_text, n_lines (before dropping) and n_dropped, one row
    for each row of ``batch``. A null or empty text is one empty line. Other
    columns are ignored.
    """
    docs = batch.select("doc_id", F.xxhash64("text").alias("text_hash"),
                        F.split(F.coalesce("text", F.lit("")), "\n").alias("lines"))
    keyed = (docs.select("doc_id", "text_hash", F.posexplode("lines").alias("place", "line"))
             .withColumn("key", line_key(F.col("line"))).where(F.length("key") >= least))
    seen.compact()
    written: list[str] = []
    lines = cut_lineage(keyed.select(F.struct("doc_id").alias("doc"), "text_hash", "place", F.xxhash64("key").alias("h1"),
                                     F.xxhash64(F.lit(1), "key").alias("h2")).distinct(), written)
    fresh = seen.add(seen.without_seen(lines.groupBy(*_HASH).agg(F.min("doc").alias("doc"))))
    # Joined by document too, so a line that very many documents share is spread over all tasks.
    places = (lines.join(fresh, [*_HASH, "doc"], "left_anti").groupBy("doc", "text_hash")
              .agg(F.sort_array(F.collect_list("place")).alias("places")))
    # Between two dropped lines lies a stretch of kept ones.
    gaps = F.arrays_zip(F.concat(F.array(F.lit(-1)), "places").alias("after"), F.col("places").alias("before"))
    dropped = cut_lineage(places.select(F.col("doc.doc_id").alias("of_doc"), F.col("text_hash").alias("of_text"),
                                        gaps.alias("gaps"), F.size("places").alias("n_dropped")))
    remove_written(batch.sparkSession, written)
    n_lines = F.size("lines")
    # Merged whatever the size: packed gaps take far more memory than their files let Spark expect.
    stretches = F.transform("gaps", lambda g: F.slice(
        "lines", g["after"] + 2, F.coalesce(g["before"], n_lines) - g["after"] - 1))
    return (docs.join(dropped.hint("merge"), F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_hash") == F.col("of_text")), "left")
            .select("doc_id", F.array_join(F.when(F.col("gaps").isNull(), F.col("lines")).otherwise(F.flatten(stretches)),
                                           "\n").alias("kept_text"),
                    n_lines.cast("long").alias("n_lines"),
                    F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped")))


def drop_repeated_lines(docs: DataFrame, batches: int = BATCHES, least: int = LEAST_CHARACTERS) -> DataFrame:
    """:func:`drop_seen_lines` over a whole table, taken in ``batches`` ranges of doc_id.

    ``doc_id`` must be a number. The result does not depend on where the ranges
    end; more of them need less shuffle space at a time.
    """
    spark = docs.sparkSession
    cuts = docs.agg(F.percentile_approx("doc_id", [k / batches for k in range(1, batches)], 1000)).first()[0]
    doc_id, bounds = F.col("doc_id"), sorted(set(cuts or []))
    ranges = [(doc_id > low) & (doc_id <= high) for low, high in zip(bounds, bounds[1:])]
    if bounds:
        ranges = [doc_id.isNull() | (doc_id <= bounds[0]), *ranges, doc_id > bounds[-1]]
    seen = SeenLines(spark)
    try:
        parts = [drop_seen_lines(docs.where(r), seen, least) for r in ranges or [F.lit(True)]]
    finally:
        seen.close()
    return reduce(DataFrame.union, parts)
