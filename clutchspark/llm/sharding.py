"""Sharding by proportional stratified interleaving.

Rows are shuffled by a seed within their source and given their fractional
rank there. Sorted by that fraction, every stretch of rows holds each source in
its overall proportion, so cutting the order into equal runs gives shards of
equal row counts (at most one apart) that all match the mixture.

Both orderings are computed in parts of bounded size: ranks within a source by
hash bucket, the global order by segment of the fraction. How many rows lie
before a segment follows from the source sizes alone, so nothing is counted
twice and no task sees a whole source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clutchspark.llm.ordering import running_total, seeded_hash

#: Parts into which the global order is cut for sorting.
SEGMENTS = 4096
ROW_OVERHEAD = 16


def assign_shards(docs: DataFrame, shards: int = 40, seed: int = 11) -> DataFrame:
    """Give every row of ``docs`` (doc_id, text, source) a shard and a slot in it.

    Returns doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, law
    (``rows``: shard row counts differ by one at most), shard, slot (gapless
    from 0), grown_shard (null: this law does not keep rows in place when a
    shard is added) and source. A null text counts as empty, a null source is a
    source of its own, repeated rows each get their own slot, and an empty
    table gives an empty result. Other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", "source",
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        seeded_hash(seed, "doc_id").alias("shuffle_key"),
        F.lit(1).cast("long").alias("one"))
    ranked = running_total(rows, "source", "one", ["doc_id", "text_crc32", "size"])
    # Fractional rank (2 * before + 1) / (2 * total); its segment in whole numbers.
    odd = F.col("before") * 2 + 1
    ranked = (ranked.withColumn("fraction", odd / (F.col("total") * 2))
              .withColumn("segment", F.expr(f"((before * 2 + 1) * {SEGMENTS}) div (total * 2)")))

    # Rows of a source of n whose fraction lies below segment / SEGMENTS.
    below = f"(2 * n * segment + {SEGMENTS} + {2 * SEGMENTS - 1}) div {2 * SEGMENTS} - 1"
    starts = (docs.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("segment", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SEGMENTS - 1).cast("long"))))
              .groupBy("segment").agg(F.sum(F.expr(below)).alias("start"), F.sum("n").alias("n_rows")))
    order = Window.partitionBy("segment").orderBy("fraction", "source", "before")
    placed = (ranked.withColumn("within", F.row_number().over(order))
              .join(starts, "segment")
              .withColumn("position", F.col("start") + F.col("within") - 1)
              .withColumn("shard", F.expr(f"(position * {shards}) div n_rows").cast("int")))
    first = F.expr(f"(shard * n_rows + {shards - 1}) div {shards}")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        (F.col("position") - first).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "source")
