"""A seeded shuffle within each source that no single task has to hold.

Rows are ordered by a seeded hash. The hash range is cut into a fixed number of
buckets, so the rows of one source, however many, are ranked bucket by bucket
in separate tasks and then shifted by what the earlier buckets hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hash buckets per source. The largest source is ranked in this many parts.
BUCKETS = 4096


def seeded_hash(seed: int, *columns: str) -> Column:
    return F.xxhash64(F.lit(seed), *columns)


def hash_bucket(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 52).cast("int")


def running_total(rows: DataFrame, group: str, amount: str, ties: list[str]) -> DataFrame:
    """Add ``before`` and ``total``: the sum of ``amount`` ahead of each row, and in its whole group.

    ``rows`` has a column ``shuffle_key`` (the seeded hash) that orders each
    group; ``ties`` orders rows of equal key. A null group is a group of its own.
    """
    rows = rows.withColumn("bucket", hash_bucket(F.col("shuffle_key")))
    sums = rows.groupBy(F.col(group).alias("of_group"), F.col("bucket").alias("of_bucket")).agg(
        F.sum(amount).alias("in_bucket"))
    whole = Window.partitionBy("of_group")
    sums = (sums.withColumn("total", F.sum("in_bucket").over(whole))
            .withColumn("ahead", F.sum("in_bucket").over(whole.orderBy("of_bucket")) - F.col("in_bucket"))
            .drop("in_bucket"))
    inside = (Window.partitionBy(group, "bucket").orderBy("shuffle_key", *ties)
              .rowsBetween(Window.unboundedPreceding, 0))
    return (rows.withColumn("so_far", F.sum(amount).over(inside))
            .join(sums, F.col(group).eqNullSafe(F.col("of_group")) & (F.col("bucket") == F.col("of_bucket")))
            .withColumn("before", F.col("ahead") + F.col("so_far") - F.col(amount))
            .drop("bucket", "of_group", "of_bucket", "ahead", "so_far"))
