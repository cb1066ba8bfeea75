"""Collapsing re-delivered rows to one row per key.

Feeds deliver some rows twice. Collapsing is an aggregation (``min`` over a
struct of the remaining columns) rather than a window, so the choice among
copies is deterministic. Rows are dealt out by key first: comparing whole rows
sorts them, and a shuffle partition is a far smaller sort than a file split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_per_key(df: DataFrame, keys: Sequence[str], prefer: Sequence[Column] = ()) -> DataFrame:
    """One row per ``keys``: the copy with the smallest ``prefer`` tuple.

    Remaining ties go to the smallest row over the other columns, so the result
    does not depend on partitioning. Column order is kept.
    """
    rest = [c for c in df.columns if c not in keys]
    ranking = [c.alias(f"_prefer{i}") for i, c in enumerate(prefer)]
    best = F.min(F.struct(*ranking, *[F.col(c) for c in rest])).alias("_row")
    return (df.repartition(*keys).groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])
            .select(*df.columns))
