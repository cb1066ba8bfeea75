"""A total order over many tasks: rows sorted by range and numbered without gaps.

Rows are shuffled by ranges of the sort key and sorted inside each range, so no
task holds them all. The numbers of a range start after the rows of the ranges
before it; only one count per range is brought together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clutchspark.session import cut_lineage

#: monotonically_increasing_id counts the rows of a task from task number * 2**33.
_TASK_SHIFT = 33


def number_rows(df: DataFrame, order: Sequence[Column | str], number: str) -> DataFrame:
    """Add ``number``, 1 for the first row in ``order`` and so on; ties are numbered in any order.

    The sorted rows are written to the shared folder, each range as one file.
    """
    at = cut_lineage(df.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn(number, F.monotonically_increasing_id()))
    task = F.shiftright(number, _TASK_SHIFT)
    counts = at.groupBy(task.alias("task")).agg(F.count(F.lit(1)).alias("n")).orderBy("task").collect()
    # One entry per written range, in order.
    before, starts = 0, []
    for task_id, n in counts:
        starts.append((task_id, before - (task_id << _TASK_SHIFT) + 1))
        before += n
    shifts = df.sparkSession.createDataFrame(starts, "_task long, _shift long")
    return (at.join(F.broadcast(shifts), task == F.col("_task"))
            .withColumn(number, F.col(number) + F.col("_shift")).drop("_task", "_shift"))
