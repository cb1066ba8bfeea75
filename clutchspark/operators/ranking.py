"""Ranking operators: best n per group, a single winner, change from the previous row.

``top_n`` keeps ties, as the report does: a rank with gaps, then a filter on
it. Spark plans the rank filter as a ``WindowGroupLimit`` on both sides of the
shuffle, so each task sends only its own top rows per group; a group holding a
large share of the rows does not move its rows across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def top_n(df: DataFrame, partition: Sequence[str], order: Sequence[Column | str], n: int = 1,
          rank_col: str = "rank") -> DataFrame:
    """Rows ranked at most ``n`` within ``partition`` by ``order``, ties kept.

    ``order`` columns carry their direction (``F.desc('x')``); descending keys
    place NULLs last and ascending keys place them first. The rank is a long.
    """
    window = Window.partitionBy(*partition).orderBy(*_order(order))
    ranked = df.withColumn(rank_col, F.rank().over(window).cast("long"))
    return ranked.where(F.col(rank_col) <= n)


def top_one(df: DataFrame, order: Sequence[Column | str],
            tiebreak: Sequence[str] = ()) -> DataFrame:
    """The single best row; ties are broken by ``tiebreak`` ascending.

    Planned as ``TakeOrderedAndProject``: every task keeps its best row and
    only those rows are merged, so there is no global sort.
    """
    return df.orderBy(*_order(order), *[F.col(c).asc() for c in tiebreak]).limit(1)


def lag_delta(df: DataFrame, partition: Sequence[str], order: Sequence[Column | str],
              value: str, previous: str, delta: str) -> DataFrame:
    """Add the previous row's ``value`` and ``value - previous``.

    Both columns are NULL on a partition's first row. ``value`` should be an
    exact type (long or decimal) so the difference is exact.
    """
    window = Window.partitionBy(*partition).orderBy(*_order(order))
    return (df.withColumn(previous, F.lag(value).over(window))
              .withColumn(delta, F.col(value) - F.col(previous)))
