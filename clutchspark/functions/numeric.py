"""Exact numeric column expressions.

Report figures are ratios of integer sums. Floating-point division followed by
rounding can land on the wrong side of a half (0.625 stored as 0.62499...), so
rounded ratios are computed in integer arithmetic and converted to a double
only at the end. All expressions stay inside Spark's code generation; none of
them is a Python function evaluated per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nonzero(c) -> Column:
    """``c`` with 0 turned into NULL, the guard before any division."""
    return F.nullif(_col(c), F.lit(0))


def int_div(num, den) -> Column:
    """Integer division truncating toward zero (-7 div 2 = -3); NULL on 0."""
    return F.call_function("div", _col(num).cast("long"), nonzero(_col(den).cast("long")))


def int_mean(c) -> Column:
    """Aggregate: mean of the non-NULL integers, truncated toward zero."""
    c = _col(c)
    return int_div(F.sum(c), F.count(c))


def scaled_half_up(num, den, places: int = 2) -> Column:
    """``num / den`` in units of 10**-places, rounded half away from zero.

    For |n| and |d| the rounded quotient is (2 * 10**p * |n| + |d|) div (2|d|);
    the sign is put back afterwards. Exact for any long inputs that do not
    overflow, unlike rounding a double quotient.
    """
    n = _col(num).cast("long")
    d = nonzero(_col(den).cast("long"))
    scale = 10 ** places
    magnitude = F.call_function("div", F.abs(n) * (2 * scale) + F.abs(d), F.abs(d) * 2)
    return F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)


def ratio_half_up(num, den, places: int = 2) -> Column:
    """``num / den`` rounded half up to ``places`` decimals, as a double."""
    return scaled_half_up(num, den, places).cast("double") / float(10 ** places)


def fraction(num, den) -> Column:
    """Unrounded ``num / den`` as a double; NULL when ``den`` is 0 or NULL."""
    return _col(num).cast("double") / nonzero(_col(den)).cast("double")


def null_sum_as_zero(c) -> Column:
    """Aggregate: sum with the empty or all-NULL case reported as 0."""
    return F.coalesce(F.sum(_col(c)), F.lit(0)).cast("long")


def half_up_sql(num: str, den: str, places: int = 2) -> str:
    """SQL text computing :func:`ratio_half_up` in DuckDB (reference queries)."""
    s = 10 ** places
    return (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE CAST("
            f"(CASE WHEN (({num}) < 0) <> (({den}) < 0) THEN -1 ELSE 1 END)"
            f" * ((2 * {s} * abs({num}) + abs({den})) // (2 * abs({den}))) AS DOUBLE) / {s} END)")


def int_div_sql(num: str, den: str) -> str:
    """SQL text for truncating integer division, NULL on a zero divisor."""
    return f"CAST(({num}) // NULLIF(({den}), 0) AS BIGINT)"
