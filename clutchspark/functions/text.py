"""Text column expressions used by the analyses.

Feeds write names in mixed case and with stray spaces; these helpers state in
one place how each comparison treats them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Normalised kill labels: multi-kill rounds, then clutches won against N.
KILL_LABELS = ("2k", "3k", "4k", "5k", "1v1", "1v2", "1v3", "1v4", "1v5")

SUMMARY_STAGE = "All Stages"
SUMMARY_MATCH_TYPE = "All Match Types"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def winner_name(result) -> Column:
    """The text of a ``"<team> won"`` result before its first ``' won'``.

    NULL when the result holds no ``' won'``, so it never equals a team.
    """
    result = _col(result)
    pos = F.instr(result, " won")
    return F.when(pos > 0, F.left(result, pos - 1))


def same_name_rtrim_nocase(a, b) -> Column:
    """Equality ignoring case and trailing spaces (leading spaces count)."""
    return F.rtrim(F.lower(_col(a))) == F.rtrim(F.lower(_col(b)))


def same_name_trim_nocase(a, b) -> Column:
    """Equality ignoring case and surrounding spaces."""
    return F.trim(F.lower(_col(a))) == F.trim(F.lower(_col(b)))


def label_rtrim_nocase(label) -> Column:
    """A kill label as the report compares it: lower case, trailing spaces cut.

    ``'3K'`` and ``'3k '`` read as ``'3k'``; ``' 3k'`` keeps its leading space
    and matches nothing.
    """
    return F.rtrim(F.lower(_col(label)))


def trimmed(c) -> Column:
    """``c`` without surrounding white space: blanks, tabs and line ends."""
    return F.trim(_col(c), F.lit(" \t\n\r\f\v"))


def normalised_label(label) -> Column:
    """A kill label trimmed on both sides and lower-cased; NULL stays NULL."""
    return F.lower(trimmed(label))


def text_or_empty(c) -> Column:
    """``c`` as text, NULL written as the empty string."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def series_score(a, b, sep: str = ":") -> Column:
    """``a:b`` with a NULL side left empty (NULL and 2 give ``:2``)."""
    return F.concat(text_or_empty(a), F.lit(sep), text_or_empty(b))


def duration_seconds(text) -> Column:
    """Seconds in an ``mm:ss`` or ``h:mm:ss`` text; NULL if it does not parse.

    The parts are validated with a regular expression first so that a malformed
    value yields NULL instead of failing the cast.
    """
    text = F.trim(_col(text))
    ok = text.rlike(r"^[0-9]+:[0-9]{1,2}(:[0-9]{1,2})?$")
    parts = F.split(text, ":")
    n = F.size(parts)
    h = F.when(n == 3, parts.getItem(0).cast("long")).otherwise(F.lit(0).cast("long"))
    m = F.when(n == 3, parts.getItem(1)).otherwise(parts.getItem(0)).cast("long")
    s = F.element_at(parts, -1).cast("long")
    return F.when(ok, h * 3600 + m * 60 + s)


def percent_value(text) -> Column:
    """The number before ``'%'`` in a text like ``'74%'``; NULL if unparsable."""
    text = _col(text)
    pos = F.instr(text, "%")
    number = trimmed(F.when(pos > 0, F.left(text, pos - 1)))
    return F.when(number.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), number.cast("double"))


def sorted_join(values, sep: str) -> Column:
    """Aggregate: the group's non-NULL values sorted by code point, joined.

    Duplicates are kept. The group's values are collected in one task, so this
    is only used on groups of bounded size (one team's agents on one map).
    """
    return F.array_join(F.array_sort(F.collect_list(_col(values))), sep)
