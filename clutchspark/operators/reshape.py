"""Reshaping operators: side unpivot, weighted category counts, static lookups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_sides(maps_scores: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Four rows per map played: each team as attacker and as defender.

    A team's rounds on a side are its own score on that side plus the
    opponent's score on the other side. The rows are generated from one scan
    with ``inline`` (a ``Generate`` node), not four scans joined by a union.
    Output: map, team, side, rounds_won, rounds_played and the ``extra`` columns.
    """
    a_att, a_def = F.col("team_a_attacker_score"), F.col("team_a_defender_score")
    b_att, b_def = F.col("team_b_attacker_score"), F.col("team_b_defender_score")

    def entry(team: str, side: str, won: Column, other: Column) -> Column:
        # An entry with a missing operand is left out of both sums together.
        return F.struct(F.col(team).alias("team"), F.lit(side).alias("side"),
                        F.when(other.isNotNull(), won).cast("long").alias("rounds_won"),
                        (won + other).cast("long").alias("rounds_played"))

    sides = F.array(
        entry("team_a", "attacker", a_att, b_def),
        entry("team_a", "defender", a_def, b_att),
        entry("team_b", "attacker", b_att, a_def),
        entry("team_b", "defender", b_def, a_att),
    )
    return maps_scores.select("map", *extra, F.inline(sides))


def weighted_counts(df: DataFrame, keys: Sequence[str], category: Column,
                    weights: Mapping[str, int], prefix: str = "count_",
                    total: str = "total_score") -> DataFrame:
    """One count per category value and their weighted total, per ``keys``.

    All counts come from one aggregation with partial (map-side) combining, so
    a key holding a large share of the rows is reduced inside each task.
    """
    counts = [F.count_if(category == F.lit(value)).cast("long").alias(f"{prefix}{value}")
              for value in weights]
    score = sum((F.col(f"{prefix}{v}") * w for v, w in weights.items()), F.lit(0))
    return df.groupBy(*keys).agg(*counts).withColumn(total, score.cast("long"))


def lookup(value: Column, mapping: Mapping[str, str], default: str | None = None) -> Column:
    """Map ``value`` through a small literal dictionary, as an expression.

    The dictionary is a literal map inside the plan, so no join or broadcast is
    needed; it is meant for fixed code lists such as agent roles.
    """
    table = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    found = F.try_element_at(table, value)
    return F.coalesce(found, F.lit(default)) if default is not None else found
