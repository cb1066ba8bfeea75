"""Team strength from series results: PageRank on the loser-to-winner graph.

Each decided series adds a weight-1 edge from the loser to the winner. The
ranks are iterated with DataFrame joins over the weighted edge list in
blocks of steps; between blocks the rank table (one row per team) is
checkpointed to cut lineage and one scalar, the largest change, reaches the
driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clutchspark.functions.text import winner_name
from clutchspark.operators.numbering import number_rows
from clutchspark.session import cut_lineage, remove_written

# Elo passes between writes of the table of series.
LINEAGE_ROUNDS = 8
# One task replays up to this many series of a tournament (or other split) by itself, one by one.
WHOLE_SERIES = 100_000


def decided_series(series: DataFrame) -> DataFrame:
    """(winner, loser) per series whose result names one of its two teams.

    The winner is the result text before ``' won'``, compared ignoring case
    and surrounding spaces.
    """
    w = F.trim(F.lower(winner_name("match_result")))
    a_won = F.trim(F.lower("team_a")) == w
    b_won = F.trim(F.lower("team_b")) == w
    return (series.where(F.coalesce(a_won | b_won, F.lit(False)))
            .select(F.when(a_won, F.col("team_a")).otherwise(F.col("team_b")).alias("winner"),
                    F.when(a_won, F.col("team_b")).otherwise(F.col("team_a")).alias("loser")))


def team_strength_rank(series: DataFrame, damping: float = 0.85, tolerance: float = 1e-10,
                       block: int = 10) -> DataFrame:
    """PageRank score and rank of every team in a decided series.

    Teams without an out-edge (never lost) spread their score evenly over all
    teams, like the teleport term. Both are uniform, so the scores are the
    normalised solution of ``y = 1 + damping * P^T y`` (P the loser-to-winner
    shares): the iteration needs no global sum per step, and a block of steps
    runs as one plan between checkpoints. Iterates until no normalised score
    moves by more than ``tolerance`` in a step; scores sum to 1. Rank 1 is the
    highest score, ties broken by team name.
    """
    if not 0.0 <= damping < 1.0 or tolerance <= 0.0:
        raise ValueError("damping must be in [0, 1) and tolerance above 0")
    games = decided_series(series)
    edges = games.groupBy(F.col("loser").alias("src"), F.col("winner").alias("dst")) \
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    shares = cut_lineage(edges.join(out_weight, "src")
                         .select("src", "dst", (F.col("w") / F.col("out_w")).alias("share")))
    teams = cut_lineage(games.select(F.col("winner").alias("team"))
                        .unionByName(games.select(F.col("loser").alias("team"))).distinct())
    ranks = teams.select("team", F.lit(1.0).alias("y"))

    def step(current: DataFrame, keep_old: bool) -> DataFrame:
        flow = (shares.join(current.select(F.col("team").alias("src"), "y"), "src")
                .groupBy(F.col("dst").alias("team"))
                .agg(F.sum(F.col("y") * F.col("share")).alias("flow")))
        base = current if keep_old else teams
        cols = ["team", F.col("y").alias("old")] if keep_old else ["team"]
        return (base.join(flow, "team", "left")
                .select(*cols, (F.lit(1.0) + damping * F.coalesce("flow", F.lit(0.0))).alias("y")))

    # With damping below 1 each step shrinks the error by that factor, so the
    # loop always reaches a positive tolerance; it has no step cap that could
    # stop it short of convergence.
    while True:
        for _ in range(block - 1):
            ranks = step(ranks, keep_old=False)
        # The last step of a block keeps the previous values to measure the change.
        ranks = cut_lineage(step(ranks, keep_old=True))
        stats = ranks.agg(F.max(F.abs(F.col("y") - F.col("old"))).alias("delta"),
                          F.sum("y").alias("total")).first()
        ranks = ranks.select("team", "y")
        if stats["total"] is None or stats["delta"] / stats["total"] <= tolerance:
            break
    total = ranks.agg(F.sum("y")).first()[0] or 1.0
    scored = ranks.select("team", (F.col("y") / F.lit(total)).alias("score"))
    return number_rows(scored, [F.desc("score"), F.asc("team")], "rank")


def _replay(series: Iterator[pa.RecordBatch], by: list[str], start: float, k_factor: float) -> Iterator[pa.RecordBatch]:
    """Replay the series of some teams, in time order; each row leaves as its opponent's row for the next pass.

    A row is one team's view of a series: ``score`` (1 won, 0 lost), ``known``
    (the opponent's rating before it) and ``own`` (the team's, two passes ago).
    Opponents that are replayed here too count with their present rating.
    """
    ratings: dict[tuple, float] = {}
    last, before = None, start
    for batch in series:
        split = list(zip(*[batch[c].to_pylist() for c in by])) if by else [()] * batch.num_rows
        mine, after, moved = [], [], []
        for key, match, team, opponent, score, known, own in zip(
                split, *[batch[c].to_pylist() for c in ("match_id", "team", "opponent", "score", "known", "own")]):
            rating = ratings.get((*key, team), start)
            # The opponent's row of the same series may have come just before this one.
            theirs = before if (key, match) == last else ratings.get((*key, opponent), known)
            last, before = (key, match), rating
            ratings[*key, team] = rating + k_factor * (score - 1.0 / (1.0 + 10.0 ** ((theirs - rating) / 400.0)))
            mine.append(rating)
            after.append(ratings[*key, team])
            moved.append(rating != own)
        changed = {"team": batch["opponent"], "opponent": batch["team"], "score": pc.subtract(1.0, batch["score"]),
                   "known": pa.array(mine, pa.float64()), "own": batch["known"],
                   "after": pa.array(after, pa.float64()), "moved": pa.array(moved, pa.bool_())}
        yield pa.RecordBatch.from_arrays([changed.get(c, batch[c]) for c in batch.schema.names], batch.schema.names)


def team_elo_ratings(series: DataFrame, start: float = 1000.0, k_factor: float = 32.0,
                     by: tuple[str, ...] = ()) -> DataFrame:
    """Elo rating of every team, replayed over the decided series in time order.

    Series are applied in (played_at, match_id) order. The teams are dealt out
    over the tasks, and each pass replays all series of every team with the
    opponents' ratings of the pass before. Ratings only depend on earlier
    series, so once a pass changes none of them they equal a one-by-one replay.
    An opponent's error counts for less than a twentieth in one series, so this
    takes far fewer passes than the longest chain of series linked by a shared
    team, which is the most it could take.

    ``by`` names columns of ``series`` (such as ``tournament``) that split the
    replay into independent ones: a team then has one rating per value, all
    starting at ``start``, and the splits replay side by side. A split of up to
    ``WHOLE_SERIES`` series stays in one task. Every opponent is at hand there,
    so a single pass is the one-by-one replay; only the teams of larger splits
    are dealt out.

    One row per team (and ``by`` value) in any series: final rating, series
    applied and the peak rating reached (the starting rating counts).
    """
    by = list(by)
    spark = series.sparkSession
    w = F.trim(F.lower(winner_name("match_result")))
    series = series.withColumn("score_a", F.when(F.trim(F.lower("team_a")) == w, F.lit(1.0))
                               .when(F.trim(F.lower("team_b")) == w, F.lit(0.0)))
    views = F.array(
        F.struct(F.col("team_a").alias("team"), F.col("team_b").alias("opponent"), F.col("score_a").alias("score")),
        F.struct(F.col("team_b").alias("team"), F.col("team_a").alias("opponent"), (1.0 - F.col("score_a")).alias("score")))
    all_sides = cut_lineage(series.select(*by, "played_at", "match_id", F.inline(views)))
    sides = all_sides.where(F.col("score").isNotNull()).select(
        "*", *[F.lit(start).alias(c) for c in ("known", "own", "after")], F.lit(True).alias("moved"))
    tasks = spark.sparkContext.defaultParallelism

    def replayed(rows: DataFrame, *keys: str) -> DataFrame:
        return (rows.repartition(tasks, *keys).sortWithinPartitions("played_at", "match_id", *by)
                .mapInArrow(lambda batches: _replay(batches, by, start, k_factor), rows.schema))

    done = []
    if by:
        # Two rows per series.
        large = (sides.groupBy(*[F.col(c).alias(f"large_{c}") for c in by]).agg(F.count(F.lit(1)).alias("views"))
                 .where(F.col("views") > 2 * WHOLE_SERIES))
        is_large = reduce(and_, [F.col(c).eqNullSafe(F.col(f"large_{c}")) for c in by])
        done.append(cut_lineage(replayed(sides.join(large, is_large, "left_anti"), *by)))
        sides = sides.join(large, is_large, "left_semi")
    # Tables written for this replay that a later plan may still read.
    live: list[str] = []
    while not sides.where("moved").isEmpty():
        for _ in range(LINEAGE_ROUNDS):
            sides = replayed(sides, *by, "team")
        sides = cut_lineage(sides, live)
        remove_written(spark, live[:-1])
        del live[:-1]
    if live or not done:
        done.append(sides)
    # Each row holds its opponent's rating after the series.
    rated = reduce(DataFrame.unionByName, done).groupBy(*by, F.col("opponent").alias("team")).agg(
        F.max_by("after", F.struct("played_at", "match_id")).alias("rating"),
        F.count(F.lit(1)).alias("matches"), F.greatest(F.max("after"), F.lit(start)).alias("peak_rating"))
    idle = all_sides.select(*by, "team").distinct().join(rated, [*by, "team"], "left_anti")
    return rated.unionByName(idle.select(*by, "team", F.lit(start).alias("rating"), F.lit(0).cast("long").alias("matches"),
                                         F.lit(start).alias("peak_rating")))
