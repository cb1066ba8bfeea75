"""What each player is worth in rounds per map, allowing for teammates and opponents.

Every player has one effect; a map's margin is expected to be the sum of the
effects on one side minus that of the other. The effects are the regularised
least-squares solution. With one unknown per player there is no matrix that one
machine should hold, so the equations are solved by conjugate gradients: each
step multiplies by one join over the pairs of players who met and writes one
row per player.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clutchspark.session import cut_lineage, remove_written

#: How strongly effects are pulled to 0; a player with few maps stays near it.
PENALTY = 10.0
AVERAGE_RATING = 100.0
#: No effect is farther than this from the exact solution, in rounds per map.
TOLERANCE = 1e-9


def sides_of_games(maps_scores: DataFrame) -> DataFrame:
    """game, game_id, map, team, side (1 and -1) and margin: two rows for each game, copies left out."""
    games = cut_lineage(maps_scores.select("game_id", "map", "team_a", "team_b", "team_a_score", "team_b_score").distinct()
                        .withColumn("game", F.monotonically_increasing_id()))
    return games.select("game", "game_id", "map", (F.col("team_a_score") - F.col("team_b_score")).cast("double").alias("margin"),
                        F.inline(F.array(F.struct(F.col("team_a").alias("team"), F.lit(1.0).alias("side")),
                                         F.struct(F.col("team_b").alias("team"), F.lit(-1.0).alias("side")))))


def _meetings(played: DataFrame) -> DataFrame:
    """player, other and weight: games of two players on the same side minus those on opposite sides.

    This is the equations' matrix without the penalty. It has a row for every two
    players who ever met, whatever the number of games.
    """
    members = played.groupBy("game").agg(F.collect_list(F.struct("player", "side")).alias("members"))
    return (members.select("members", F.explode("members").alias("a")).select("a", F.explode("members").alias("b"))
            .groupBy(F.col("a.player").alias("player"), F.col("b.player").alias("other"))
            .agg(F.sum(F.col("a.side") * F.col("b.side")).alias("weight")))


def _times_players(meetings: DataFrame, values: DataFrame) -> DataFrame:
    """player and product: the equations' matrix, without the penalty, times the column ``u`` of ``values``."""
    return (meetings.join(values.select(F.col("player").alias("other"), "u"), "other").groupBy("player")
            .agg(F.sum(F.col("weight") * F.col("u")).alias("product")))


def player_impact_ratings(overview: DataFrame, maps_scores: DataFrame, penalty: float = PENALTY,
                          tolerance: float = TOLERANCE) -> DataFrame:
    """rating (100 plus the player's effect) and maps of every player in at least one game.

    The effects minimise the squared differences between real and expected
    margins plus ``penalty`` times the sum of squared effects. Steps go on until
    the remaining error, which is at most the residual divided by ``penalty``,
    is below ``tolerance``.
    """
    if penalty <= 0 or tolerance <= 0:
        raise ValueError("penalty and tolerance must be above 0")
    spark, written = overview.sparkSession, []
    players = overview.select("game_id", "map", "team", "player").distinct()
    played = cut_lineage(sides_of_games(maps_scores).join(players, ["game_id", "map", "team"])
                         .groupBy("game", "player").agg(F.sum("side").alias("side"), F.first("margin").alias("margin")))
    meetings = cut_lineage(_meetings(played))
    zero = F.lit(0.0)
    start = played.groupBy("player").agg(
        F.count(F.lit(1)).alias("maps"), (F.sum(F.col("side") * F.col("side")) + penalty).alias("scale"),
        F.sum(F.col("side") * F.col("margin")).alias("r"))
    state = cut_lineage(start.select("*", zero.alias("x"), zero.alias("p"), zero.alias("s"), (F.col("r") / F.col("scale")).alias("u")), written)

    def with_product(values: DataFrame) -> DataFrame:
        w: Column = F.coalesce("product", zero) + penalty * F.col("u")
        return cut_lineage(values.join(_times_players(meetings, values), "player", "left").withColumn("w", w).drop("product"), written)

    state = with_product(state)
    before, step = None, 0.0
    while True:
        ru, wu, rr = state.agg(F.sum(F.col("r") * F.col("u")), F.sum(F.col("w") * F.col("u")), F.sum(F.col("r") * F.col("r"))).first()
        if not rr or math.sqrt(rr) <= tolerance * penalty:
            return state.select("player", (AVERAGE_RATING + F.col("x")).alias("rating"), "maps")
        # Both scalar products of a step come from one pass over one row per player.
        turn = ru / before if before else 0.0
        step = ru / (wu - turn * ru / step) if before else ru / wu
        before = ru
        moved = (state.withColumns({"p": F.col("u") + turn * F.col("p"), "s": F.col("w") + turn * F.col("s")})
                 .withColumns({"x": F.col("x") + step * F.col("p"), "r": F.col("r") - step * F.col("s")})
                 .withColumn("u", F.col("r") / F.col("scale")).drop("w"))
        state = with_product(moved)
        remove_written(spark, written[:-1])
        del written[:-1]
