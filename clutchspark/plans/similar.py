"""Players whose play is most alike: exact nearest neighbours without comparing everybody.

Players are sorted so that similar ones lie close together and are cut into
blocks of a fixed number. Comparing a block with itself bounds how far the
neighbours of its players can be; then it only meets the blocks that reach into
that distance. Blocks never grow, also if very many profiles are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clutchspark.operators.numbering import number_rows
from clutchspark.session import cut_lineage

MEASURES = ("kills", "deaths", "assists", "first_kills", "first_deaths", "average_combat_score")
SIMILAR = 5
#: Players compared at once.
BLOCK = 512
#: Steps into which each measure is cut for sorting, as a power of two.
_BITS = 5
_NEIGHBOUR = "player string, team string, similar_player string, similar_team string, distance double"


def _nearest(rows: tuple, others: tuple) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``rows`` the places of its nearest ``others`` of another name, and the distances."""
    (names, _, values), (other_names, other_teams, other_values) = rows, others
    by_name = np.array(sorted(range(len(other_names)), key=lambda k: (other_names[k], other_teams[k])))
    distance = np.sqrt(((values[:, None, :] - other_values[None, by_name, :]) ** 2).sum(axis=2))
    distance[names[:, None] == other_names[None, by_name]] = np.inf
    best = np.argsort(distance, axis=1, kind="stable")[:, :SIMILAR]
    return by_name[best], np.take_along_axis(distance, best, axis=1)


def _unpacked(row, suffix: str = "") -> tuple:
    names = np.asarray(getattr(row, f"players{suffix}"), object)
    values = np.asarray(getattr(row, f"profiles{suffix}"), float)
    return names, np.asarray(getattr(row, f"teams{suffix}"), object), values.reshape(len(names), -1 if len(values) else 0)


def _reach(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each block's bounds, its number of names, and the distance within which all its neighbours lie."""
    for frame in frames:
        found = []
        for row in frame.itertuples():
            block = _unpacked(row)
            _, distance = _nearest(block, block)
            reach = distance[:, -1].max() if distance.shape[1] == SIMILAR else np.inf
            found.append((row.block, block[2].min(axis=0), block[2].max(axis=0), len(set(block[0])), reach))
        yield pd.DataFrame(found, columns=["block", "low", "high", "names", "reach"])


def _worth_meeting(low: np.ndarray, high: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Which blocks can hold neighbours of others.

    Equal profiles are sorted by name. Once blocks of one single profile hold
    enough names, those after them only have later names at the same distance.
    """
    single = (low == high).all(axis=1)
    worth, before = np.ones(len(low), bool), 0
    for k in range(len(low)):
        same = k > 0 and single[k] and single[k - 1] and (low[k] == low[k - 1]).all()
        before = before if same else 0
        worth[k] = before <= SIMILAR
        # A name may go on in the next block, so one of each block is not counted.
        before += int(names[k]) - 1
    return worth


def similar_players(overview: DataFrame, block_rows: int = BLOCK) -> DataFrame:
    """For every player and team, the five players of other names whose play is most alike.

    Play is told by the means over all maps of six numbers, each divided by its
    standard deviation over all players; numbers that are the same for all are
    left out. Repeated rows count once. Ties go by name, then team.
    """
    lines = (overview.where(F.col("side") == "both").groupBy("game_id", "map", "player", "team")
             .agg(*[F.max(c).alias(c) for c in MEASURES]))
    means = cut_lineage(lines.groupBy("player", "team").agg(*[F.avg(c).alias(c) for c in MEASURES]))
    spread = means.agg(*[f(c).alias(f"{n}_{c}") for c in MEASURES
                         for n, f in (("std", F.stddev_pop), ("min", F.min), ("max", F.max))]).first()
    used = [c for c in MEASURES if spread[f"std_{c}"]]
    steps = [F.least(F.lit((1 << _BITS) - 1), F.floor((F.col(c) - spread[f"min_{c}"]) * (1 << _BITS)
                                                      / (spread[f"max_{c}"] - spread[f"min_{c}"]))).cast("long") for c in used]
    # The bits of all measures in turn: players who are close in all of them get close numbers.
    place = sum((F.shiftleft(F.shiftright(s, b).bitwiseAND(1), b * len(used) + d) for d, s in enumerate(steps) for b in range(_BITS)),
                F.lit(0).cast("long"))
    profile = F.array(*[F.col(c) / spread[f"std_{c}"] for c in used]).cast("array<double>")
    numbered = number_rows(means.select("player", "team", profile.alias("profile"), place.alias("place")),
                           ["place", "profile", "player", "team"], "number")
    people = F.sort_array(F.collect_list(F.struct("number", "player", "team", "profile")))
    blocks = cut_lineage(numbered.groupBy(F.floor((F.col("number") - 1) / block_rows).alias("block")).agg(people.alias("people"))
                         .select("block", F.col("people.player").alias("players"), F.col("people.team").alias("teams"),
                                 F.flatten("people.profile").alias("profiles")))

    # One short row per block.
    bounds = blocks.mapInPandas(_reach, "block long, low array<double>, high array<double>, names long, reach double").toPandas()
    bounds = bounds.sort_values("block")
    ids, reach = bounds["block"].to_numpy(), dict(zip(bounds["block"], bounds["reach"]))
    low, high = (np.array(bounds[c].tolist(), float).reshape(len(ids), len(used)) for c in ("low", "high"))
    worth = _worth_meeting(low, high, bounds["names"].to_numpy())

    def meetings(frames):
        for frame in frames:
            for block in frame["block"]:
                k = np.searchsorted(ids, block)
                gap = np.maximum(0, np.maximum(low - high[k], low[k] - high))
                near = worth & (np.sqrt((gap ** 2).sum(axis=1)) <= reach[block] * (1 + 1e-9) + 1e-9)
                yield pd.DataFrame({"block": block, "other": ids[near]})

    def compare(frames):
        for frame in frames:
            for row in frame.itertuples():
                rows, others = _unpacked(row), _unpacked(row, "_b")
                places, distance = _nearest(rows, others)
                at, column = np.nonzero(np.isfinite(distance))
                found = places[at, column]
                yield pd.DataFrame({"player": rows[0][at], "team": rows[1][at], "similar_player": others[0][found],
                                    "similar_team": others[1][found], "distance": distance[at, column]})

    others = blocks.select(F.col("block").alias("other"), *[F.col(c).alias(f"{c}_b") for c in ("players", "teams", "profiles")])
    pairs = blocks.select("block").mapInPandas(meetings, "block long, other long")
    found = pairs.join(blocks, "block").join(others, "other").mapInPandas(compare, _NEIGHBOUR)
    closest = Window.partitionBy("player", "team").orderBy("distance", "similar_player", "similar_team")
    return (found.withColumn("rank", F.row_number().over(closest)).where(F.col("rank") <= SIMILAR)
            .select("player", "team", "rank", "similar_player", "similar_team", "distance"))


SIMILAR_PLAYERS_SQL = f"""
WITH l AS (SELECT game_id, map, player, team, {', '.join(f'max({c}) AS {c}' for c in MEASURES)}
           FROM overview WHERE side = 'both' GROUP BY ALL),
m AS (SELECT player, team, {', '.join(f'avg({c}) AS {c}' for c in MEASURES)} FROM l GROUP BY ALL),
s AS (SELECT {', '.join(f'nullif(stddev_pop({c}), 0) AS {c}' for c in MEASURES)} FROM m),
p AS (SELECT player, team, {', '.join(f'coalesce(m.{c} / s.{c}, 0) AS {c}' for c in MEASURES)} FROM m, s),
d AS (SELECT a.player, a.team, b.player AS similar_player, b.team AS similar_team,
             sqrt({' + '.join(f'(a.{c} - b.{c}) ** 2' for c in MEASURES)}) AS distance
      FROM p a JOIN p b ON a.player <> b.player)
SELECT player, team, CAST(row_number() OVER w AS INTEGER) AS rank, similar_player, similar_team, distance
FROM d WINDOW w AS (PARTITION BY player, team ORDER BY round(distance, 12), similar_player, similar_team) QUALIFY rank <= 5
"""
