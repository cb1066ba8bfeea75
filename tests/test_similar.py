"""Nearest players against plain SQL and against comparing everybody."""

from __future__ import annotations

import math
import random
import statistics

import pytest

from clutchspark import jobs
from clutchspark.plans import similar
from compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, folder, request):
    base_dir = request.getfixturevalue(folder)
    assert_same(jobs.similar_players(spark, base_dir), duck(base_dir), similar.SIMILAR_PLAYERS_SQL)


@pytest.mark.parametrize("kind", ["spread", "mostly equal", "all equal", "three players"])
def test_small_blocks_find_the_same(spark, kind):
    """Made-up players in blocks of eight; some share a name, and many may share a profile."""
    draw = random.Random(5)
    count = 3 if kind == "three players" else 150
    profiles = {}
    for k in range(count):
        equal = kind == "all equal" or (kind == "mostly equal" and k % 3)
        profiles[f"p{k // 2 if k < 40 else k}", f"t{k}"] = [4] * 6 if equal else [draw.randint(0, 60) for _ in range(6)]
    rows = [(k, "Basalt", "both", *who, *values) for k, (who, values) in enumerate(profiles.items())]
    overview = spark.createDataFrame(rows * 2, "game_id long, map string, side string, player string, team string, "
                                     + ", ".join(f"{m} int" for m in similar.MEASURES))
    spread = [statistics.pstdev(column) for column in zip(*profiles.values())]
    expected = {}
    for who, values in profiles.items():
        near = sorted((round(math.dist([v / s for v, s in zip(values, spread) if s], [w / s for w, s in zip(other, spread) if s]), 9), *name)
                      for name, other in profiles.items() if name[0] != who[0])[:5]
        expected |= {(*who, rank): found for rank, found in enumerate(near, 1)}
    found = similar.similar_players(overview, block_rows=8).collect()
    assert {(r.player, r.team, r["rank"]): (round(r.distance, 9), r.similar_player, r.similar_team) for r in found} == expected
