"""Line-ups and map vetoes, against plain SQL and by hand."""

from __future__ import annotations

import pytest

from clutchspark import jobs
from clutchspark.plans import lineups
from compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_match_reference_sql(spark, folder, request):
    base_dir = request.getfixturevalue(folder)
    con = duck(base_dir)
    con.execute(f"CREATE OR REPLACE VIEW map_vetoes AS SELECT * FROM '{base_dir}/map_vetoes.parquet'")
    assert_same(jobs.lineup_win_rates(spark, base_dir), con, lineups.LINEUP_WIN_RATES_SQL)
    assert_same(jobs.map_veto_patterns(spark, base_dir), con, lineups.MAP_VETO_PATTERNS_SQL)


def test_lineup_of_a_game_delivered_twice(spark):
    # Made-up game: one agent is capitalised, the other team names four players only.
    agents = ["sova", "Omen", "jett", "sage\t", "raze"]
    players = [(1, "Basalt", "Red", f"r{i}", a, side) for i, a in enumerate(agents) for side in ("both", "attack")]
    players += [(1, "Basalt", "Blue", f"b{i}", "jett", "both") for i in range(4)]
    overview = spark.createDataFrame(players, "game_id long, map string, team string, player string, agent string, side string")
    games = spark.createDataFrame([(1, "Basalt", "Red", "Blue", 13, 7)] * 2,
                                  "game_id long, map string, team_a string, team_b string, team_a_score int, team_b_score int")
    assert [tuple(r) for r in lineups.lineup_win_rates(overview, games).collect()] \
        == [("Basalt", "jett,omen,raze,sage,sova", 1, 1, 1.0)]
