"""Every analysis with a SQL statement of its result is checked against DuckDB.

The reference statements are written plainly (full joins, window functions
over raw rows) so they also check the rewrites the Spark plans use.
"""

from __future__ import annotations

import pytest

from clutchspark import jobs
from clutchspark.plans import kills, maps
from compare import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from conftest import data_root
    return f"{data_root()}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


def test_clean_kill_feed_matches_reference_sql(spark, folder, con):
    from clutchspark.sources.tables import load_table, table_path
    raw = load_table(spark, "rounds_kills", table_path(folder, "rounds_kills"))
    assert_same(kills.clean_kills(raw), con, kills.CLEAN_KILL_FEED_SQL)


def test_approx_distinct_players_within_five_percent(spark, folder, con):
    exact = dict(((r[0], r[1]), r[2]) for r in con.sql(
        "SELECT tournament, stage, count(DISTINCT (player, team)) FROM overview "
        "WHERE player IS NOT NULL GROUP BY ALL").fetchall())
    got = {(r.tournament, r.stage): r.players for r in jobs.approx_distinct_players(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n + 1e-9


def test_approx_duration_quantiles_rank_within_one_percent(spark, folder, con):
    from clutchspark.plans.maps import _SECONDS_SQL
    per_map = {}
    rows = con.sql(f"""
        WITH g AS (SELECT DISTINCT ON (game_id) game_id, map, duration FROM maps_scores
                   ORDER BY game_id, duration IS NULL, map, duration)
        SELECT map, {_SECONDS_SQL} AS secs FROM g""").fetchall()
    for m, secs in rows:
        if secs is not None:
            per_map.setdefault(m, []).append(secs)
    got = {r.map: r for r in jobs.approx_duration_quantiles(spark, folder).collect()}
    assert set(got) == set(per_map)
    for m, values in per_map.items():
        values.sort()
        n = len(values)
        assert got[m].maps == n
        for q, value in ((0.5, got[m].median_seconds), (0.9, got[m].p90_seconds)):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, "the estimate must be a value from the data"
            target = q * n
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1
