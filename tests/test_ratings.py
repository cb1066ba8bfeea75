"""Team strength ranks against a direct power iteration of the same graph."""

from __future__ import annotations

import numpy as np
import pytest

from clutchspark import jobs
from clutchspark.plans import ratings
from clutchspark.plans.records import one_per_match
from clutchspark.sources.tables import load_table, table_path


def power_iteration(edges: list[tuple[str, str]], damping=0.85, tol=1e-10):
    teams = sorted({t for e in edges for t in e})
    idx = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    w = np.zeros((n, n))
    for loser, winner in edges:
        w[idx[loser], idx[winner]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    while True:
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += r[i] * w[i] / out[i]
        dangling = r[out == 0].sum()
        new = (1 - damping) / n + damping * (flow + dangling / n)
        done = np.abs(new - r).max() <= tol
        r = new
        if done:
            return dict(zip(teams, r))


def _check(result, expected):
    got = {row.team: (row.score, row.rank) for row in result.collect()}
    assert set(got) == set(expected)
    for team, score in expected.items():
        assert abs(got[team][0] - score) < 1e-9
    order = sorted(expected, key=lambda t: (-expected[t], t))
    assert [got[t][1] for t in order] == list(range(1, len(order) + 1))
    assert abs(sum(v[0] for v in got.values()) - 1.0) < 1e-9


def test_small_graph(spark):
    # Made-up series: A beats B twice, B beats C, C beats A, D only loses; one undecided.
    rows = [(1, "A", "B", "A won"), (2, "A", "B", "a WON"), (3, "B", "C", "B won"),
            (4, "C", "A", "C won"), (5, "D", "A", "A won"), (6, "D", "C", "Nobody won")]
    series = spark.createDataFrame(rows, "match_id long, team_a string, team_b string, match_result string")
    edges = [("B", "A"), ("B", "A"), ("C", "B"), ("A", "C"), ("D", "A")]
    _check(ratings.team_strength_rank(series), power_iteration(edges))


def test_season_graph(spark, sf001):
    series = one_per_match(load_table(spark, "scores", table_path(sf001, "scores")))
    edges = [(r.loser, r.winner) for r in ratings.decided_series(series).collect()]
    _check(jobs.team_strength_rank(spark, sf001), power_iteration(edges))


def replay_elo(matches, start=1000.0, k=32.0):
    """Direct one-by-one replay: matches as (played_at, match_id, team_a, team_b, score_a)."""
    rating, played, peak = {}, {}, {}
    for _, _, a, b, score_a in sorted(matches):
        for t in (a, b):
            rating.setdefault(t, start)
            played.setdefault(t, 0)
            peak.setdefault(t, start)
        ea = 1.0 / (1.0 + 10 ** ((rating[b] - rating[a]) / 400.0))
        change = k * (score_a - ea)
        rating[a] += change
        rating[b] -= change
        for t in (a, b):
            played[t] += 1
            peak[t] = max(peak[t], rating[t])
    return rating, played, peak


def test_elo_equals_one_by_one_replay(spark, sf001):
    series = one_per_match(load_table(spark, "scores", table_path(sf001, "scores")))
    decided = []
    for r in series.collect():
        w = r.match_result.split(" won")[0].strip().lower() if " won" in r.match_result else None
        score = 1.0 if r.team_a.strip().lower() == w else 0.0 if r.team_b.strip().lower() == w else None
        if score is not None:
            decided.append((r.played_at, r.match_id, r.team_a, r.team_b, score))
    rating, played, peak = replay_elo(decided)
    got = {r.team: r for r in jobs.team_elo_ratings(spark, sf001).collect()}
    for team, value in rating.items():
        assert abs(got[team].rating - value) < 1e-9
        assert got[team].matches == played[team]
        assert abs(got[team].peak_rating - peak[team]) < 1e-9


def test_elo_skips_undecided_and_keeps_idle_teams(spark):
    import datetime as dt
    t0 = dt.datetime(2026, 1, 1)
    # Made-up series: X beats Y, then an undecided series between Y and Z.
    rows = [(1, "X", "Y", "X won", t0), (2, "Y", "Z", "Nobody won", t0 + dt.timedelta(days=1))]
    series = spark.createDataFrame(rows, "match_id long, team_a string, team_b string, "
                                         "match_result string, played_at timestamp")
    got = {r.team: (round(r.rating, 6), r.matches, round(r.peak_rating, 6))
           for r in ratings.team_elo_ratings(series).collect()}
    assert got == {"X": (1016.0, 1, 1016.0), "Y": (984.0, 1, 1000.0), "Z": (1000.0, 0, 1000.0)}


def test_elo_per_tournament_equals_separate_replays(spark, sf001):
    series = one_per_match(load_table(spark, "scores", table_path(sf001, "scores")))
    by_tournament = {}
    for r in series.collect():
        w = r.match_result.split(" won")[0].strip().lower() if " won" in r.match_result else None
        score = 1.0 if r.team_a.strip().lower() == w else 0.0 if r.team_b.strip().lower() == w else None
        if score is not None:
            by_tournament.setdefault(r.tournament, []).append((r.played_at, r.match_id, r.team_a, r.team_b, score))
    got = {(r.tournament, r.team): r for r in jobs.team_elo_ratings_per_tournament(spark, sf001).collect()}
    expected_keys = set()
    for tournament, matches in by_tournament.items():
        rating, played, peak = replay_elo(matches)
        for team, value in rating.items():
            expected_keys.add((tournament, team))
            row = got[(tournament, team)]
            assert abs(row.rating - value) < 1e-9
            assert row.matches == played[team]
            assert abs(row.peak_rating - peak[team]) < 1e-9
    # Teams whose only series in a tournament were undecided keep the start.
    for key in set(got) - expected_keys:
        assert (got[key].rating, got[key].matches, got[key].peak_rating) == (1000.0, 0, 1000.0)


def test_elo_long_chain_removes_superseded_tables(spark):
    import datetime as dt
    import os
    t0 = dt.datetime(2026, 2, 1)
    # Made-up chain: twenty series between the same two teams, one per day,
    # so every round applies exactly one series.
    rows = [(i, "P", "Q", ("P" if i % 3 else "Q") + " won", t0 + dt.timedelta(days=i)) for i in range(20)]
    series = spark.createDataFrame(rows, "match_id long, team_a string, team_b string, "
                                         "match_result string, played_at timestamp")
    lineage = os.path.join(spark.conf.get("spark.checkpoint.dir"), "lineage")
    before = set(os.listdir(lineage)) if os.path.isdir(lineage) else set()
    got = {r.team: r for r in ratings.team_elo_ratings(series).collect()}
    rating, played, peak = replay_elo([(when, i, a, b, 1.0 if res.startswith("P") else 0.0)
                                       for i, a, b, res, when in rows])
    for team in ("P", "Q"):
        assert abs(got[team].rating - rating[team]) < 1e-9
        assert got[team].matches == played[team] == 20
        assert abs(got[team].peak_rating - peak[team]) < 1e-9
    left = set(os.listdir(lineage)) - before
    # The last rewrite's two tables and the update tables written after it.
    assert len(left) <= 2 + ratings.LINEAGE_ROUNDS + 1


def _round_robin(spark, tournaments):
    """Made-up series: eight teams in turn, 80 series for each tournament, linked into one long chain."""
    import datetime as dt
    t0 = dt.datetime(2026, 2, 1)
    rows = [(i, tournaments[i % len(tournaments)], f"T{i % 8}", f"T{(i + 1) % 8}", f"T{(i + i // 3 % 2) % 8} won",
             t0 + dt.timedelta(hours=i // len(tournaments))) for i in range(80 * len(tournaments))]
    return spark.createDataFrame(rows, "match_id long, tournament string, team_a string, team_b string, "
                                       "match_result string, played_at timestamp"), rows


def _count_writes(monkeypatch):
    written = []
    cut = ratings.cut_lineage
    monkeypatch.setattr(ratings, "cut_lineage", lambda *args: written.append(1) or cut(*args))
    return written


def test_elo_writes_far_fewer_tables_than_the_longest_chain_has_series(spark, monkeypatch):
    series, rows = _round_robin(spark, ["Cup"])
    written = _count_writes(monkeypatch)
    got = {r.team: (r.rating, r.matches, r.peak_rating) for r in ratings.team_elo_ratings(series).collect()}
    expected = replay_elo([(when, i, a, b, float(res == f"{a} won")) for i, _, a, b, res, when in rows])
    assert got == {t: pytest.approx(tuple(x[t] for x in expected), rel=1e-12) for t in expected[0]}
    assert len(written) <= 8


def test_elo_replays_tournaments_side_by_side_in_few_tables(spark, monkeypatch):
    series, rows = _round_robin(spark, ["Cup", "League", "Open"])
    written = _count_writes(monkeypatch)
    got = {(r.tournament, r.team): (r.rating, r.matches, r.peak_rating)
           for r in ratings.team_elo_ratings(series, by=("tournament",)).collect()}
    for name in ("Cup", "League", "Open"):
        expected = replay_elo([(when, i, a, b, float(res == f"{a} won")) for i, t, a, b, res, when in rows if t == name])
        assert {k[1]: v for k, v in got.items() if k[0] == name} \
            == {t: pytest.approx(tuple(x[t] for x in expected), rel=1e-12) for t in expected[0]}
    assert len(written) <= 8


def _check_tournaments(got, rows):
    for name in {r[1] for r in rows}:
        expected = replay_elo([(when, i, a, b, float(res == f"{a} won")) for i, t, a, b, res, when in rows if t == name])
        assert {r.team: (r.rating, r.matches, r.peak_rating) for r in got if r.tournament == name} \
            == {t: pytest.approx(tuple(x[t] for x in expected), rel=1e-12) for t in expected[0]}


def test_elo_replays_tournaments_that_fit_one_task_in_one_pass(spark, monkeypatch):
    series, rows = _round_robin(spark, ["Cup", "League", "Open"])
    written = _count_writes(monkeypatch)
    _check_tournaments(ratings.team_elo_ratings(series, by=("tournament",)).collect(), rows)
    # The series, and their ratings after the only pass.
    assert len(written) == 2


def test_elo_deals_out_the_teams_of_a_large_tournament(spark, monkeypatch):
    monkeypatch.setattr(ratings, "WHOLE_SERIES", 80)
    _, cup = _round_robin(spark, ["Cup", "League"])
    # Made-up series: the league has one more than a task may replay by itself.
    rows = [*cup, (1000, "League", "T1", "T2", "T2 won", cup[-1][-1].replace(month=3))]
    series = spark.createDataFrame(rows, "match_id long, tournament string, team_a string, team_b string, "
                                         "match_result string, played_at timestamp")
    written = _count_writes(monkeypatch)
    _check_tournaments(ratings.team_elo_ratings(series, by=("tournament",)).collect(), rows)
    assert len(written) > 2
