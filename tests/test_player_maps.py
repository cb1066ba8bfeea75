"""Player form, checks, sheets, built summary tables and sorted reports, against plain SQL and loops."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import random

import numpy as np
import pytest

from clutchspark import jobs
from clutchspark.operators.numbering import number_rows
from clutchspark.plans import agents, form, impact, sorted_report, summaries
from clutchspark.session import new_run_dir
from compare import assert_same, duck

CASES = {
    jobs.player_form_timeline: form.PLAYER_FORM_TIMELINE_SQL,
    jobs.match_sheets: form.MATCH_SHEETS_SQL,
    jobs.player_stats_reconciliation: form.PLAYER_STATS_RECONCILIATION_SQL,
    jobs.build_player_stats_table: summaries.PLAYER_STATS_SQL,
    jobs.build_agent_pick_table: summaries.AGENT_PICKS_SQL,
    jobs.winning_agent_sets: agents.WINNING_AGENT_SETS_SQL,
}


def hashable(df):
    """Lists as text, so that rows can be counted."""
    return df.selectExpr(*[f"array_join({c}, '|') AS {c}" if t.startswith("array") else c for c, t in df.dtypes])


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job", list(CASES), ids=[j.__name__ for j in CASES])
def test_matches_reference_sql(spark, folder, job, request):
    base_dir = request.getfixturevalue(folder)
    found, sql = job(spark, base_dir), CASES[job]
    lists = [c for c, t in found.dtypes if t.startswith("array")]
    if lists:
        sql = f"SELECT * REPLACE ({', '.join(f"array_to_string({c}, '|') AS {c}" for c in lists)}) FROM ({sql})"
    assert_same(hashable(found), duck(base_dir), sql)


def test_disagreements_are_set_aside(spark, sf0001):
    out = new_run_dir(spark, "reconciliation")
    checked = jobs.player_stats_reconciliation(spark, sf0001, out)
    apart = spark.read.parquet(f"{out}/disagreements")
    assert {r.status for r in apart.select("status").distinct().collect()} <= {"differs", "not_reported"}
    assert apart.count() == checked.where("status <> 'agrees'").count()


def test_analyses_run_on_built_tables(spark, sf0001):
    out = new_run_dir(spark, "built")
    stats = jobs.build_player_stats_table(spark, sf0001, out)
    best = jobs.top_fraggers(spark, out).where("rank = 1")
    assert best.count() >= stats.select("tournament").distinct().count()
    jobs.build_agent_pick_table(spark, sf0001, out)
    assert {r.role for r in jobs.top_agent_per_role(spark, out).collect()} >= {"Duelist", "Controller"}


def test_impact_equals_a_dense_solution(spark):
    """Made-up games between changing sides; one player is on both sides of a game."""
    draw = random.Random(3)
    games, rows = [], []
    for g in range(80):
        chosen = draw.sample(range(25), 10)
        chosen[9] = chosen[0] if g == 7 else chosen[9]
        games.append((g, "Basalt", "Red", "Blue", draw.randint(0, 13), draw.randint(0, 13)))
        rows += [(g, "Basalt", "Red" if k < 5 else "Blue", f"p{p}", side) for k, p in enumerate(chosen) for side in ("attack", "both")]
    names = sorted({r[3] for r in rows})
    matrix = np.zeros((len(games), len(names)))
    for g, _, team, player, _ in set(r[:4] + ("",) for r in rows):
        matrix[g, names.index(player)] += 1 if team == "Red" else -1
    margin = np.array([a - b for *_, a, b in games])
    effect = np.linalg.solve(matrix.T @ matrix + 10 * np.eye(len(names)), matrix.T @ margin)
    found = impact.player_impact_ratings(
        spark.createDataFrame(rows, "game_id long, map string, team string, player string, side string"),
        spark.createDataFrame(games + games[:5], "game_id long, map string, team_a string, team_b string, team_a_score int, team_b_score int"))
    got = {r.player: (r.rating, r.maps) for r in found.collect()}
    assert sorted(got) == names
    for k, name in enumerate(names):
        assert got[name][0] == pytest.approx(100 + effect[k], abs=1e-8)
        assert got[name][1] == len({r[0] for r in rows if r[3] == name})


def test_impact_steps_do_not_read_the_games(spark, monkeypatch):
    """Made-up games of the same four players; the solver's steps only read the players and who met."""
    steps, cut = [], impact.cut_lineage

    def noted(df, *written):
        if written:
            steps.append(df._jdf.queryExecution().optimizedPlan().toString())
        return cut(df, *written)

    monkeypatch.setattr(impact, "cut_lineage", noted)
    rows = [(g, "Basalt", "Red" if p < 2 else "Blue", f"p{p}") for g in range(6) for p in range(4)]
    games = [(g, "Basalt", "Red", "Blue", 13, g) for g in range(6)]
    found = impact.player_impact_ratings(
        spark.createDataFrame(rows, "game_id long, map string, team string, player string"),
        spark.createDataFrame(games, "game_id long, map string, team_a string, team_b string, team_a_score int, team_b_score int"))
    assert {r.player: r.maps for r in found.collect()} == {f"p{p}": 6 for p in range(4)}
    assert len(steps) > 1 and not any("game#" in text for text in steps[1:])


def test_impact_without_games(spark):
    overview = spark.createDataFrame([], "game_id long, map string, team string, player string")
    scores = spark.createDataFrame([], "game_id long, map string, team_a string, team_b string, team_a_score int, team_b_score int")
    assert impact.player_impact_ratings(overview, scores).collect() == []


def test_periods_equal_all_ways_to_cut():
    def value(picked, sides, cuts):
        edges = [0, *cuts, len(sides)]
        parts = zip(edges, edges[1:])
        return sum(agents._log_likelihood(np.array([sum(picked[a:b])]), np.array([sum(sides[a:b])]))[0] for a, b in parts) - 2.0 * len(cuts)

    draw = random.Random(1)
    for _ in range(60):
        sides = [draw.randint(1, 30) for _ in range(8)]
        picked = [draw.randint(0, n) for n in sides]
        every = [tuple(d + 1 for d in range(7) if mask >> d & 1) for mask in range(128)]
        best = min(every, key=lambda c: (-round(value(picked, sides, c), 9), len(c), c))
        assert agents.best_periods(np.array(picked), np.array(sides), cost=2.0) == best


def test_popularity_finds_planted_change_only(spark):
    """Made-up picks: one agent becomes common on the thirtieth day, the other stays steady."""
    start, rows, games = dt.datetime(2026, 1, 1, 12), [], []
    for day in range(60):
        for k in range(10):
            game = 10 * day + k
            games.append((game, "Basalt", start + dt.timedelta(days=day)))
            rows.append((game, "Basalt", "Red", "Omen " if k < (2 if day < 30 else 8) else None))
            rows.append((game, "Basalt", "Red", "jett" if k % 2 else None))
    found = agents.agent_popularity_shifts(spark.createDataFrame(rows * 2, "game_id long, map string, team string, agent string"),
                                           spark.createDataFrame(games, "game_id long, map string, played_at timestamp")).collect()
    assert [tuple(r) for r in found] == [("omen", dt.date(2026, 1, 31), 0.2, 0.8)]


def test_numbers_are_gapless_over_tasks(spark):
    values = [random.Random(k).randint(0, 500) for k in range(3000)] + [None] * 5
    rows = spark.createDataFrame([(v,) for v in values], "v int").repartition(7)
    got = sorted((r.n, r.v) for r in number_rows(rows, ["v"], "n").collect())
    assert [n for n, _ in got] == list(range(1, len(values) + 1))
    assert [v for _, v in got] == sorted(values, key=lambda v: (v is not None, v))


def test_sorted_report(spark, sf0001):
    out = f"{new_run_dir(spark, 'sorted')}/lines"
    found = {}
    for r in jobs.sorted_season_report(spark, sf0001, out).collect():
        found.setdefault(r.analysis, {})[r.line_number] = r.line
    assert set(found) <= set(sorted_report.SORT_KEYS)
    for name, lines in found.items():
        assert sorted(lines) == list(range(1, len(lines) + 1))
        folder = f"{out}/analysis={name}".removeprefix("file:")
        written = "".join(open(f"{folder}/{f}", encoding="utf-8").read() for f in sorted(os.listdir(folder)) if f.startswith("part-"))
        assert written == "".join(f"{lines[n]}\n" for n in sorted(lines))
    rows = list(csv.reader(io.StringIO("\n".join(found["player_clutch_rate"][n] for n in sorted(found["player_clutch_rate"])))))
    columns = jobs.player_clutch_rate(spark, sf0001).columns
    numbers = [int(r[columns.index("clutch_numbers")]) for r in rows if r[columns.index("clutch_numbers")] != "NULL"]
    assert numbers == sorted(numbers, reverse=True)


def test_csv_line(spark):
    """Made-up values that need quotes."""
    rows = spark.createDataFrame([('a,b', 8.0, 1), ('say "hi"', None, None), ("two\nlines", 0.125, 2)], "name string, x double, n int")
    assert [r.line for r in rows.select(sorted_report.csv_line(rows).alias("line")).collect()] \
        == ['"a,b",8.00,1', '"say ""hi""",NULL,NULL', '"two\nlines",0.13,2']
