"""Model jobs: assignments checked directly, forecasts by held-out error, outcomes by accuracy."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from clutchspark import jobs
from clutchspark.plans import models


def test_clusters_assign_nearest_centre(spark, sf001):
    result = jobs.player_role_clusters(spark, sf001).collect()
    assert result and len({r.cluster for r in result}) > 1
    means = [f"mean_{c}" for c in models.STYLE_FEATURES]
    x = np.array([[r[m] if r[m] is not None else np.nan for m in means] for r in result], dtype=float)
    col_mean = np.nanmean(x, axis=0)
    x = np.where(np.isnan(x), col_mean, x)
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    labels = np.array([r.cluster for r in result])
    centres = {c: z[labels == c].mean(axis=0) for c in set(labels)}
    for row, point in zip(result, z):
        own = np.linalg.norm(point - centres[row.cluster])
        assert abs(own - row.distance) < 1e-6
        assert all(own <= np.linalg.norm(point - c) + 1e-6 for c in centres.values())


def test_forecast_sums_to_one_and_beats_uniform_on_held_out_tournament(spark, sf001):
    from clutchspark.sources.tables import load_table, table_path
    picks = load_table(spark, "teams_picked_agents", table_path(sf001, "teams_picked_agents"))
    forecast = jobs.agent_pick_forecast(spark, sf001)
    sums = forecast.groupBy("map").agg(F.sum("forecast_share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums)
    shares = models.pick_shares(picks)
    tournaments = [r.tournament for r in shares.select("tournament").distinct().collect()]
    wins = 0
    for held in tournaments:
        train = models.forecast_from_shares(shares.where(F.col("tournament") != held))
        truth = shares.where(F.col("tournament") == held).select("map", "agent", "share")
        agents = train.groupBy("map").agg(F.count(F.lit(1)).alias("n"))
        scored = (train.join(truth, ["map", "agent"], "left").join(agents, "map")
                  .select(F.pow(F.col("forecast_share") - F.coalesce("share", F.lit(0.0)), 2).alias("model"),
                          F.pow(F.lit(1.0) / F.col("n") - F.coalesce("share", F.lit(0.0)), 2).alias("uniform"))
                  .agg(F.sum("model").alias("model"), F.sum("uniform").alias("uniform")).first())
        wins += scored.model <= scored.uniform
    assert wins >= len(tournaments) - 1


def test_outcome_model_learns_a_clear_signal(spark):
    # Made-up season: ten teams, the team with the lower number wins every series and map.
    start = dt.datetime(2026, 1, 1)
    series, games, overview = [], [], []
    k = 0
    for day in range(60):
        for pair in range(5):
            a, b = (day * 3 + pair) % 10, (day * 7 + pair * 3 + 1) % 10
            if a == b:
                continue
            k += 1
            when = start + dt.timedelta(days=day, hours=pair)
            ta, tb = f"T{a}", f"T{b}"
            winner = ta if a < b else tb
            series.append((k, ta, tb, f"{winner} won", when))
            for g in range(2):
                sa, sb = (13, 5 + a % 3) if a < b else (5 + b % 3, 13)
                games.append((k * 10 + g, k, ta, tb, sa, sb, when + dt.timedelta(minutes=40 * g)))
                overview += [(k * 10 + g, ta, "both", 200 - 10 * a), (k * 10 + g, tb, "both", 200 - 10 * b)]
    s = spark.createDataFrame(series, "match_id long, team_a string, team_b string, match_result string, played_at timestamp")
    g = spark.createDataFrame(games, "game_id long, match_id long, team_a string, team_b string, "
                                     "team_a_score int, team_b_score int, played_at timestamp")
    o = spark.createDataFrame(overview, "game_id long, team string, side string, average_combat_score int")
    scored = models.match_outcome_model(s, g, o).collect()
    assert len(scored) > 20
    assert all(0.0 <= r.p_team_a_wins <= 1.0 for r in scored)
    assert sum(r.correct for r in scored) / len(scored) >= 0.9


def test_outcome_model_runs_on_season(spark, sf001):
    rows = jobs.match_outcome_model(spark, sf001).collect()
    assert rows and all(r.predicted_winner in (r.team_a, r.team_b) for r in rows)


def brute_force_form(series, games, overview):
    """Prior form per (match_id, side) by scanning every earlier map of the team."""
    acs = {}
    for game_id, team, side, score in overview:
        if side == "both":
            total, n = acs.get((game_id, team), (0, 0))
            acs[(game_id, team)] = (total + (score or 0), n + (score is not None))
    rows = []
    for game_id, _, ta, tb, sa, sb, when in games:
        rows += [(ta, when, sa, sb, *acs.get((game_id, ta), (0, 0))),
                 (tb, when, sb, sa, *acs.get((game_id, tb), (0, 0)))]
    out = {}
    for match_id, ta, tb, _, when in series:
        for side, team in (("a", ta), ("b", tb)):
            prior = [r for r in rows if r[0] == team and r[1] < when]
            if not prior:
                out[(match_id, side)] = None
                continue
            acs_sum, acs_n = sum(r[4] for r in prior), sum(r[5] for r in prior)
            out[(match_id, side)] = (len(prior), sum(r[2] > r[3] for r in prior), sum(r[2] for r in prior),
                                     sum(r[2] + r[3] for r in prior), acs_sum / acs_n if acs_n else None)
    return out


def _form_rows(df):
    return {(r.match_id, r.side): None if r.form_before is None else
            (r.form_before.prior_maps, r.form_before.prior_map_wins, r.form_before.prior_rounds_won,
             r.form_before.prior_rounds, r.form_before.prior_acs) for r in df.collect()}


def _same_form(got, want):
    assert set(got) == set(want)
    for key, w in want.items():
        g = got[key]
        assert (g is None) == (w is None), key
        if w is not None:
            assert g[:4] == w[:4], key
            assert (g[4] is None) == (w[4] is None) and (w[4] is None or abs(g[4] - w[4]) < 1e-9), key


def test_prior_form_equals_brute_force_on_odd_timelines(spark):
    t0 = dt.datetime(2026, 3, 1, 10)
    h = dt.timedelta(hours=1)
    # Made-up timeline: maps earlier the same day, at the very instant of a
    # series (not prior), on earlier days, a team with no history, a map
    # without combat scores and a series late on a day with no maps.
    series = [(1, "A", "B", "A won", t0), (2, "A", "C", "C won", t0 + 3 * h),
              (3, "B", "C", "B won", t0 + dt.timedelta(days=2)), (4, "D", "A", "A won", t0 + 3 * h),
              (5, "A", "B", "B won", t0 + dt.timedelta(days=5, hours=13))]
    games = [(11, 1, "A", "B", 13, 7, t0), (12, 1, "A", "B", 10, 13, t0 + h),
             (21, 2, "A", "C", 13, 11, t0 + 3 * h), (31, 3, "B", "C", 13, 2, t0 + dt.timedelta(days=2)),
             (41, 4, "D", "A", 4, 13, t0 + 3 * h), (42, 4, "D", "A", 13, 15, t0 + 4 * h)]
    overview = [(11, "A", "both", 250), (11, "B", "both", 180), (12, "A", "both", 210),
                (12, "A", "attack", 999), (21, "C", "both", None), (31, "B", "both", 230)]
    s = spark.createDataFrame(series, "match_id long, team_a string, team_b string, match_result string, played_at timestamp")
    g = spark.createDataFrame(games, "game_id long, match_id long, team_a string, team_b string, "
                                     "team_a_score int, team_b_score int, played_at timestamp")
    o = spark.createDataFrame(overview, "game_id long, team string, side string, average_combat_score int")
    _same_form(_form_rows(models.team_form_at_series(s, g, o)), brute_force_form(series, games, overview))


def test_prior_form_equals_brute_force_on_season(spark, sf0001):
    from clutchspark.plans.records import one_per_game, one_per_match
    from clutchspark.sources.tables import load_table, table_path
    s = one_per_match(load_table(spark, "scores", table_path(sf0001, "scores")))
    g = one_per_game(load_table(spark, "maps_scores", table_path(sf0001, "maps_scores")))
    o = load_table(spark, "overview", table_path(sf0001, "overview"))
    series = [(r.match_id, r.team_a, r.team_b, r.match_result, r.played_at) for r in s.collect()]
    games = [(r.game_id, r.match_id, r.team_a, r.team_b, r.team_a_score, r.team_b_score, r.played_at)
             for r in g.collect()]
    overview = [(r.game_id, r.team, r.side, r.average_combat_score)
                for r in o.select("game_id", "team", "side", "average_combat_score").collect()]
    _same_form(_form_rows(models.team_form_at_series(s, g, o)), brute_force_form(series, games, overview))
