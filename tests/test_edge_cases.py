"""Hand-worked cases for the report's arithmetic, on small made-up tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clutchspark.plans import awards, kills, maps, teams, trends
from clutchspark.sources.schemas import (MAPS_SCORES, PLAYERS_STATS, ROUNDS_KILLS,
                                         SCORES, TEAMS_PICKED_AGENTS, WIN_LOSS_METHODS_COUNT)


def frame(spark, schema, rows):
    """A made-up table: given columns filled, the rest of ``schema`` NULL."""
    names = schema.fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, schema)


def ps(**kw):
    base = {"tournament": "Tour", "stage": "All Stages", "player": "p", "teams": "Red",
            "agents": "omen", "rounds_played": 20}
    base.update(kw)
    return base


def _series(match_id, team_a, team_b, winner):
    return {"match_id": match_id, "tournament": "Tour", "stage": "Playoffs", "match_type": "Round 1",
            "team_a": team_a, "team_b": team_b, "match_result": f"{winner} won"}


def test_side_rates_round_half_up(spark):
    df = frame(spark, MAPS_SCORES, [{"tournament": "Tour", "stage": "Playoffs", "map": "Basalt",
                                     "team_a": "A", "team_b": "B", "team_a_attacker_score": 8,
                                     "team_a_defender_score": 5, "team_b_attacker_score": 7,
                                     "team_b_defender_score": 4}])
    dom = {(r.side, r.best_team): r.best_win_rate for r in teams.side_dominance(df).collect()}
    assert dom == {("attacker", "A"): 66.67, ("defender", "A"): 41.67}
    pat = maps.map_win_patterns(df).first()
    assert (pat.attack_win_rate, pat.defense_win_rate) == (0.63, 0.38)


def test_composition_efficiency_integer_and_exact(spark):
    rows = [{"tournament": "Tour", "stage": "All Stages", "match_type": "All Match Types", "map": "Basalt",
             "team": "Red", "agent": a, "total_wins_by_map": 2, "total_maps_played": 3}
            for a in ("omen", "sova", "jett", "sage", "kayo")]
    df = frame(spark, TEAMS_PICKED_AGENTS, rows)
    r = teams.composition_efficiency(df).collect()
    assert [(x.total_maps_played, x.total_wins, x.win_rate) for x in r] == [(1, 2, 0)]
    assert r[0].agent_composition == "jett,kayo,omen,sage,sova"
    r = teams.composition_efficiency(df, exact=True).first()
    assert (r.total_maps_played, r.total_wins, r.win_rate) == (3, 2, 66.67)


def test_spike_surplus_null_sum(spark):
    df = frame(spark, WIN_LOSS_METHODS_COUNT, [
        {"tournament": "T", "stage": "S", "map": "M", "team": "Red", "defused": 3, "detonated": None},
        {"tournament": "T", "stage": "S", "map": "M", "team": "Red", "defused": 1, "detonated": 2}])
    assert teams.map_control_defense(df).first().defense_success == 2


def test_duration_text_and_parsed(spark):
    df = frame(spark, MAPS_SCORES, [{"map": "M", "duration": d} for d in ("38:10", "58:00", "1:02:00", None, "x")])
    t = maps.map_duration_range(df.where(F.col("duration") != "x")).first()
    assert (t.shortest_duration, t.longest_duration) == ("1:02:00", "58:00")
    p = maps.map_duration_range_parsed(df).first()
    assert (p.shortest_duration, p.longest_duration, p.shortest_seconds, p.longest_seconds) == \
        ("38:10", "1:02:00", 2290, 3720)


def test_progression_orders(spark):
    rows = [ps(tournament="T", stage="Swiss Stage", kills=100, deaths=100),
            ps(tournament="T", stage="Group Stage", kills=120, deaths=100),
            ps(tournament="T", stage="Playoffs", kills=90, deaths=100)]
    df = frame(spark, PLAYERS_STATS, rows)
    alpha = {r.stage: r.kd_progression for r in trends.player_progression(df).collect()}
    assert alpha == {"Playoffs": -0.3, "Swiss Stage": 0.1}
    played = {r.stage: r.kd_progression for r in trends.player_progression_stage_order(df).collect()}
    assert played == {"Group Stage": 0.2, "Playoffs": -0.3}


def test_final_score_with_null(spark):
    df = frame(spark, SCORES, [{"tournament": "T", "match_type": "Grand Final", "match_name": "A vs B",
                                "team_a_score": None, "team_b_score": 2, "match_result": "B won"}])
    assert trends.grand_final_results(df).first().final_score == ":2"


def test_composition_history_sorted_without_nulls(spark):
    df = frame(spark, TEAMS_PICKED_AGENTS, [
        {"tournament": "T", "stage": "S", "match_type": "M", "map": "X", "team": "Red", "agent": a}
        for a in ("sova", "astra", None)])
    assert trends.composition_history(df).first().team_compositions == "astra, sova"


def _k(kill_type, eliminator="p1"):
    return {"kill_id": 1, "eliminator": eliminator, "eliminator_team": "Red", "kill_type": kill_type}


def test_key_player_weights_and_labels(spark):
    rows = [_k("3k")] * 2 + [_k("3K ")] + [_k("4k")] * 4 + [_k("2k")] * 2 + [_k(" 3k")]
    r = awards.key_player_award(frame(spark, ROUNDS_KILLS, rows)).first()
    assert (r.count_3k, r.count_4k, r.count_5k, r.total_score) == (3, 4, 0, 22)


def test_entry_award_with_and_without_summary_rows(spark):
    df = frame(spark, PLAYERS_STATS, [ps(stage="Playoffs", first_kills=5, rounds_played=20),
                                      ps(stage="All Stages", first_kills=5, rounds_played=20)])
    r = awards.entry_fragger_award(df).first()
    assert (r.rounds_played, r.total_first_kills, r.first_kill_per_round) == (40, 10, 0.25)
    detail = {x.award: x for x in awards.detail_rate_awards(df, min_rounds=10).collect()}
    assert (detail["entry"].rounds_played, detail["entry"].value) == (20, 0.25)


def test_kd_award_rounds_before_comparing_and_tie_breaks_by_name(spark):
    df = frame(spark, PLAYERS_STATS, [ps(player="p2", kills=1384, deaths=1000),
                                      ps(player="p1", kills=1376, deaths=1000),
                                      ps(player="p3", kills=5, deaths=0)])
    r = awards.kd_mvp_award(df).first()
    assert (r.player, r.kd_ratio) == ("p1", 1.38)


def test_roles_ignore_case(spark):
    df = frame(spark, TEAMS_PICKED_AGENTS, [
        {"stage": "All Stages", "agent": a, "map": "M"} for a in ("Omen", "omen", "newcomer", None)])
    got = {(r.role, r.most_picked_agent) for r in awards.top_agent_per_role(df).collect()}
    assert got == {("Controller", "Omen"), ("Controller", "omen"), ("Unknown", "newcomer")}


def test_kill_type_audit_flags_miswritten_labels(spark):
    df = frame(spark, ROUNDS_KILLS, [{"kill_type": t} for t in ("3k", "3K", " 2k", None, "1v1")])
    got = {r.raw_kill_type: (r.normalised, r.is_clean) for r in kills.kill_type_audit(df).collect()}
    assert got == {"3k": ("3k", True), "3K": ("3k", False), " 2k": ("2k", False),
                   None: (None, False), "1v1": ("1v1", True)}


def test_trade_kills_pairs_deaths_with_the_killers_death(spark):
    t0 = dt.datetime(2026, 5, 1, 12)
    s = dt.timedelta(seconds=1)
    # Made-up round 1 (game 1): E1 kills A1 and A2; A3 kills E1 four seconds
    # after A2's death (a trade) but six after A1's (too late); E2 kills A3
    # two seconds later (trading E1); A4 kills E3, who killed nobody.
    # Round 2: E2 kills A1 and A1's teammate A5 kills E2 at the same instant.
    rows = [
        (1, 1, 1, t0, "E1", "Red", "A1", "Blue"),
        (2, 1, 1, t0 + 2 * s, "E1", "Red", "A2", "Blue"),
        (3, 1, 1, t0 + 6 * s, "A3", "Blue", "E1", "Red"),
        (4, 1, 1, t0 + 8 * s, "E2", "Red", "A3", "Blue"),
        (5, 1, 1, t0 + 9 * s, "A4", "Blue", "E3", "Red"),
        (6, 1, 2, t0 + 100 * s, "E2", "Red", "A1", "Blue"),
        (7, 1, 2, t0 + 100 * s, "A5", "Blue", "E2", "Red"),
    ]
    df = spark.createDataFrame(rows, "kill_id long, game_id long, round_number int, kill_time timestamp, "
                                     "eliminator string, eliminator_team string, eliminated string, "
                                     "eliminated_team string")
    got = {(r.player, r.team): (r.kills, r.deaths, r.trade_kills, r.traded_deaths)
           for r in kills.trade_kills(df).collect()}
    assert got[("A3", "Blue")] == (1, 1, 1, 0)
    assert got[("A2", "Blue")] == (0, 1, 0, 1)
    assert got[("A1", "Blue")] == (0, 2, 0, 1)
    assert got[("A5", "Blue")] == (1, 0, 1, 0)
    assert got[("A4", "Blue")] == (1, 0, 0, 0)
    assert got[("E1", "Red")] == (2, 1, 0, 1)
    assert got[("E2", "Red")] == (2, 1, 1, 0)
    assert got[("E3", "Red")] == (0, 1, 0, 0)


def test_clutch_situations_from_kills(spark):
    t0 = dt.datetime(2026, 5, 2, 12)
    s = dt.timedelta(seconds=1)
    red = [f"R{i}" for i in range(1, 6)]
    blue = [f"B{i}" for i in range(1, 6)]
    # Made-up game 1, round 1: Red falls to R5 alone against four (1v4);
    # R5 then kills all four, which leaves B5 alone against R5 (1v1) first.
    r1 = [("B1", "Blue", "R1", "Red"), ("B1", "Blue", "R2", "Red"), ("R5", "Red", "B2", "Blue"),
          ("B3", "Blue", "R3", "Red"), ("B1", "Blue", "R4", "Red"), ("R5", "Red", "B1", "Blue"),
          ("R5", "Red", "B3", "Blue"), ("R5", "Red", "B4", "Blue"), ("R5", "Red", "B5", "Blue")]
    # Round 2: four Red players die and nothing else is recorded (a 1v5).
    r2 = [("B1", "Blue", p, "Red") for p in red[:4]]
    # Round 3: R1's death is recorded twice under two ids; three distinct deaths only.
    r3 = [("B1", "Blue", "R1", "Red"), ("B2", "Blue", "R1", "Red"), ("B1", "Blue", "R2", "Red"),
          ("B1", "Blue", "R3", "Red")]
    # Game 2 has a six-player Red roster, and the feed does not show who of them played.
    g2 = [("B1", "Blue", p, "Red") for p in red[:4]]
    # Game 3: R6 replaces R1 after round 1; in both rounds one of five is left against four.
    before = [("R5", "Red", "B1", "Blue")] + [("B2", "Blue", p, "Red") for p in red[:4]]
    after = [("R6", "Red", "B1", "Blue")] + [("B2", "Blue", p, "Red") for p in red[1:]]
    rows, k = [], 0
    for game, rnd, events in ((1, 1, r1), (1, 2, r2), (1, 3, r3), (2, 1, g2), (3, 1, before), (3, 2, after)):
        for i, (killer, kteam, victim, vteam) in enumerate(events):
            k += 1
            rows.append((k, game, rnd, t0 + (100 * rnd + i) * s, killer, kteam, victim, vteam))
    feed = spark.createDataFrame(rows, "kill_id long, game_id long, round_number int, kill_time timestamp, "
                                       "eliminator string, eliminator_team string, eliminated string, "
                                       "eliminated_team string")
    roster_rows = ([(1, "Red", p) for p in red] + [(1, "Blue", p) for p in blue]
                   + [(g, "Red", p) for g in (2, 3) for p in red + ["R6"]]
                   + [(g, "Blue", p) for g in (2, 3) for p in blue])
    roster = spark.createDataFrame(roster_rows, "game_id long, team string, player string")
    got = {(r.player, r.team, r.opponents_alive): (r.situations, r.won_by_elimination)
           for r in kills.clutch_situations_from_kills(feed, roster).collect()}
    assert got == {("R5", "Red", 4): (2, 1), ("R6", "Red", 4): (1, 0), ("B5", "Blue", 1): (1, 0),
                   ("R5", "Red", 5): (1, 0)}


def test_label_check_flags_mixed_and_miscounted_labels(spark):
    t0 = dt.datetime(2026, 5, 3, 12)
    # Made-up rounds for one killer: (round, labels of their kills in it).
    rounds = {1: ["2k", "3k", "3k"],   # two different labels: listed
              2: ["3k", None, "3k"],   # an unlabelled kill beside labelled ones: listed
              3: ["2k", "2k"],         # label agrees with two kills: not listed
              4: ["3k", "3k"],         # label says three, two kills made: listed
              5: [None, None]}         # no multi-kill label: not listed
    rows, k = [], 0
    for rnd, labels in rounds.items():
        for label in labels:
            k += 1
            rows.append((k, 1, rnd, "P", "Red", label, t0 + dt.timedelta(seconds=k)))
    feed = spark.createDataFrame(rows, "kill_id long, game_id long, round_number int, eliminator string, "
                                       "eliminator_team string, kill_type string, kill_time timestamp")
    got = {r.round_number: (r.labelled, r.counted) for r in kills.kill_type_label_check(feed).collect()}
    assert got == {1: (3, 3), 2: (3, 3), 4: (3, 2)}
