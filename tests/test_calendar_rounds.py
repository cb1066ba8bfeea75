"""Award races, schedule conflicts, round timelines and agent match-ups against plain SQL and small cases."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from clutchspark import jobs
from clutchspark.plans import calendar, rounds
from compare import assert_same, duck

CASES = {
    jobs.award_race: calendar.AWARD_RACE_SQL,
    jobs.schedule_conflicts: calendar.SCHEDULE_CONFLICTS_SQL,
    jobs.agent_matchups: rounds.AGENT_MATCHUPS_SQL,
}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job", list(CASES), ids=[j.__name__ for j in CASES])
def test_matches_reference_sql(spark, folder, job, request):
    base_dir = request.getfixturevalue(folder)
    assert_same(job(spark, base_dir), duck(base_dir), CASES[job])


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_round_timelines_match_reference_sql(spark, folder, request):
    base_dir = request.getfixturevalue(folder)

    def plain(row):
        *key, kills = row
        return (*key, json.dumps([[str(v).removesuffix("+00:00") for v in (k.values() if isinstance(k, dict) else k)] for k in kills]))

    zone = spark.conf.get("spark.sql.session.timeZone")
    assert zone == "UTC"
    found = jobs.round_timelines(spark, base_dir)
    micros = "transform(kills, k -> struct(unix_micros(k.kill_time), k.eliminator, k.eliminator_team, k.eliminated, k.eliminated_team, k.lead))"
    got = sorted(plain(r) for r in found.selectExpr("match_id", "game_id", "map", "round_number", f"{micros} AS kills").collect())
    sql = rounds.ROUND_TIMELINES_SQL.replace("{'kill_time': kill_time,", "{'kill_time': epoch_us(kill_time),")
    assert got == sorted(plain(r) for r in duck(base_dir).sql(sql).fetchall())


def test_lead_counts_each_team(spark):
    """A made-up round: four kills, one of them delivered twice under another id."""
    at = dt.datetime(2026, 3, 1, 12)
    rows = [(1, 1, "Basalt", 1, at + dt.timedelta(seconds=s), f"p{s}", team, "x", "y", k)
            for k, (s, team) in enumerate([(3, "Blue"), (1, "Red"), (4, "Red"), (2, "Red"), (2, "Red")])]
    kills = spark.createDataFrame(rows, "match_id long, game_id long, map string, round_number int, kill_time timestamp, "
                                        "eliminator string, eliminator_team string, eliminated string, eliminated_team string, kill_id int")
    [found] = rounds.round_timelines(kills).collect()
    assert [(k.eliminator_team, k["lead"]) for k in found.kills] == [("Red", 1), ("Red", 2), ("Blue", -1), ("Red", 2)]


def test_conflicts_need_shared_time(spark):
    """Made-up maps: touching, nested, longer than a day, repeated, and with unreadable durations."""
    day = dt.datetime(2026, 3, 1)
    rows = [(1, "A", day, "30:00"), (2, "A", day + dt.timedelta(minutes=30), "30:00"), (3, "A", day + dt.timedelta(minutes=40), "05:00"),
            (4, "A", day + dt.timedelta(minutes=41), "5:00"), (5, "A", day + dt.timedelta(minutes=41), None),
            (6, "B", day + dt.timedelta(days=9), "1:00:00"), (6, "B", day + dt.timedelta(days=12), "10:00"),
            (7, "B", day + dt.timedelta(days=11, hours=5), "10:00"), (8, "B", day + dt.timedelta(days=11, hours=5), "00:00")]
    maps = spark.createDataFrame([(g, "Basalt", t, "Z" if g % 2 else t, at, d) for g, t, at, d in rows * 2],
                                 "game_id long, map string, team_a string, team_b string, played_at timestamp, duration string")
    found = calendar.schedule_conflicts(maps).collect()
    assert sorted((r.team, r.first_game_id, r.second_game_id) for r in found) == [("A", 2, 3), ("B", 6, 7)]
    assert all(r.overlap_end - r.overlap_start == dt.timedelta(minutes=5 if r.team == "A" else 10) for r in found)


def test_race_without_points(spark, sf0001):
    kills, overview, maps = (spark.read.parquet(f"{sf0001}/{t}.parquet").limit(0) for t in ("rounds_kills", "overview", "maps_scores"))
    assert calendar.award_race(kills, overview, maps).collect() == []
