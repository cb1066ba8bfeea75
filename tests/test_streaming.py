"""Streaming jobs: equal to their batch definitions, and safe to stop and restart."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from clutchspark import jobs
from clutchspark.sources.schemas import ROUNDS_KILLS
from clutchspark.sources.tables import load_table, table_path
from clutchspark.streaming import kill_stream as ks
from compare import assert_same, duck, spark_rows


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="clutchspark-stream-")


def test_hourly_counts_match_reference_sql(spark, sf001):
    assert_same(jobs.kill_stream_hourly_counts(spark, sf001), duck(sf001), ks.KILL_STREAM_HOURLY_COUNTS_SQL)


def test_scoreboard_matches_reference_sql(spark, sf001):
    assert_same(jobs.live_match_scoreboard(spark, sf001), duck(sf001), ks.LIVE_MATCH_SCOREBOARD_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_sessions_match_reference_sql(spark, folder, request):
    base_dir = request.getfixturevalue(folder)
    assert_same(jobs.kill_stream_sessions(spark, base_dir), duck(base_dir), ks.KILL_STREAM_SESSIONS_SQL)


def _land_by_day(spark, feed, folder, days):
    for day in days:
        (feed.where(F.to_date("ingested_at") == F.lit(day)).coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/day={day}"))


def test_restart_does_not_double_count(spark, sf0001):
    feed = load_table(spark, "rounds_kills", table_path(sf0001, "rounds_kills"))
    days = [r.d.isoformat() for r in feed.select(F.to_date("ingested_at").alias("d"))
            .distinct().orderBy("d").collect()]
    landing, run = f"{_scratch()}/landing", _scratch()
    half = len(days) // 2

    def run_both():
        feed_now = ks.read_kill_stream(spark, landing, max_files_per_trigger=3)
        hourly = ks.hourly_kill_counts(feed_now)
        ks.run_to_log(hourly, f"{run}/hourly/log", f"{run}/hourly/cp")
        ks.run_scoreboard(feed_now, f"{run}/scores/log", f"{run}/scores/cp")
        return hourly.schema

    _land_by_day(spark, feed, landing, days[:half])
    run_both()
    _land_by_day(spark, feed, landing, days[half:])
    schema, con = run_both(), duck(sf0001)
    assert_same(ks.latest_rows(spark, f"{run}/hourly/log", schema, ["tournament", "map", "window_start"]),
                con, ks.KILL_STREAM_HOURLY_COUNTS_SQL)
    assert_same(ks.latest_rows(spark, f"{run}/scores/log", ks.SCOREBOARD, ["game_id", "player", "team"]),
                con, ks.LIVE_MATCH_SCOREBOARD_SQL)


def _kill(kill_id, minute, ingested_minute, player="p1"):
    base = dt.datetime(2026, 5, 1, 10, 0)
    return (kill_id, 1, 1, "Tour", "Playoffs", "Basalt", 1, player, "Red", "v", "Blue", None,
            base + dt.timedelta(minutes=minute), base + dt.timedelta(minutes=ingested_minute))


def test_late_kill_bridges_two_sessions(spark):
    landing, run = f"{_scratch()}/landing", _scratch()
    # Made-up kills: two sessions ten minutes apart, then a late kill between them.
    first = spark.createDataFrame([_kill(1, 0, 1), _kill(2, 3, 4), _kill(3, 13, 14), _kill(3, 13, 20)],
                                  ROUNDS_KILLS)
    first.coalesce(1).write.parquet(f"{landing}/a")
    stream = ks.kill_sessions(ks.read_kill_stream(spark, landing))
    ks.run_to_log(stream, f"{run}/log", f"{run}/cp")
    before = sorted((r.kills, r.session_start.minute) for r in
                    ks.current_sessions(spark, f"{run}/log", stream.schema).collect())
    assert before == [(1, 13), (2, 0)]
    spark.createDataFrame([_kill(4, 8, 600)], ROUNDS_KILLS).coalesce(1).write.parquet(f"{landing}/b")
    stream = ks.kill_sessions(ks.read_kill_stream(spark, landing))
    ks.run_to_log(stream, f"{run}/log", f"{run}/cp")
    after = [(r.kills, r.session_start.minute, r.session_end.minute) for r in
             ks.current_sessions(spark, f"{run}/log", stream.schema).collect()]
    assert after == [(4, 0, 18)]


def test_exact_gap_keeps_session(spark):
    landing, run = f"{_scratch()}/landing", _scratch()
    # Made-up kills exactly five minutes apart stay in one session.
    spark.createDataFrame([_kill(1, 0, 1), _kill(2, 5, 6), _kill(3, 11, 12)], ROUNDS_KILLS) \
        .coalesce(1).write.parquet(f"{landing}/a")
    stream = ks.kill_sessions(ks.read_kill_stream(spark, landing))
    ks.run_to_log(stream, f"{run}/log", f"{run}/cp")
    got = sorted((r.kills, r.session_start.minute) for r in
                 ks.current_sessions(spark, f"{run}/log", stream.schema).collect())
    assert got == [(1, 11), (2, 0)]
    assert spark_rows(ks.current_sessions(spark, f"{run}/log", stream.schema).select("kills")) \
        == spark_rows(spark.createDataFrame([(1,), (2,)], "kills long"))


DAY = 24 * 60


def test_late_kills_count_after_the_watermark_has_moved(spark):
    landing, run = f"{_scratch()}/landing", _scratch()
    # Made-up kills: the second delivery brings one 9 days 23.5 hours late and one 11 days late.
    late = [[_kill(1, 0, 1)], [_kill(2, -10 * DAY + 30, 2), _kill(3, -11 * DAY, 2), _kill(1, 0, 3)]]
    for name, rows in zip("ab", late):
        spark.createDataFrame(rows, ROUNDS_KILLS).coalesce(1).write.parquet(f"{landing}/{name}")
        feed = ks.read_kill_stream(spark, landing)
        hourly = ks.hourly_kill_counts(feed)
        ks.run_to_log(hourly, f"{run}/hourly/log", f"{run}/hourly/cp")
        ks.run_scoreboard(feed, f"{run}/scores/log", f"{run}/scores/cp")
    hours = ks.latest_rows(spark, f"{run}/hourly/log", hourly.schema, ["tournament", "map", "window_start"])
    assert sum(r.kills for r in hours.collect()) >= 2
    scores = ks.latest_rows(spark, f"{run}/scores/log", ks.SCOREBOARD, ["game_id", "player", "team"])
    assert {(r.player, r.kills, r.deaths) for r in scores.collect()} == {("p1", 3, 0), ("v", 0, 3)}


def test_sessions_emit_only_what_changed(spark):
    landing, run = f"{_scratch()}/landing", _scratch()
    for month in range(4):  # made-up kills 30 days apart
        spark.createDataFrame([_kill(month, month * 30 * DAY, month * 30 * DAY + 1)], ROUNDS_KILLS) \
            .coalesce(1).write.parquet(f"{landing}/{month}")
        stream = ks.kill_sessions(ks.read_kill_stream(spark, landing))
        ks.run_to_log(stream, f"{run}/log", f"{run}/cp")
    assert spark.read.parquet(f"{run}/log").count() == 4
    assert ks.current_sessions(spark, f"{run}/log", stream.schema).count() == 4
