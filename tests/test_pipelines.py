"""Loading, the clean kill table, the day-by-day upsert, the report run and CSV export."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clutchspark import jobs
from clutchspark.plans import kills, report
from clutchspark.sources import kill_table
from clutchspark.sources.schemas import ROUNDS_KILLS
from clutchspark.sources.tables import LOAD_MATCH_TABLES_SQL, SchemaMismatch, load_table
from compare import assert_same, duck, spark_rows


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="clutchspark-test-")


def test_load_report_matches_reference_sql(spark, odd_dir):
    assert_same(jobs.load_match_tables(spark, odd_dir), duck(odd_dir), LOAD_MATCH_TABLES_SQL)


def test_load_rejects_mistyped_column(spark):
    path = f"{_scratch()}/scores.parquet"
    # Made-up table whose team_a_score is stored as text.
    spark.createDataFrame([(1, "x", "3")], "match_id long, tournament string, team_a_score string") \
        .write.parquet(path)
    with pytest.raises(SchemaMismatch, match="team_a_score"):
        load_table(spark, "scores", path)


def _kill(kill_id, ingested, kill_type="2k", game_id=1, round_number=1, eliminator="p1",
          kill_time=dt.datetime(2026, 3, 1, 12, 0, 0)):
    return (kill_id, game_id, 7, "Tour", "Playoffs", "Basalt", round_number, eliminator, "Red",
            "v1", "Blue", kill_type, kill_time, ingested)


def _feed(spark, rows):
    return spark.createDataFrame(rows, ROUNDS_KILLS)


def made_up_feed(spark):
    """Made-up deliveries over four days: repeats, a late earlier copy, bad rows."""
    d = dt.datetime
    rows = [
        _kill(1, d(2026, 3, 1, 12, 0, 5), "2K"),
        _kill(1, d(2026, 3, 3, 9, 0, 0), " 2k"),            # re-delivered two days later
        _kill(2, d(2026, 3, 2, 8, 0, 0), None, kill_time=d(2026, 3, 2, 7, 59)),
        _kill(3, d(2026, 3, 4, 1, 0, 0), "3k ", kill_time=d(2026, 3, 1, 23, 0)),
        _kill(3, d(2026, 3, 2, 1, 0, 0), "3K", kill_time=d(2026, 3, 1, 23, 0)),  # earlier copy arrives
        _kill(4, d(2026, 3, 2, 2, 0, 0), "1v1", round_number=0),   # invalid round
        _kill(None, d(2026, 3, 2, 3, 0, 0)),                        # invalid: no kill_id
        _kill(5, d(2026, 3, 4, 5, 0, 0), "4k", game_id=None),      # invalid: no game
        _kill(6, d(2026, 3, 4, 6, 0, 0), "4k", kill_time=d(2026, 3, 4, 5, 0)),
    ]
    return _feed(spark, rows)


def test_clean_feed_keeps_earliest_valid_delivery(spark):
    out = _scratch()
    clean_path, quarantine = kill_table.write_clean_kill_feed(made_up_feed(spark), out)
    clean = {r.kill_id: r for r in kill_table.read_kill_table(spark, clean_path).collect()}
    assert sorted(clean) == [1, 2, 3, 6]
    assert clean[1].kill_type == "2k" and clean[1].ingested_at.day == 1
    assert clean[3].kill_type == "3k" and clean[3].ingested_at.day == 2
    reasons = sorted(r.reason for r in spark.read.parquet(quarantine).collect())
    assert reasons == ["missing game_id", "missing kill_id", "round_number below 1"]


def test_clean_feed_matches_reference_sql(spark, sf0001):
    assert_same(jobs.clean_kill_feed(spark, sf0001), duck(sf0001), kills.CLEAN_KILL_FEED_SQL)


def test_upsert_resumes_and_converges(spark):
    feed = made_up_feed(spark)
    expected = spark_rows(kills.clean_kills(feed))
    target = f"{_scratch()}/kills"
    partial = kill_table.upsert_kill_feed(spark, feed, target, stop_after=2)
    assert spark_rows(partial) != expected
    final = kill_table.upsert_kill_feed(spark, feed, target)
    assert spark_rows(final) == expected
    # Re-running merged days changes nothing.
    for day in ("2026-03-03", "2026-03-01"):
        kill_table.merge_kill_batch(spark, target, feed.where(F.to_date("ingested_at") == F.lit(day)))
        assert spark_rows(kill_table.current_kills(spark, target)) == expected


def test_upsert_completes_a_day_that_was_merged_early(spark):
    d = dt.datetime
    target = f"{_scratch()}/kills"
    morning = [_kill(1, d(2026, 3, 5, 8), "2k"), _kill(2, d(2026, 3, 5, 9))]
    evening = [_kill(3, d(2026, 3, 5, 21)), _kill(1, d(2026, 3, 5, 7), "3k")]
    kill_table.upsert_kill_feed(spark, _feed(spark, morning), target)
    for _ in range(2):
        found = kill_table.upsert_kill_feed(spark, _feed(spark, morning + evening), target)
        assert spark_rows(found) == spark_rows(kills.clean_kills(_feed(spark, morning + evening)))
    # A batch that has grown keeps its name.
    for rows in (morning, morning + [_kill(4, d(2026, 3, 5, 22))]):
        kill_table.merge_kill_batch(spark, target, _feed(spark, rows), "by hand")
        kill_table.write_version(spark, target)
    assert sorted(r.kill_id for r in kill_table.current_kills(spark, target).collect()) == [1, 2, 3, 4]


def test_upsert_stores_all_missing_days_in_one_pass(spark):
    target = f"{_scratch()}/kills"
    first = dt.datetime(2026, 3, 1, 8)
    rows = [_kill(i, first + dt.timedelta(days=i % 12)) for i in range(1, 40)]
    rows += [_kill(40, None), _kill(41, first + dt.timedelta(days=30), round_number=0)]
    found = kill_table.upsert_kill_feed(spark, _feed(spark, rows), target)
    assert spark_rows(found) == spark_rows(kills.clean_kills(_feed(spark, rows)))
    (folder,) = os.listdir(f"{target}/batches")
    days = sorted(n for n in os.listdir(f"{target}/batches/{folder}") if n.startswith("batch="))
    assert len(days) == 13 and days[0] == "batch=2026-03-01-3" and days[-1] == "batch=undated-1"
    # Nothing is missing now, so nothing is stored or merged again.
    kill_table.upsert_kill_feed(spark, _feed(spark, rows), target)
    assert os.listdir(f"{target}/batches") == [folder] and os.listdir(f"{target}/versions") == ["00000001"]


def test_upsert_replaces_only_with_earlier_delivery(spark):
    d = dt.datetime
    target = f"{_scratch()}/kills"
    kill_table.merge_kill_batch(spark, target, _feed(spark, [_kill(9, d(2026, 3, 5), "2k")]))
    kill_table.merge_kill_batch(spark, target, _feed(spark, [_kill(9, d(2026, 3, 6), "3k")]))
    assert [r.kill_type for r in kill_table.current_kills(spark, target).collect()] == ["2k"]
    kill_table.merge_kill_batch(spark, target, _feed(spark, [_kill(9, d(2026, 3, 4), "4k")]))
    assert [r.kill_type for r in kill_table.current_kills(spark, target).collect()] == ["4k"]


def test_upsert_moves_a_kill_to_the_day_of_its_earlier_delivery(spark):
    d = dt.datetime
    target = f"{_scratch()}/kills"
    kill_table.merge_kill_batch(spark, target, _feed(spark, [_kill(9, d(2026, 3, 5), "2k")]))
    kill_table.write_version(spark, target)
    moved = _kill(9, d(2026, 3, 4), "2k", kill_time=d(2026, 2, 27, 12))
    kill_table.merge_kill_batch(spark, target, _feed(spark, [moved]))
    for _ in range(2):  # before and after the switch to a new version
        assert [r.kill_time.month for r in kill_table.current_kills(spark, target).collect()] == [2]
        kill_table.write_version(spark, target)


def test_merge_rewrites_only_the_days_it_changes(spark):
    d = dt.datetime
    target = f"{_scratch()}/kills"
    first = [_kill(i, d(2026, 3, 9), kill_time=d(2026, 3, i, 12)) for i in range(1, 6)]
    # A new kill on the second, and an earlier delivery that moves kill 4 to the sixth.
    second = [_kill(7, d(2026, 3, 10), kill_time=d(2026, 3, 2, 13)), _kill(4, d(2026, 3, 8), kill_time=d(2026, 3, 6, 1))]
    for rows in (first, second):
        kill_table.merge_kill_batch(spark, target, _feed(spark, rows))
        kill_table.write_version(spark, target)
    assert sorted(n for n in os.listdir(f"{target}/versions/00000002/kills") if n.startswith("kill_date")) \
        == ["kill_date=2026-03-02", "kill_date=2026-03-06"]
    assert spark_rows(kill_table.current_kills(spark, target)) == spark_rows(kills.clean_kills(_feed(spark, first + second)))


def test_upsert_survives_a_stop_while_switching_versions(spark):
    feed = made_up_feed(spark)
    expected = spark_rows(kills.clean_kills(feed))
    target = f"{_scratch()}/kills"
    early = feed.where(F.col("ingested_at") < F.lit("2026-03-03").cast("timestamp"))
    kill_table.upsert_kill_feed(spark, early, target)
    kill_table.upsert_kill_feed(spark, feed, target)
    assert sorted(os.listdir(f"{target}/versions")) == ["00000001", "00000002"]
    # The last files of the second version never came.
    os.remove(f"{target}/versions/00000002/merged/_SUCCESS")
    assert spark_rows(kill_table.current_kills(spark, target)) == expected
    assert spark_rows(kill_table.upsert_kill_feed(spark, feed, target)) == expected
    assert "00000003" in os.listdir(f"{target}/versions")


def test_clean_table_has_few_files_per_day(spark):
    start = dt.datetime(2026, 3, 1, 12)
    rows = [_kill(i, start, kill_time=start - dt.timedelta(days=i % 10)) for i in range(400)]
    clean_path, _ = kill_table.write_clean_kill_feed(_feed(spark, rows).repartition(8), _scratch())
    days = [name for name in os.listdir(clean_path) if name.startswith("kill_date=")]
    assert len(days) == 10
    assert all(sum(f.endswith(".parquet") for f in os.listdir(f"{clean_path}/{day}")) == 1 for day in days)


def test_label_loses_tabs_and_line_ends(spark):
    feed = _feed(spark, [_kill(1, dt.datetime(2026, 3, 1), "\t3K \n")])
    assert [r.kill_type for r in kills.clean_kills(feed).collect()] == ["3k"]


def test_season_report_restarts_and_matches_counts(spark, odd_dir):
    out = _scratch()
    first = jobs.season_report_run
    from clutchspark.sources.tables import load_season
    tables = load_season(spark, odd_dir)
    report.run_season_report(spark, tables, out, names=["top_fraggers", "kd_mvp_award"])
    stamp = os.path.getmtime(f"{out}/top_fraggers/_SUCCESS")
    counts = first(spark, odd_dir, out_dir=out)
    assert os.path.getmtime(f"{out}/top_fraggers/_SUCCESS") == stamp
    assert_same(counts, duck(odd_dir), report.SEASON_REPORT_RUN_SQL)


def test_empty_result_keeps_schema(spark, odd_dir):
    out = _scratch()
    from clutchspark.sources.tables import load_season
    tables = {k: v.limit(0) for k, v in load_season(spark, odd_dir).items()}
    counts = {r.analysis: r.row_count for r in report.run_season_report(spark, tables, out).collect()}
    assert set(counts.values()) == {0}
    assert spark.read.parquet(f"{out}/top_fraggers").columns == [
        "tournament", "stage", "player", "teams", "total_kills", "rank"]


def test_csv_round_trip_with_accents_commas_quotes_and_nulls(spark):
    # Made-up names with an accent, a comma and a quote, and a NULL number.
    df = spark.createDataFrame([("LEVIATÁN, \"Jr\"", None, 1.5), ("Ops", 3, None)],
                               "player string, total bigint, rate double")
    path = f"{_scratch()}/out"
    report.write_csv(df, path)
    back = report.read_csv(spark, path, df.schema)
    assert spark_rows(back) == spark_rows(df)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in os.listdir(path) if f.endswith(".csv"))
    assert "NULL" in text and "LEVIATÁN" in text


def test_export_matches_report_counts(spark, odd_dir):
    out = _scratch()
    assert_same(jobs.export_results_csv(spark, odd_dir, out_dir=out), duck(odd_dir),
                report.EXPORT_RESULTS_CSV_SQL)
