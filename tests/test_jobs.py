"""Jobs that add to lasting tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from fleetlog import schemas
from fleetlog.operators import ingest, investigate
from fleetlog.plans import jobs, queries
from fleetlog.sources import tables
from fleetlog.sources.sinks import read_stored
from tests.conftest import tables_dir
from tests.helpers import T0, entry_lines, lines_df


def test_a_line_delivered_late_is_read_by_the_next_resume(spark, tmp_root):
    out = tempfile.mkdtemp(dir=tmp_root)
    entries, saved = os.path.join(out, "entries"), os.path.join(out, "positions")
    lines = lines_df(spark, entry_lines(4, "INFO", "API", "ok"))
    width = lines.orderBy("byte_offset").collect()[1]["byte_offset"]
    none = spark.createDataFrame([], "file_path string, host string, position long, saved_at timestamp_ntz")
    jobs.resume_ingest_job(lines.filter(f"byte_offset <> {width}"), none, entries, saved)
    positions = spark.read.parquet(saved)
    assert [r["position"] for r in positions.collect()] == [width]
    assert jobs.read_entries(spark, entries).count() == 3
    jobs.resume_ingest_job(lines, positions, entries, saved)
    assert sorted(r["byte_offset"] for r in jobs.read_entries(spark, entries).collect()) == [width * i for i in range(4)]
    assert [r["position"] for r in spark.read.parquet(saved).collect()] == [4 * width]


def test_reports_read_a_stored_table(spark, tmp_root):
    path = os.path.join(tempfile.mkdtemp(dir=tmp_root), "entries")
    d = tables_dir("sf0.001")
    want = sorted(queries.error_summary(spark, d).collect())
    lines = tables.log_lines(spark, d)
    for _ in range(2):
        jobs.add_lines(lines, path)
    assert jobs.read_entries(spark, path).count() == ingest.ingest_entries(lines).count()
    spark.conf.set("fleetlog.entries", path)
    try:
        report = queries.error_summary(spark, d)
        assert "PartitionFilters: [isnotnull(log_date" in report._jdf.queryExecution().executedPlan().toString()
        assert sorted(report.collect()) == want
    finally:
        spark.conf.unset("fleetlog.entries")


def test_a_repeated_daily_load_adds_nothing(spark, tmp_root):
    out = tempfile.mkdtemp(dir=tmp_root)
    entries, reports = os.path.join(out, "entries"), os.path.join(out, "reports")
    first = lines_df(spark, entry_lines(2, "ERROR", "API", "took 10ms"))
    # Read again on the next day, with one more line of the first day.
    again = lines_df(spark, entry_lines(2, "ERROR", "API", "took 10ms") + entry_lines(1, "WARN", "API", "took 13ms"),
                     read_at=T0 + dt.timedelta(days=1))
    lines = first.union(again)
    day = T0.date()
    for run in (day, day + dt.timedelta(days=1), day + dt.timedelta(days=1), day):
        jobs.load_day(lines, run, entries, reports)
    got = read_stored(spark, reports, schemas.REPORT_REVISIONS).orderBy("run_date").collect()
    assert [(r.revision, r.added_entries, r.total_log_entries, r.total_errors, r.total_warnings, r.avg_response_time)
            for r in got] == [(1, 2, 2, 2, 0, 10), (2, 1, 3, 2, 1, 11)]
    assert jobs.read_entries(spark, entries).count() == 3


def test_ingestion_reads_the_lines_once_for_both_tables(spark, tmp_root):
    lines = tables.log_lines(spark, tables_dir("odd"))
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    paths = jobs.ingest_logs_job(lines.mapInArrow(count, lines.schema), tempfile.mkdtemp(dir=tmp_root))
    assert read.value == lines.filter(ingest.is_app_log(lines["file_path"])).count() or read.value == lines.count()
    assert sorted(jobs.read_rejects(spark, paths["log_rejects"]).collect()) == sorted(ingest.log_rejects(lines).collect())
    assert jobs.read_entries(spark, paths["log_entries"]).exceptAll(ingest.ingest_entries(lines)).count() == 0


def test_message_pattern(spark):
    cases = {"GET /v2/orders/71 500 after 80ms": "GET /#/orders/# # after #", "no digits": "no digits",
             "ab1cd\u00e92 x_3": "#\u00e9# x_#", "": ""}
    df = spark.createDataFrame([(k,) for k in cases], "m string")
    got = {r[0]: r[1] for r in df.select("m", investigate.message_pattern(df["m"])).collect()}
    assert got == cases


def test_cascades_by_hand(spark):
    """Two errors at 10:00:00 and one at 10:00:59 of API, one of Database 60
    seconds after the first two."""
    lines = (entry_lines(2, "ERROR", "API", "down") + entry_lines(1, "ERROR", "API", "down", "2026-03-01 10:00:59")
             + entry_lines(1, "ERROR", "Database", "down", "2026-03-01 10:01:00"))
    rows = investigate.error_cascades(ingest.ingest_entries(lines_df(spark, lines))).collect()
    assert [(r.component, r.next_component, r.errors, r.followed) for r in rows] == [("API", "Database", 3, 3)]
    assert abs(rows[0].avg_lag_seconds - 121 / 3) < 1e-9
