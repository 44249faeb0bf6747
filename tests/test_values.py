"""Reports and approximate queries against values worked out by hand or exactly."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from fleetlog import schemas
from fleetlog.operators import ingest, metrics as metric_ops, report, trends
from fleetlog.plans import jobs, queries
from fleetlog.sources import tables
from tests.conftest import tables_dir
from tests.helpers import entry_lines, lines_df

AS_OF = "2026-03-01 10:30:00"


def test_health_report_lines(spark):
    entries = ingest.ingest_entries(lines_df(spark, [
        *entry_lines(2, "ERROR", "Database", "Query timeout after 900ms"), *entry_lines(1, "ERROR", "API", "x" * 70),
        *entry_lines(1, "WARN", "API", "slow, 101ms"), *entry_lines(4, "INFO", "API", "took 100ms"),
        *entry_lines(9, "ERROR", "API", "too old", "2026-02-28 10:00:00")]))
    at = dt.datetime(2026, 3, 1, 10)
    readings = [("h1", at, Decimal(c), Decimal(m), 1000, 500, Decimal(d), 100, 50, 9, Decimal("0.50")) for c, m, d in
                (("10.00", "20.00", "30.00"), ("20.50", "40.00", "31.00"))]
    metrics = spark.createDataFrame(readings, schema="host string, metric_timestamp timestamp_ntz, cpu_usage decimal(5,2), "
                                    "memory_usage decimal(5,2), memory_total_mb int, memory_used_mb int, disk_usage decimal(5,2), "
                                    "disk_total_gb int, disk_used_gb int, active_processes int, load_average decimal(4,2)")
    issues = spark.createDataFrame([(1, "Database Timeout", "CRITICAL", "", None, at, at, 3, False, None, None, None),
                                    (2, "Slow Response Time", "HIGH", "", "API", at, at, 1, True, at, "ops", None)], schemas.ISSUES)
    lines = defaultdict(list)
    for row in report.health_report(entries, metrics, issues, AS_OF).collect():
        lines[row["section"]].append(row["line"])
    assert lines[1] == ["CPU usage: avg 15.3%, max 20.5%", "Memory usage: avg 30.0%, max 40.0%", "Disk usage: avg 30.5%, max 31.0%"]
    assert lines[2] == ["Total log entries: 8", "Errors: 3 (37.5%)", "Warnings: 1 (12.5%)"]
    assert len(lines[3]) == 1 and "Database Timeout" in lines[3][0] and lines[3][0].endswith("| - | count 3 | last seen 10:00")
    assert lines[4] == ["1. [Database] Query timeout after 900ms (2)", f"2. [API] {'x' * 60} (1)"]
    assert lines[5] == ["Database: 2 requests, avg 900ms, max 900ms", "API: 5 requests, avg 100ms, max 101ms"]
    assert len(lines[6]) == 1 and lines[6][0].startswith("Health score: ")
    none = report.health_report(entries, metrics, issues.limit(0), AS_OF).filter("section = 3").collect()
    assert [r["line"] for r in none] == ["No active issues"]


def test_init_empties_tables_and_keeps_their_schemas(spark, tmp_root):
    out = tempfile.mkdtemp(dir=tmp_root)
    paths = jobs.init_tables(spark, out)
    assert set(paths) == {"log_entries", "system_metrics", "issues", "health_reports"}
    spark.sql("SELECT 1 AS id").write.mode("overwrite").parquet(paths["issues"])
    issues = spark.read.parquet(jobs.init_tables(spark, out)["issues"])
    assert issues.count() == 0 and issues.columns == schemas.ISSUES.names


def test_init_loads_every_row(spark):
    d = tables_dir("odd")
    rows = {r["table_name"]: r["rows"] for r in queries.init_tables(spark, d).collect()}
    entries = ingest.ingest_entries(tables.log_lines(spark, d))
    assert rows["log_entries"] == entries.count() and rows["issues"] == tables.issues(spark, d).count()
    assert rows["system_metrics"] == metric_ops.normalize_metrics(tables.metric_samples(spark, d)).count()
    assert rows["health_reports"] == entries.selectExpr("to_date(log_timestamp)").union(
        tables.metric_samples(spark, d).selectExpr("to_date(sampled_at)").limit(0)).distinct().count()


@pytest.fixture(scope="module")
def entries(spark):
    found = ingest.ingest_entries(tables.log_lines(spark, tables_dir("sf0.01"))).persist()
    yield found
    found.unpersist()


def test_approximate_percentiles_are_close_in_rank(entries):
    times = defaultdict(list)
    for r in entries.filter("response_time IS NOT NULL").select("component", "response_time").collect():
        times[r[0]].append(r[1])
    found = trends.approx_response_percentiles(entries).collect()
    assert {r["component"]: r["requests"] for r in found} == {c: len(t) for c, t in times.items()}
    for r in found:
        all_times = sorted(times[r["component"]])
        for q, value in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            ranks = [i for i, t in enumerate(all_times, 1) if t == value]
            assert ranks and min(abs(i - q * len(all_times)) for i in ranks) <= max(1, 0.01 * len(all_times))


def test_approximate_message_counts_are_within_five_percent(entries):
    messages = defaultdict(Counter)
    for r in entries.selectExpr("to_date(log_timestamp)", "component", "message").collect():
        messages[r[0], r[1]][r[2]] += 1
    found = trends.approx_distinct_messages(entries).collect()
    assert len(found) == len(messages)
    for r in found:
        exact = messages[r["day"], r["component"]]
        assert r["entries"] == exact.total() and abs(r["distinct_messages_approx"] - len(exact)) <= 0.05 * len(exact)


def test_top_error_users_hold_all_heavy_hitters(entries):
    errors = defaultdict(Counter)
    for r in entries.filter("log_level = 'ERROR' AND user_id IS NOT NULL").selectExpr("to_date(log_timestamp)", "user_id").collect():
        errors[r[0]][r[1]] += 1
    found = defaultdict(list)
    for r in trends.approx_top_error_users(entries).orderBy("day", "rank").collect():
        found[r["day"]].append((r["rank"], r["user_id"], r["errors_approx"]))
    assert found.keys() == errors.keys()
    for day, rows in found.items():
        best = sorted(errors[day].items(), key=lambda x: (-x[1], x[0]))[:10]
        assert rows == [(i, user, n) for i, (user, n) in enumerate(best, 1)]


def test_stored_table_is_where_the_reports_look(spark, tmp_root):
    path = os.path.join(tempfile.mkdtemp(dir=tmp_root), "entries")
    jobs.add_lines(lines_df(spark, entry_lines(3, "ERROR", "API", "down")), path)
    spark.conf.set("fleetlog.entries", path)
    try:
        assert [r["count"] for r in queries.top_errors(spark, "/nowhere", AS_OF).collect()] == [3]
    finally:
        spark.conf.unset("fleetlog.entries")
