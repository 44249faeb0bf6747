"""Health score formulas and the edge cases of missing inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetlog.operators import analytics
from fleetlog.operators.metrics import METRIC_COLUMNS

AS_OF = "2026-03-09 00:00:00"
IN_HOUR = dt.datetime(2026, 3, 8, 23, 30)


def _metrics(spark, cpu, mem, disk):
    rows = [("h1", IN_HOUR, Decimal(str(cpu)), Decimal(str(mem)), 16000, 8000, Decimal(str(disk)), 100, 30, 200, Decimal("1.00"))]
    schema = ("host string, metric_timestamp timestamp_ntz, cpu_usage decimal(5,2), memory_usage decimal(5,2), "
              "memory_total_mb int, memory_used_mb int, disk_usage decimal(5,2), disk_total_gb int, disk_used_gb int, "
              "active_processes int, load_average decimal(4,2)")
    df = spark.createDataFrame(rows, schema).select(*METRIC_COLUMNS)
    return df if cpu is not None else df.limit(0)


def _entries(spark, errors, total):
    rows = [("h1", IN_HOUR, "ERROR" if i < errors else "INFO") for i in range(total)]
    return spark.createDataFrame(rows, "host string, log_timestamp timestamp_ntz, log_level string")


@pytest.mark.parametrize(
    "res,counts,capped,linear",
    [
        ((40, 60, 30), (1, 10), 55.0, 45),
        ((90, 90, 95), (0, 10), 30.0, 10),
        ((90, 90, 95), (10, 10), 0.0, 0),
        ((41, 62, 30), (0, 0), 64.25, 48),
        (None, (1, 10), 0.0, 0),
    ],
)
def test_scores(spark, res, counts, capped, linear):
    metrics = _metrics(spark, *(res or (1, 1, 1)))
    if res is None:
        metrics = metrics.limit(0)
    entries = _entries(spark, *counts)
    c = analytics.health_score_capped(entries, metrics, AS_OF).first()
    assert c["health_score"] == pytest.approx(capped)
    assert c["error_count"] == counts[0]
    if counts[1] == 0:
        assert c["error_rate_percent"] is None
    l = analytics.health_score_linear(entries, metrics, AS_OF).first()
    assert l["health_score"] == linear and l["score_text"] == f"{linear}/100"


def test_window_bounds(spark):
    rows = [("h1", dt.datetime(2026, 3, 8, 0, 0), "ERROR"), ("h1", dt.datetime(2026, 3, 8, 0, 0, 1), "ERROR"),
            ("h1", dt.datetime(2026, 3, 9, 0, 0), "ERROR"), ("h1", dt.datetime(2026, 3, 9, 0, 0, 1), "ERROR")]
    df = spark.createDataFrame(rows, "host string, log_timestamp timestamp_ntz, log_level string")
    kept = analytics.in_window(df, AS_OF, 24).select(F.col("log_timestamp").cast("string")).collect()
    assert sorted(r[0] for r in kept) == ["2026-03-08 00:00:01", "2026-03-09 00:00:00"]


def test_p95_interpolates(spark):
    rows = [("API", dt.datetime(2026, 3, 8, 12), v) for v in (1, 2, 10)]
    df = spark.createDataFrame(rows, "component string, log_timestamp timestamp_ntz, response_time int")
    r = analytics.slowest_components(df, AS_OF).first()
    assert r["p95_response_ms"] == pytest.approx(9.2)


def test_top_error_users_threshold(spark):
    rows = [(u, dt.datetime(2026, 3, 8, 12), "ERROR") for u, n in ((1, 5), (2, 6)) for _ in range(n)]
    df = spark.createDataFrame(rows, "user_id int, log_timestamp timestamp_ntz, log_level string")
    assert [r["user_id"] for r in analytics.top_error_users(df, AS_OF).collect()] == [2]
