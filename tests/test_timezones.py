"""Results depend on wall-clock times only, not on the session time zone,
including on a daylight-saving change (2026-03-08 in US zones)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetlog.functions.time import as_instant, hour_of, minute_of, second_of, wall_clock
from fleetlog.plans import queries as Q
from tests.conftest import tables_dir


def _collect(spark, zone, fn):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        return sorted(map(tuple, fn().collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_truncation_in_a_daylight_saving_gap(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 2, 30, 15, 500000),)], "t timestamp_ntz")
    exprs = [hour_of(F.col("t")), minute_of(F.col("t")), second_of(F.col("t")), wall_clock(as_instant(F.col("t")))]
    for zone in ["UTC", "America/New_York", "Asia/Kolkata"]:
        got = _collect(spark, zone, lambda: df.select(*exprs))
        assert got == [(dt.datetime(2026, 3, 8, 2), dt.datetime(2026, 3, 8, 2, 30), dt.datetime(2026, 3, 8, 2, 30, 15),
                        dt.datetime(2026, 3, 8, 2, 30, 15, 500000))], zone


def test_queries_do_not_depend_on_session_zone(spark):
    d = tables_dir("sf0.001")
    for name in ["hourly_level_counts", "detect_issues_live", "host_log_throughput", "ingest_metrics", "late_arrivals"]:
        fn = getattr(Q, name)
        assert _collect(spark, "UTC", lambda: fn(spark, d)) == _collect(spark, "America/New_York", lambda: fn(spark, d)), name
