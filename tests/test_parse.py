"""Log line structuring: layout, extracted fields, rejects and properties.

All log lines here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetlog.operators import ingest
from fleetlog.sources import tables
from tests.conftest import tables_dir
from tests.helpers import lines_df

T = "2026-03-01 10:00:00"


def _parse(spark, values, trim=True):
    df = ingest.parse_deliveries(lines_df(spark, values), trim_component=trim)
    return {r["byte_offset"]: r for r in df.collect()}, sorted(r["byte_offset"] for r in df.collect())


def _one(spark, value, trim=True):
    rows = ingest.parse_deliveries(lines_df(spark, [value]), trim_component=trim).collect()
    assert len(rows) == 1
    return rows[0]


def test_padded_line_trims_component(spark):
    r = _one(spark, f"{T} INFO  [Database  ] done in 1313ms")
    assert r["reject_reason"] is None
    assert (r["log_level"], r["component"], r["message"]) == ("INFO", "Database", "done in 1313ms")
    assert (r["response_time"], r["user_id"], r["error_code"]) == (1313, None, "131")
    assert str(r["log_timestamp"]) == T


def test_padding_kept_when_untrimmed(spark):
    assert _one(spark, f"{T} INFO  [Database  ] done", trim=False)["component"] == "Database  "
    assert _one(spark, f"{T} INFO [   ] spaces only", trim=False)["component"] == "   "
    assert _one(spark, f"{T} INFO [   ] spaces only")["component"] == ""


def test_outer_whitespace_is_stripped(spark):
    r = _one(spark, f"\t{T} WARN [API] took 3000ms\t\r ")
    assert r["reject_reason"] is None and r["message"] == "took 3000ms" and r["response_time"] == 3000


def test_field_extraction(spark):
    assert _one(spark, f"{T} ERROR [Auth] Login FAILED user_id:42")["user_id"] == 42
    r = _one(spark, f"{T} ERROR [API] 503 after 12.5ms then 90ms")
    assert (r["response_time"], r["error_code"]) == (5, "503")
    r = _one(spark, f"{T} INFO [API] took 250 ms")
    assert (r["response_time"], r["error_code"]) == (None, "250")
    r = _one(spark, f"{T} info [API] [x] other_user_id=007")
    assert (r["log_level"], r["user_id"], r["error_code"], r["message"]) == ("info", 7, "007", "[x] other_user_id=007")
    r = _one(spark, f"{T} ÉCHEC [API] hi")
    assert r["reject_reason"] is None and r["log_level"] == "ÉCHEC"


def test_non_ascii_digits_are_not_numbers(spark):
    r = _one(spark, f"{T} INFO [API] took ٣٠٠ms user_id=٤٢")
    assert r["reject_reason"] is None and r["response_time"] is None and r["user_id"] is None


def test_unmatched_layouts(spark):
    bad = [
        f"{T} INFO [API]   ",
        f"{T} INFO [] hi",
        f"{T} INFO [API]hi",
        f"x {T} INFO [API] hi",
        "2026-03-01T10:00:00 INFO [API] hi",
        "2026-03-01 10:00:00,123 INFO [API] hi",
        "",
        "    at com.shop.Handler.run(Handler.java:42)",
        "-- truncated --",
    ]
    for v in bad:
        assert _one(spark, v)["reject_reason"] == "no_match", v


def test_conformance_rejects(spark):
    assert _one(spark, f"{T} INFO [API] took 99999999999ms")["reject_reason"] == "response_time_overflow"
    assert _one(spark, f"{T} INFO [API] user_id=99999999999")["reject_reason"] == "user_id_overflow"
    assert _one(spark, f"{T} INFO [API] took 2147483647ms")["response_time"] == 2147483647
    for ts in ["2026-02-30 10:00:00", "2026-03-01 24:00:00", "2026-03-01 23:59:60", "0000-01-01 10:00:00"]:
        assert _one(spark, f"{ts} INFO [API] hi")["reject_reason"] == "bad_timestamp", ts


def test_message_stops_at_newline(spark):
    assert _one(spark, f"{T} INFO [API] first\nsecond")["message"] == "first"


def test_ingest_keeps_earliest_delivery_and_identical_text(spark):
    import datetime as dt

    from fleetlog import schemas

    base = dt.datetime(2026, 3, 1, 10, 0, 5)
    line = f"{T} INFO [API] same text"
    rows = [
        ("h1", "/l/h1/w0/app_1.log", 0, base, line),
        ("h1", "/l/h1/w0/app_1.log", 0, base - dt.timedelta(seconds=3), line),
        ("h1", "/l/h1/w0/app_1.log", 0, base, line),
        ("h1", "/l/h1/w0/app_1.log", 40, base, line),
        ("h1", "/l/h1/w0/trace_1.log", 0, base, line),
        ("h1", "/l/h1/w0/app_1.log.1", 0, base, line),
    ]
    df = spark.createDataFrame(rows, schemas.LOG_LINES)
    got = sorted((r["file_path"], r["byte_offset"], r["read_at"]) for r in ingest.ingest_entries(df).collect())
    assert got == [("/l/h1/w0/app_1.log", 0, base - dt.timedelta(seconds=3)), ("/l/h1/w0/app_1.log", 40, base)]
    assert ingest.parse_logs(df).count() == 6


def test_accepted_plus_rejected_cover_positions(spark):
    for name in ["sf0.001", "odd"]:
        lines = tables.log_lines(spark, tables_dir(name))
        app = ingest.app_log_lines(lines)
        positions = app.select("file_path", "byte_offset").distinct()
        acc = ingest.ingest_entries(lines).select("file_path", "byte_offset")
        rej = ingest.log_rejects(lines).select("file_path", "byte_offset")
        assert acc.join(rej, ["file_path", "byte_offset"]).count() == 0
        union = acc.unionByName(rej)
        assert union.count() == positions.count()
        assert union.exceptAll(positions).count() == 0


def test_result_does_not_depend_on_partitioning(spark):
    lines = tables.log_lines(spark, tables_dir("odd"))
    a = ingest.ingest_entries(lines)
    b = ingest.ingest_entries(lines.repartition(13, "value"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
