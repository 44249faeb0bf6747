"""Detection rule boundaries, one daily batch at a time.

All log lines here are made up for the tests.
"""

from __future__ import annotations

from fleetlog.operators import detect, ingest
from tests.helpers import entry_lines, lines_df


def _detect(spark, lines, trim=True):
    entries = ingest.ingest_entries(lines_df(spark, lines), trim_component=trim)
    return detect.daily_detections(entries).collect()


def _rule(rows, issue_type):
    return [r for r in rows if r["issue_type"] == issue_type]


def _error_rate_case(spark, errors, total):
    lines = entry_lines(errors, "ERROR", "Queue", "broker down") + entry_lines(total - errors, "INFO", "Queue", "ok")
    return _rule(_detect(spark, lines), detect.HIGH_ERROR_RATE)


def test_error_rate_boundaries(spark):
    assert _error_rate_case(spark, 1, 10) == []
    assert [r["severity"] for r in _error_rate_case(spark, 1, 9)] == ["MEDIUM"]
    assert [r["severity"] for r in _error_rate_case(spark, 1, 5)] == ["MEDIUM"]
    assert [r["severity"] for r in _error_rate_case(spark, 1, 4)] == ["HIGH"]
    (r,) = _error_rate_case(spark, 5, 16)
    assert r["description"] == "Queue has 31.2% error rate (5/16 entries)"
    (tie,) = _error_rate_case(spark, 46, 160)
    assert tie["description"] == "Queue has 28.7% error rate (46/160 entries)"
    assert r["occurrence_count"] == 5 and str(r["detected_at"]) == "2026-03-02 00:00:00"


def _timeouts(spark, n, trim=True, component="Database"):
    lines = entry_lines(n, "ERROR", component, "Query TIMEOUT after 20ms") + entry_lines(200, "INFO", component, "ok")
    return _rule(_detect(spark, lines, trim), detect.DATABASE_TIMEOUT)


def test_db_timeout_boundaries(spark):
    assert _timeouts(spark, 0) == []
    assert [r["severity"] for r in _timeouts(spark, 1)] == ["HIGH"]
    assert [r["severity"] for r in _timeouts(spark, 5)] == ["HIGH"]
    (r,) = _timeouts(spark, 6)
    assert r["severity"] == "CRITICAL" and r["description"] == "Database timeouts detected: 6 occurrences"
    assert _timeouts(spark, 6, trim=False) == []


def test_slow_response_boundaries(spark):
    assert _rule(_detect(spark, entry_lines(1, "INFO", "Queue", "took 3000ms")), detect.SLOW_RESPONSE) == []
    (r,) = _rule(_detect(spark, entry_lines(1, "INFO", "Queue", "took 3001ms")), detect.SLOW_RESPONSE)
    assert (r["component"], r["severity"]) == ("API", "MEDIUM")
    lines = entry_lines(1, "INFO", "Queue", "took 3002ms") + entry_lines(1, "WARN", "Cache", "took 3003ms")
    (r,) = _rule(_detect(spark, lines), detect.SLOW_RESPONSE)
    assert r["description"] == "Slow responses detected: 2 requests averaging 3002ms"


def _auth(spark, n, level="ERROR", component="Auth", trim=True):
    lines = entry_lines(n, level, component, "Login failed for user_id=7") + entry_lines(300, "INFO", component, "ok")
    return _rule(_detect(spark, lines, trim), detect.AUTH_FAILURES)


def test_auth_failure_boundaries(spark):
    assert _auth(spark, 5) == []
    (r,) = _auth(spark, 6)
    assert r["severity"] == "HIGH" and r["description"] == "Multiple failed authentication attempts: 6 occurrences"
    assert _auth(spark, 6, level="WARN") == []
    assert _auth(spark, 6, component="API") == []
    assert _auth(spark, 6, trim=False) == []


def test_rules_are_independent(spark):
    lines = entry_lines(6, "ERROR", "Database", "timeout after 4000ms")
    kinds = sorted(r["issue_type"] for r in _detect(spark, lines))
    assert kinds == sorted([detect.HIGH_ERROR_RATE, detect.DATABASE_TIMEOUT, detect.SLOW_RESPONSE])


def test_live_batches_are_five_second_polls(spark):
    import datetime as dt

    lines = entry_lines(3, "ERROR", "Queue", "down")
    df = lines_df(spark, lines, read_at=dt.datetime(2026, 3, 1, 10, 0, 3))
    rows = detect.live_detections(ingest.ingest_entries(df)).collect()
    starts = sorted({(str(r["batch_start"]), str(r["detected_at"])) for r in rows})
    assert starts == [("2026-03-01 10:00:00", "2026-03-01 10:00:05"), ("2026-03-01 10:00:05", "2026-03-01 10:00:10")]
