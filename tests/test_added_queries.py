"""Queries without a reference statement, checked against brute force
over collected rows of the smallest tables."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest

from fleetlog.operators import collector, detect, ingest, issues as issue_ops, trends
from fleetlog.sources import tables
from tests.conftest import tables_dir


def _interp(values, q):
    v = sorted(values)
    pos = (len(v) - 1) * q
    lo = int(pos)
    hi = min(lo + 1, len(v) - 1)
    return v[lo] + (v[hi] - v[lo]) * (pos - lo)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_latency_regressions_brute_force(spark, data):
    entries = ingest.ingest_entries(tables.log_lines(spark, tables_dir(data)))
    rows = entries.filter("response_time IS NOT NULL").select("log_timestamp", "component", "response_time").collect()
    by = {}
    for r in rows:
        by.setdefault((r[0].date(), r[1]), []).append(r[2])
    p95 = {k: _interp(v, 0.95) for k, v in by.items()}
    got = {(r["day"], r["component"]): r for r in trends.component_latency_regressions(entries).collect()}
    assert set(got) == set(p95)
    for (day, comp), value in p95.items():
        prior = [p95[(d, c)] for (d, c) in p95 if c == comp and 1 <= (day - d).days <= 7]
        base = statistics.median(prior) if prior else None
        r = got[(day, comp)]
        assert r["p95_ms"] == pytest.approx(value)
        if base is None:
            assert r["baseline_p95_ms"] is None and r["regression"] is False
        else:
            assert r["baseline_p95_ms"] == pytest.approx(base)
            assert r["regression"] == (value / base > 1.5)


def test_host_silence_brute_force(spark):
    lines = tables.log_lines(spark, tables_dir("sf0.001"))
    minutes = {}
    for host, read_at in lines.select("host", "read_at").collect():
        minutes.setdefault(host, set()).add(read_at.replace(second=0, microsecond=0))
    want = set()
    for host, ms in minutes.items():
        ordered = sorted(ms)
        for a, b in zip(ordered, ordered[1:]):
            silent = int((b - a).total_seconds() // 60) - 1
            if silent >= 15:
                want.add((host, a + dt.timedelta(minutes=1), b, silent))
    got = {tuple(r) for r in collector.host_silence(lines).collect()}
    assert got == want and want


def test_issue_flapping_brute_force(spark):
    d = tables_dir("odd")
    dets = detect.daily_detections(ingest.ingest_entries(tables.log_lines(spark, d)))
    episodes = issue_ops.resolve_issues(dets, tables.issue_resolutions(spark, d)).persist()
    rows = episodes.select("issue_type", "component", "first_seen", "resolved_at").collect()
    keys = {}
    for r in rows:
        keys.setdefault((r[0], r[1]), []).append((r[2], r[3]))
    want = {}
    for k, eps in keys.items():
        eps.sort()
        gaps = [int((b[0] - a[1]).total_seconds()) for a, b in zip(eps, eps[1:]) if a[1] is not None]
        want[k] = (len(eps), sum(g <= 86400 for g in gaps), min(gaps) if gaps else None)
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in issue_ops.issue_flapping(episodes).collect()}
    assert got == want


def test_error_bursts_brute_force(spark):
    entries = ingest.ingest_entries(tables.log_lines(spark, tables_dir("sf0.01")))
    rows = entries.select("component", "log_timestamp", "log_level").collect()
    counts = {}
    for comp, ts, level in rows:
        b = ts.replace(minute=ts.minute - ts.minute % 5, second=0, microsecond=0)
        counts.setdefault(comp, {}).setdefault(b, 0)
        counts[comp][b] += level == "ERROR"
    want = set()
    for comp, buckets in counts.items():
        median = statistics.median(buckets.values())
        hot = sorted(b for b, n in buckets.items() if n > max(3 * median, 3 - 1e-9))
        run = []
        for b in hot + [None]:
            if run and (b is None or b - run[-1] != dt.timedelta(minutes=5)):
                want.add((comp, run[0], run[-1] + dt.timedelta(minutes=5), len(run), sum(buckets[x] for x in run)))
                run = []
            if b is not None:
                run.append(b)
    got = {(r["component"], r["burst_start"], r["burst_end"], r["buckets"], r["errors"])
           for r in trends.error_bursts(entries).collect()}
    assert got == want and want


def test_user_sessions_brute_force(spark):
    entries = ingest.ingest_entries(tables.log_lines(spark, tables_dir("sf0.01")))
    rows = entries.filter("user_id IS NOT NULL").select("user_id", "log_timestamp", "log_level", "component").collect()
    by_user = {}
    for u, ts, level, comp in rows:
        by_user.setdefault(u, []).append((ts, level, comp))
    want = set()
    for u, evs in by_user.items():
        evs.sort()
        session = [evs[0]]
        for prev, cur in zip(evs, evs[1:] + [None]):
            if cur is None or (cur[0] - prev[0]) > dt.timedelta(minutes=30):
                want.add((u, session[0][0], session[-1][0], len(session), sum(e[1] == "ERROR" for e in session),
                          len({e[2] for e in session})))
                session = []
            if cur is not None:
                session.append(cur)
    got = {tuple(r) for r in trends.user_sessions(entries).collect()}
    assert got == want and want
