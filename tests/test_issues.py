"""Issue tracking: the upsert sequence, and the set-based fold, merge,
resolve and replay against a brute-force event-by-event simulation."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetlog import schemas
from fleetlog.operators import detect, ingest, issues as issue_ops
from fleetlog.operators.numbering import number_rows
from fleetlog.sources import tables
from tests.conftest import tables_dir

DET_SCHEMA = schemas.ISSUE_DETECTIONS
RES_SCHEMA = "issue_type string, component string, resolved_at timestamp_ntz, resolved_by string, notes string"


def _t(h):
    return dt.datetime(2026, 3, 1, h)


def _det(rows):
    return [(t.date(), t, it, sev, f"{it} {sev} {n}", comp, n) for t, it, comp, sev, n in rows]


def test_upsert_sequence_for_one_key(spark):
    dets = spark.createDataFrame(_det([(_t(1), "Database Timeout", "Database", "CRITICAL", 6),
                                       (_t(2), "Database Timeout", "Database", "HIGH", 2),
                                       (_t(4), "Database Timeout", "Database", "HIGH", 1)]), DET_SCHEMA)
    res = spark.createDataFrame([("Database Timeout", "Database", _t(3), "oncall", "fixed")], RES_SCHEMA)
    got = sorted(issue_ops.resolve_issues(dets, res).collect(), key=lambda r: r["id"])
    assert [(r["id"], r["occurrence_count"], r["severity"], r["first_seen"], r["last_seen"], r["resolved"]) for r in got] == [
        (1, 8, "HIGH", _t(1), _t(2), True),
        (2, 1, "HIGH", _t(4), _t(4), False),
    ]
    folded = issue_ops.fold_issues(dets.filter("detected_at < '2026-03-01 03:00:00'")).first()
    assert (folded["id"], folded["occurrence_count"], folded["severity"]) == (1, 8, "HIGH")


def test_merge_updates_latest_open_row_and_numbers_new_rows(spark):
    existing = spark.createDataFrame(
        [
            (1, "Database Timeout", "HIGH", "old", "Database", _t(0), _t(0), 3, False, None, None, None),
            (2, "Database Timeout", "HIGH", "old", "Database", _t(0), _t(1), None, False, None, None, None),
            (5, "Slow Response Time", "MEDIUM", "old", "API", _t(0), _t(0), 1, True, _t(1), "x", None),
            (7, "High Error Rate", "HIGH", "fleet", None, _t(0), _t(0), 2, None, None, None, None),
        ],
        schemas.ISSUES,
    )
    dets = spark.createDataFrame(_det([(_t(5), "Database Timeout", "Database", "CRITICAL", 6),
                                       (_t(6), "Slow Response Time", "API", "MEDIUM", 2),
                                       (_t(5), "Authentication Failures", "Auth", "HIGH", 7)]), DET_SCHEMA)
    got = {r["id"]: r for r in issue_ops.merge_issues(existing, dets).collect()}
    assert sorted(got) == [1, 2, 5, 7, 8, 9]
    assert got[2]["occurrence_count"] is None and got[2]["last_seen"] == _t(5) and got[2]["severity"] == "CRITICAL"
    assert got[1]["occurrence_count"] == 3
    assert (got[8]["issue_type"], got[9]["issue_type"]) == ("Authentication Failures", "Slow Response Time")
    assert got[5]["resolved"] is True and got[7]["resolved"] is None


def _same_key(a, b):
    return a["issue_type"] == b["issue_type"] and a["component"] == b["component"]


def simulate(existing: list[dict], detections: list[dict], resolutions: list[dict]) -> list[dict]:
    """Event-by-event replay, written as plainly as possible."""
    rows = [dict(r) for r in existing]
    next_id = max([r["id"] for r in rows], default=0) + 1
    events = [(d["detected_at"], 0, d["issue_type"], d["component"] or "", "", "", d) for d in detections]
    events += [(r["resolved_at"], 1, r["issue_type"], r["component"] or "", str(r["resolved_by"]), str(r["notes"]), r)
               for r in resolutions]
    events.sort(key=lambda e: e[:6])
    for t, kind, _, _, _, _, ev in events:
        open_rows = [r for r in rows if r["resolved"] is False and _same_key(r, ev)]
        target = max(open_rows, key=lambda r: (r["last_seen"], r["id"])) if open_rows else None
        if kind == 0 and target is None:
            rows.append({"id": next_id, "issue_type": ev["issue_type"], "severity": ev["severity"],
                         "description": ev["description"], "component": ev["component"], "first_seen": t,
                         "last_seen": t, "occurrence_count": ev["occurrence_count"], "resolved": False,
                         "resolved_at": None, "resolved_by": None, "notes": None})
            next_id += 1
        elif kind == 0:
            c = target["occurrence_count"]
            target["occurrence_count"] = None if c is None else c + ev["occurrence_count"]
            target.update(severity=ev["severity"], description=ev["description"], last_seen=t)
        elif target is not None:
            target.update(resolved=True, resolved_at=ev["resolved_at"], resolved_by=ev["resolved_by"], notes=ev["notes"])
    return rows


def _as_tuples(rows):
    return sorted((tuple(r[c] for c in issue_ops.ISSUE_COLUMNS) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def inputs(request, spark):
    d = tables_dir(request.param)
    dets = detect.daily_detections(ingest.ingest_entries(tables.log_lines(spark, d))).persist()
    return (tables.issues(spark, d).select(*issue_ops.ISSUE_COLUMNS), dets, tables.issue_resolutions(spark, d))


def test_replay_matches_simulation(inputs):
    existing, dets, res = inputs
    want = simulate([r.asDict() for r in existing.collect()], [r.asDict() for r in dets.collect()],
                    [r.asDict() for r in res.collect()])
    got = issue_ops.replay_issue_state(existing, dets, res).collect()
    assert _as_tuples([r.asDict() for r in got]) == _as_tuples(want)


def test_resolve_matches_simulation(inputs):
    _, dets, res = inputs
    want = simulate([], [r.asDict() for r in dets.collect()], [r.asDict() for r in res.collect()])
    got = issue_ops.resolve_issues(dets, res).collect()
    assert _as_tuples([r.asDict() for r in got]) == _as_tuples(want)


def test_fold_matches_simulation_and_batchwise_merge(spark, inputs):
    _, dets, _ = inputs
    want = simulate([], [r.asDict() for r in dets.collect()], [])
    folded = issue_ops.fold_issues(dets)
    assert _as_tuples([r.asDict() for r in folded.collect()]) == _as_tuples(want)
    state = spark.createDataFrame([], schemas.ISSUES)
    for (day,) in sorted(dets.select("batch_day").distinct().collect()):
        state = spark.createDataFrame(issue_ops.merge_issues(state, dets.filter(dets.batch_day == day)).collect(),
                                      schemas.ISSUES)
    assert _as_tuples([r.asDict() for r in state.collect()]) == _as_tuples(want)


def test_merge_matches_contract_by_brute_force(inputs):
    existing, dets, _ = inputs
    ex = [r.asDict() for r in existing.collect()]
    ds = [r.asDict() for r in dets.collect()]
    want = [dict(r) for r in ex]
    next_id = max(r["id"] for r in ex) + 1
    keys = sorted({(d["issue_type"], d["component"]) for d in ds}, key=lambda k: (k[0], k[1] or ""))
    fresh = []
    for it, comp in keys:
        group = sorted((d for d in ds if (d["issue_type"], d["component"]) == (it, comp)), key=lambda d: d["detected_at"])
        total = sum(d["occurrence_count"] for d in group)
        open_rows = [r for r in want if r["resolved"] is False and (r["issue_type"], r["component"]) == (it, comp)]
        if open_rows:
            t = max(open_rows, key=lambda r: (r["last_seen"], r["id"]))
            t["occurrence_count"] = None if t["occurrence_count"] is None else t["occurrence_count"] + total
            t.update(severity=group[-1]["severity"], description=group[-1]["description"], last_seen=group[-1]["detected_at"])
        else:
            fresh.append({"issue_type": it, "component": comp, "severity": group[-1]["severity"],
                          "description": group[-1]["description"], "first_seen": group[0]["detected_at"],
                          "last_seen": group[-1]["detected_at"], "occurrence_count": total, "resolved": False,
                          "resolved_at": None, "resolved_by": None, "notes": None})
    for r in sorted(fresh, key=lambda r: (r["first_seen"], r["issue_type"], r["component"] or "")):
        r["id"] = next_id
        next_id += 1
        want.append(r)
    got = issue_ops.merge_issues(existing, dets).collect()
    assert _as_tuples([r.asDict() for r in got]) == _as_tuples(want)


def test_number_rows_is_consecutive_in_order(spark):
    df = spark.range(0, 5000, 1, 7).selectExpr("id * 7919 % 5000 AS k")
    got = number_rows(df, ["k"], "n", start=11).collect()
    assert sorted((r["k"], r["n"]) for r in got) == [(k, k + 11) for k in range(5000)]


def test_replay_keeps_far_dates(spark):
    """A clock far ahead must not stop the replay."""
    far = dt.datetime(3000, 1, 1)
    detections = spark.createDataFrame([(far.date(), far, "Slow Response Time", "HIGH", "slow", "API", 3)], schemas.ISSUE_DETECTIONS)
    none = spark.createDataFrame([], "issue_type string, component string, resolved_at timestamp_ntz, resolved_by string, notes string")
    (row,) = issue_ops.replay_issue_state(spark.createDataFrame([], schemas.ISSUES), detections, none).collect()
    assert (row["id"], row["last_seen"], row["occurrence_count"]) == (1, far, 3)
