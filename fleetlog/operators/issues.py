"""Issue tracking: detections fold into issues keyed by (issue_type, component).

An issue is open until an operator resolves it. A detection for a key with an
open issue updates that issue (adds its count, overwrites severity and
description, moves ``last_seen``); otherwise it opens a new issue. A resolved
issue is never reopened: a later detection starts a new episode.

Parquet tables have no ``UPDATE``/``MERGE``, so the tracked state is derived
set-wise from an append-only detections table, and a merge into an existing
issues table writes a new table rather than updating the old one in place.
Keys compare NULL-equal (a fleet-wide issue has a NULL component).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.functions.time import as_of_literal, seconds_between, whole_seconds
from fleetlog.operators.numbering import number_rows

KEY = ["issue_type", "component"]
ISSUE_COLUMNS = [
    "id",
    "issue_type",
    "severity",
    "description",
    "component",
    "first_seen",
    "last_seen",
    "occurrence_count",
    "resolved",
    "resolved_at",
    "resolved_by",
    "notes",
]
SEVERITY_ORDER = ["CRITICAL", "HIGH", "MEDIUM"]


def severity_rank(severity: Column) -> Column:
    """1 CRITICAL, 2 HIGH, 3 MEDIUM, 4 anything else (case-sensitive)."""
    return (
        F.when(severity == F.lit("CRITICAL"), F.lit(1))
        .when(severity == F.lit("HIGH"), F.lit(2))
        .when(severity == F.lit("MEDIUM"), F.lit(3))
        .otherwise(F.lit(4))
    )


def is_open(resolved: Column) -> Column:
    """``resolved = false``; a NULL flag is not open."""
    return F.coalesce(resolved == F.lit(False), F.lit(False))


def _key_match(left: DataFrame, right: DataFrame, cols: list[str] = KEY) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def _episode_aggregates() -> list[Column]:
    latest = F.struct("detected_at")
    return [
        F.min("detected_at").alias("first_seen"),
        F.max("detected_at").alias("last_seen"),
        F.sum("occurrence_count").alias("occurrence_count"),
        F.max_by("severity", latest).alias("severity"),
        F.max_by("description", latest).alias("description"),
    ]


def _as_issues(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("id").cast("bigint"),
        "issue_type",
        "severity",
        "description",
        "component",
        "first_seen",
        "last_seen",
        F.col("occurrence_count").cast("bigint"),
        F.col("resolved").cast("boolean"),
        F.col("resolved_at").cast("timestamp_ntz"),
        F.col("resolved_by").cast("string"),
        F.col("notes").cast("string"),
    )


def _unresolved(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        F.lit(False).alias("resolved"),
        F.lit(None).cast("timestamp_ntz").alias("resolved_at"),
        F.lit(None).cast("string").alias("resolved_by"),
        F.lit(None).cast("string").alias("notes"),
    )


def _numbered(df: DataFrame, start: Column | int = 1) -> DataFrame:
    return number_rows(df, [F.col("first_seen"), F.col("issue_type"), F.col("component")], "id", start)


def fold_issues(detections: DataFrame) -> DataFrame:
    """One open issue per key from all detections, with no prior issues.

    ``first_seen``/``last_seen`` are the least/greatest ``detected_at``, the
    count their sum, severity and description those of the latest detection.
    Folding batch by batch gives the same rows, since every field is an
    associative aggregate of the detections.
    """
    per_key = detections.groupBy(*KEY).agg(*_episode_aggregates())
    return _as_issues(_numbered(_unresolved(per_key)))


def merge_issues(existing: DataFrame, detections: DataFrame) -> DataFrame:
    """Upsert one run's detections into an existing issues table.

    For each key with detections, the open row with the greatest
    ``(last_seen, id)`` absorbs them; keys with no open row get new rows
    numbered after the greatest existing id. All other rows are unchanged.
    Write the result to a new location, never over the table being read.
    """
    per_key = detections.groupBy(*KEY).agg(*_episode_aggregates())
    target = (
        existing.filter(is_open(F.col("resolved")))
        .groupBy(*KEY)
        .agg(F.max(F.struct("last_seen", "id"))["id"].alias("_target"))
    )
    matched = per_key.alias("d").join(target.alias("t"), _key_match(per_key, target), "left").select(
        *[F.col("d." + c) for c in per_key.columns], F.col("t._target")
    )
    updates = matched.filter(F.col("_target").isNotNull()).select(
        F.col("_target"),
        F.col("occurrence_count").alias("_add"),
        F.col("severity").alias("_severity"),
        F.col("description").alias("_description"),
        F.col("last_seen").alias("_last_seen"),
    )
    hit = F.col("_target").isNotNull()
    kept = existing.join(updates, existing["id"] == updates["_target"], "left").select(
        "id",
        "issue_type",
        F.when(hit, F.col("_severity")).otherwise(F.col("severity")).alias("severity"),
        F.when(hit, F.col("_description")).otherwise(F.col("description")).alias("description"),
        "component",
        "first_seen",
        F.when(hit, F.col("_last_seen")).otherwise(F.col("last_seen")).alias("last_seen"),
        F.when(hit, F.col("occurrence_count") + F.col("_add")).otherwise(F.col("occurrence_count")).alias(
            "occurrence_count"
        ),
        "resolved",
        "resolved_at",
        "resolved_by",
        "notes",
    )
    base = existing.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    fresh = _unresolved(matched.filter(F.col("_target").isNull()).drop("_target")).crossJoin(base)
    new_rows = _numbered(fresh, F.col("_base") + F.lit(1)).drop("_base")
    return _as_issues(kept).unionByName(_as_issues(new_rows))


def _events(detections: DataFrame, resolutions: DataFrame) -> DataFrame:
    det = detections.select(
        *KEY,
        F.col("detected_at").alias("t"),
        F.lit(0).alias("kind"),
        "detected_at",
        "severity",
        "description",
        F.col("occurrence_count").cast("bigint"),
        F.lit(None).cast("timestamp_ntz").alias("resolved_at"),
        F.lit(None).cast("string").alias("resolved_by"),
        F.lit(None).cast("string").alias("notes"),
    )
    res = resolutions.select(
        *KEY,
        F.col("resolved_at").alias("t"),
        F.lit(1).alias("kind"),
        F.lit(None).cast("timestamp_ntz").alias("detected_at"),
        F.lit(None).cast("string").alias("severity"),
        F.lit(None).cast("string").alias("description"),
        F.lit(None).cast("bigint").alias("occurrence_count"),
        "resolved_at",
        "resolved_by",
        "notes",
    )
    return det.unionByName(res)


def resolve_issues(detections: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Issue episodes from detections and operator resolutions, no prior issues.

    Per key, events run in time order with a resolution after a detection of
    the same instant. A resolution is effective exactly when the event before
    it is a detection (otherwise nothing is open); the episode of a detection
    is the number of effective resolutions before it, and the effective
    resolution that follows an episode closes it. Windows are partitioned by
    key, so each key's events are ordered within one task.
    """
    ev = _events(detections, resolutions)
    w = Window.partitionBy(*KEY).orderBy("t", "kind", "resolved_by", "notes")
    ev = ev.withColumn("_prev", F.lag("kind").over(w))
    effective = (F.col("kind") == 1) & (F.col("_prev") == 0)
    ev = ev.withColumn("_effective", effective).withColumn(
        "episode",
        F.coalesce(F.sum(F.col("_effective").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    episodes = ev.filter(F.col("kind") == 0).groupBy(*KEY, "episode").agg(*_episode_aggregates())
    closers = ev.filter(F.col("_effective")).select(
        *KEY, "episode", F.col("resolved_at").alias("_ra"), F.col("resolved_by").alias("_rb"), F.col("notes").alias("_rn")
    )
    joined = episodes.join(closers, _key_match(episodes, closers, KEY + ["episode"]), "left").select(
        *[episodes[c] for c in episodes.columns], "_ra", "_rb", "_rn"
    )
    closed = F.col("_ra").isNotNull()
    out = joined.select(
        *KEY,
        "first_seen",
        "last_seen",
        "occurrence_count",
        "severity",
        "description",
        closed.alias("resolved"),
        F.col("_ra").alias("resolved_at"),
        F.col("_rb").alias("resolved_by"),
        F.col("_rn").alias("notes"),
    )
    return _as_issues(_numbered(out))


#: An issue while its key is replayed. Rows compare by their first three fields:
#: an event goes to the open issue seen last, a new one before an existing one.
_REPLAYED = ["last_seen", "made", "number", "id", "first_seen", "severity", "description", "occurrence_count",
             "resolved", "resolved_at", "resolved_by", "notes"]


def _replayed(row: Column | None = None, **changes: Column) -> Column:
    return F.struct(*[(changes[c] if c in changes else row[c]).alias(c) for c in _REPLAYED])


def _replay_event(state: Column, event: Column) -> Column:
    """The issues of a key after one more detection (kind 0) or resolution."""
    target, found, detected = F.array_max(state["open"]), F.size(state["open"]) > 0, event["kind"] == 0
    others = F.filter(state["open"], lambda row: (row["made"] != target["made"]) | (row["number"] != target["number"]))
    seen = {"last_seen": event["t"], "severity": event["severity"], "description": event["description"]}
    again = _replayed(target, **seen, occurrence_count=target["occurrence_count"] + event["occurrence_count"])
    nothing = {c: F.lit(None).cast("string") for c in ("resolved_by", "notes")} | {"resolved_at": F.lit(None).cast("timestamp_ntz")}
    new = _replayed(**seen, **nothing, made=F.lit(1), number=state["created"] + 1, id=F.lit(None).cast("bigint"), first_seen=event["t"],
                    occurrence_count=event["occurrence_count"], resolved=F.lit(False))
    closed = _replayed(target, resolved=F.lit(True), resolved_at=event["resolved_at"], resolved_by=event["resolved_by"], notes=event["notes"])
    return F.struct(
        F.when(detected, F.array_append(others, F.when(found, again).otherwise(new))).otherwise(others).alias("open"),
        F.when(found & ~detected, F.array_append(state["closed"], closed)).otherwise(state["closed"]).alias("closed"),
        (state["created"] + F.when(detected & ~found, 1).otherwise(0)).alias("created"),
    )


def replay_issue_state(existing: DataFrame, detections: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Replay detections and resolutions event by event onto an issues table.

    Each event picks the open row with the greatest ``(last_seen, id)`` as it
    stands, so the events of a key are folded in order: time, then detections
    before resolutions. A key has about one event per rule and day. Closed rows
    and keys without events are passed through. New rows are then numbered
    after the greatest existing id, in event order (time, then issue type,
    component).
    """
    events = _events(detections, resolutions)
    event = F.struct("t", "kind", "resolved_by", "notes", "resolved_at", "severity", "description",
                     F.col("occurrence_count").cast("bigint").alias("occurrence_count"))
    by_key = events.groupBy(*KEY).agg(F.sort_array(F.collect_list(event)).alias("events"))
    open_rows = existing.filter(is_open(F.col("resolved"))).withColumns({
        "made": F.lit(0), "number": F.col("id").cast("bigint"), "id": F.col("id").cast("bigint"), "resolved": F.lit(False),
        "occurrence_count": F.col("occurrence_count").cast("bigint"), "resolved_at": F.lit(None).cast("timestamp_ntz"),
        "resolved_by": F.lit(None).cast("string"), "notes": F.lit(None).cast("string")})
    before = open_rows.groupBy(*KEY).agg(F.collect_list(F.struct(*_REPLAYED)).alias("open"))
    touched = by_key.join(before, _key_match(by_key, before), "left").select(*[by_key[c] for c in by_key.columns], "open")
    rows = f"array<{open_rows.select(F.struct(*_REPLAYED)).schema[0].dataType.simpleString()}>"
    none = F.array().cast(rows)
    start = F.struct(F.coalesce("open", none).alias("open"), none.alias("closed"), F.lit(0).cast("bigint").alias("created"))
    done = F.aggregate("events", start, _replay_event, lambda state: F.concat(state["closed"], state["open"]))
    replayed = touched.select(*KEY, F.explode(done).alias("row")).select(*KEY, *[f"row.{c}" for c in _REPLAYED])
    old = replayed.filter(F.col("id").isNotNull())
    untouched = existing.join(old.select("id"), "id", "left_anti")
    base = existing.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    fresh = replayed.filter(F.col("id").isNull()).drop("id").crossJoin(base)
    new_rows = number_rows(fresh, [F.col("first_seen"), F.col("issue_type"), F.col("component")], "id", F.col("_base") + F.lit(1))
    return _as_issues(untouched).unionByName(_as_issues(old)).unionByName(_as_issues(new_rows))


def active_issues(issues: DataFrame, as_of) -> DataFrame:
    """Unresolved issues by severity, then most recent first, with whole
    seconds since the last occurrence."""
    open_rows = issues.filter(is_open(F.col("resolved"))).withColumn("_rank", severity_rank(F.col("severity")))
    numbered = number_rows(open_rows, [F.col("_rank"), F.desc("last_seen"), F.col("id")], "position")
    since = seconds_between(F.col("last_seen"), as_of_literal(as_of))
    return numbered.select(
        F.col("position").cast("int"),
        "id",
        "issue_type",
        "severity",
        "component",
        "occurrence_count",
        "first_seen",
        "last_seen",
        since.cast("bigint").alias("time_since_last_occurrence"),
    ).orderBy("position")


def latest_open_issue_per_key(issues: DataFrame) -> DataFrame:
    """Per key, the open row a new detection would update, and how many open
    rows the key has."""
    latest = F.max(F.struct("last_seen", "id"))
    return (
        issues.filter(is_open(F.col("resolved")))
        .groupBy(*KEY)
        .agg(latest["id"].alias("id"), latest["last_seen"].alias("last_seen"), F.count(F.lit(1)).alias("open_rows"))
    )


def open_issue_count(issues: DataFrame) -> DataFrame:
    """One row: open issues, and whether the report shows the no-issues line."""
    n = F.count_if(is_open(F.col("resolved")))
    return issues.agg(n.alias("open_issues")).select(
        "open_issues", (F.col("open_issues") == 0).alias("no_active_issues")
    )


def open_issue_list(issues: DataFrame) -> DataFrame:
    """Open issues labelled ``  [SEVERITY] type`` with count and ``HH:mm``."""
    rank = severity_rank(F.col("severity"))
    return (
        issues.filter(is_open(F.col("resolved")))
        .select(
            "id",
            F.concat(F.lit("  ["), F.col("severity"), F.lit("] "), F.col("issue_type")).alias("issue"),
            "component",
            F.col("occurrence_count").alias("count"),
            F.date_format("last_seen", "HH:mm").alias("last_seen_hhmm"),
            rank.alias("severity_rank"),
        )
        .orderBy("severity_rank")
    )


def open_issues_by_severity(issues: DataFrame) -> DataFrame:
    """Open issues per stored severity value."""
    return (
        issues.filter(is_open(F.col("resolved")))
        .groupBy("severity")
        .agg(
            F.count(F.lit(1)).alias("issues"),
            F.sum("occurrence_count").alias("occurrences"),
            F.min("first_seen").alias("oldest_first_seen"),
            F.max("last_seen").alias("latest_last_seen"),
        )
    )


def issue_resolution_times(issues: DataFrame) -> DataFrame:
    """How long closed issues stayed open, per issue type."""
    closed = issues.filter((F.col("resolved") == F.lit(True)) & F.col("resolved_at").isNotNull())
    secs = whole_seconds(F.col("first_seen"), F.col("resolved_at"))
    return closed.withColumn("_open", secs).groupBy("issue_type").agg(
        F.count(F.lit(1)).alias("resolved_issues"),
        F.avg("_open").alias("avg_open_seconds"),
        F.max("_open").alias("max_open_seconds"),
        F.count_distinct("resolved_by").alias("resolvers"),
    )


def detection_timeline(detections: DataFrame) -> DataFrame:
    """Per key: days the rules fired, first and last day, total count and the
    worst severity seen (CRITICAL, HIGH, MEDIUM, LOW)."""
    order = ["CRITICAL", "HIGH", "MEDIUM", "LOW"]
    rank = F.array_position(F.array(*[F.lit(s) for s in order]), F.col("severity"))
    worst = F.min(F.when(rank > 0, rank))
    return detections.groupBy(*KEY).agg(
        F.count_distinct("batch_day").alias("days_fired"),
        F.min("batch_day").alias("first_day"),
        F.max("batch_day").alias("last_day"),
        F.sum("occurrence_count").alias("total_occurrences"),
        F.element_at(F.array(*[F.lit(s) for s in order]), worst.cast("int")).alias("worst_severity"),
    )


def issue_flapping(episodes: DataFrame, within_hours: int = 24) -> DataFrame:
    """Per issue key: episodes, and how often an issue was detected again
    within ``within_hours`` of being resolved (a fix that did not hold).

    ``episodes`` are issue rows as :func:`resolve_issues` returns them. The
    window runs per key over its episodes, a handful per key.
    """
    w = Window.partitionBy(*KEY).orderBy("first_seen")
    prev = episodes.select(*KEY, "first_seen", F.lag("resolved_at").over(w).alias("_prev_resolved"))
    gap = whole_seconds(F.col("_prev_resolved"), F.col("first_seen"))
    quick = F.col("_prev_resolved").isNotNull() & (gap <= F.lit(within_hours * 3600))
    return prev.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("episodes"),
        F.count_if(quick).alias("reopened_quickly"),
        F.min(F.when(F.col("_prev_resolved").isNotNull(), gap)).alias("shortest_reopen_seconds"),
    )
