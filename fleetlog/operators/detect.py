"""Issue detection rules over batches of log entries.

A batch is a set of entries sharing the batch columns: a calendar day when
replaying stored logs, or a host's 5-second collector poll when detecting
live, batch by batch. Four independent rules run over each batch; one entry can
count toward several of them:

* ``High Error Rate`` per component: ERROR entries above 10 % of the
  component's entries (HIGH above 20 %, else MEDIUM); count = errors.
* ``Database Timeout``: ERROR entries of component ``Database`` whose message
  contains "timeout" in any case; fires on one (CRITICAL above 5, else HIGH).
* ``Slow Response Time``: entries of any level and component slower than
  3000 ms; fires on one, always MEDIUM and attributed to ``API``.
* ``Authentication Failures``: ERROR entries of component ``Auth`` whose
  message contains "failed" or "invalid" in any case; fires above 5, HIGH.

All four are computed from one grouped aggregation per (batch, component),
so the entries are scanned and shuffled once, after map-side partial
aggregation; only the small aggregate is re-partitioned per batch for the
slow-response totals. Comparisons are strict and components compare exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.functions.text import fixed
from fleetlog.functions.time import day_of, minute_of, next_midnight

HIGH_ERROR_RATE = "High Error Rate"
DATABASE_TIMEOUT = "Database Timeout"
SLOW_RESPONSE = "Slow Response Time"
AUTH_FAILURES = "Authentication Failures"

DETECTION_FIELDS = ["issue_type", "severity", "description", "component", "occurrence_count"]


def _has_any(message: Column, words: list[str]) -> Column:
    lowered = F.lower(message)
    cond = F.lit(False)
    for w in words:
        cond = cond | lowered.contains(w)
    return cond


def _timeout_error(database: str) -> Column:
    return (F.col("log_level") == "ERROR") & (F.col("component") == database) & _has_any(F.col("message"), ["timeout"])


def _auth_failure(auth: str) -> Column:
    return (F.col("log_level") == "ERROR") & (F.col("component") == auth) & _has_any(F.col("message"), ["failed", "invalid"])


def evidence_rules(slow_ms: int = 3000, database: str = "Database", auth: str = "Auth",
                   blamed: str = "API") -> list[tuple[str, Column, Column]]:
    """Per rule: its issue type, which entries it counts, and the component
    that it names."""
    return [
        (HIGH_ERROR_RATE, F.col("log_level") == "ERROR", F.col("component")),
        (DATABASE_TIMEOUT, _timeout_error(database), F.lit(database)),
        (SLOW_RESPONSE, F.col("response_time") > slow_ms, F.lit(blamed)),
        (AUTH_FAILURES, _auth_failure(auth), F.lit(auth)),
    ]


def rule_counts(
    entries: DataFrame,
    batch_cols: list[str],
    slow_ms: int = 3000,
    database: str = "Database",
    auth: str = "Auth",
) -> DataFrame:
    """Per (batch, component): the counts every rule needs."""
    level = F.col("log_level")
    error = level == F.lit("ERROR")
    rt = F.col("response_time")
    slow = rt > F.lit(slow_ms)
    return entries.groupBy(*batch_cols, "component").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(error).alias("errors"),
        F.count_if(_timeout_error(database)).alias("timeouts"),
        F.count_if(_auth_failure(auth)).alias("auth_failures"),
        F.count_if(slow).alias("slow"),
        F.sum(F.when(slow, rt.cast("bigint"))).alias("slow_ms"),
        F.count_if(level == F.lit("WARN")).alias("warnings"),
        F.sum(rt.cast("bigint")).alias("rt_sum"),
        F.count(rt).alias("rt_count"),
        F.max(rt).alias("rt_max"),
    )


def _error_rate_row(errors: Column, total: Column, component: Column) -> Column:
    rate = errors / total * F.lit(100.0)  # in this order: the last bit decides how ties print
    return F.struct(
        F.lit(HIGH_ERROR_RATE).alias("issue_type"),
        F.when(errors * 5 > total, F.lit("HIGH")).otherwise(F.lit("MEDIUM")).alias("severity"),
        F.concat(
            component, F.lit(" has "), fixed(rate, 1), F.lit("% error rate ("),
            errors.cast("string"), F.lit("/"), total.cast("string"), F.lit(" entries)"),
        ).alias("description"),
        component.alias("component"),
        errors.cast("bigint").alias("occurrence_count"),
    )


def _timeout_row(n: Column, database: str) -> Column:
    return F.struct(
        F.lit(DATABASE_TIMEOUT).alias("issue_type"),
        F.when(n > 5, F.lit("CRITICAL")).otherwise(F.lit("HIGH")).alias("severity"),
        F.concat(F.lit("Database timeouts detected: "), n.cast("string"), F.lit(" occurrences")).alias("description"),
        F.lit(database).alias("component"),
        n.cast("bigint").alias("occurrence_count"),
    )


def _slow_row(n: Column, slow_ms: Column, blamed: str) -> Column:
    mean = slow_ms.cast("double") / n.cast("double")
    return F.struct(
        F.lit(SLOW_RESPONSE).alias("issue_type"),
        F.lit("MEDIUM").alias("severity"),
        F.concat(
            F.lit("Slow responses detected: "), n.cast("string"), F.lit(" requests averaging "),
            fixed(mean, 0), F.lit("ms"),
        ).alias("description"),
        F.lit(blamed).alias("component"),
        n.cast("bigint").alias("occurrence_count"),
    )


def _auth_row(n: Column, auth: str) -> Column:
    return F.struct(
        F.lit(AUTH_FAILURES).alias("issue_type"),
        F.lit("HIGH").alias("severity"),
        F.concat(F.lit("Multiple failed authentication attempts: "), n.cast("string"), F.lit(" occurrences")).alias(
            "description"
        ),
        F.lit(auth).alias("component"),
        n.cast("bigint").alias("occurrence_count"),
    )


RULES = [HIGH_ERROR_RATE, DATABASE_TIMEOUT, SLOW_RESPONSE, AUTH_FAILURES]


def detect_from_counts(
    counts: DataFrame,
    batch_cols: list[str],
    rules: list[str] | None = None,
    database: str = "Database",
    auth: str = "Auth",
    blamed: str = "API",
) -> DataFrame:
    """Rule rows from the per-(batch, component) counts of :func:`rule_counts`.

    One linear plan: a window over each batch's few component rows supplies
    the batch-wide slow-response totals, and a generator emits each row's
    firing rules. Branching into one query per rule would make Catalyst push
    each rule's filter below the aggregation and re-run the whole input four
    times.
    """
    wanted = set(rules or RULES)
    batch = Window.partitionBy(*batch_cols)
    comp, errors, total = F.col("component"), F.col("errors"), F.col("total")
    per_batch = counts.select(
        "*",
        F.sum("slow").over(batch).alias("_slow_n"),
        F.sum("slow_ms").over(batch).alias("_slow_ms"),
        (F.row_number().over(batch.orderBy(comp)) == 1).alias("_first"),
    )
    candidates = []
    if HIGH_ERROR_RATE in wanted:
        candidates.append(F.when(errors * 10 > total, _error_rate_row(errors, total, comp)))
    if DATABASE_TIMEOUT in wanted:
        n = F.col("timeouts")
        candidates.append(F.when((comp == F.lit(database)) & (n >= 1), _timeout_row(n, database)))
    if SLOW_RESPONSE in wanted:
        n = F.col("_slow_n")
        candidates.append(F.when(F.col("_first") & (n >= 1), _slow_row(n, F.col("_slow_ms"), blamed)))
    if AUTH_FAILURES in wanted:
        n = F.col("auth_failures")
        candidates.append(F.when((comp == F.lit(auth)) & (n > 5), _auth_row(n, auth)))
    fired = per_batch.select(*batch_cols, F.explode(F.array(*candidates)).alias("_d"))
    return fired.filter(F.col("_d").isNotNull()).select(*batch_cols, "_d.*")


def detect(entries: DataFrame, batch_cols: list[str], rules: list[str] | None = None) -> DataFrame:
    """Run the rules (all four by default) over every batch."""
    return detect_from_counts(rule_counts(entries, batch_cols), batch_cols, rules)


def with_daily_batch(entries: DataFrame) -> DataFrame:
    """Batch on the calendar day of the event time."""
    return entries.withColumn("batch_day", day_of(F.col("log_timestamp")))


def daily_counts(entries: DataFrame) -> DataFrame:
    """Rule counts per (calendar day, component)."""
    return rule_counts(with_daily_batch(entries), ["batch_day"])


def daily_detections_from_counts(counts: DataFrame, rules: list[str] | None = None) -> DataFrame:
    d = detect_from_counts(counts, ["batch_day"], rules)
    return d.select("batch_day", next_midnight(F.col("batch_day")).alias("detected_at"), *DETECTION_FIELDS)


def daily_detections(entries: DataFrame, rules: list[str] | None = None) -> DataFrame:
    """Detections per calendar day, stamped at the following midnight."""
    return daily_detections_from_counts(daily_counts(entries), rules)


def poll_start(read_at: Column, seconds: int = 5) -> Column:
    """``read_at`` truncated to a multiple of ``seconds`` from midnight."""
    sec = F.floor(F.second(read_at) / F.lit(seconds)) * F.lit(seconds)
    return minute_of(read_at) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), sec.cast("decimal(18,6)"))


def live_detections(entries: DataFrame, poll_seconds: int = 5) -> DataFrame:
    """Detections per host and collector poll, as live detection sees them."""
    batched = entries.withColumn("batch_start", poll_start(F.col("read_at"), poll_seconds))
    d = detect(batched, ["host", "batch_start"])
    detected = F.col("batch_start") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(poll_seconds).cast("decimal(18,6)"))
    return d.select("host", "batch_start", detected.alias("detected_at"), *DETECTION_FIELDS)
