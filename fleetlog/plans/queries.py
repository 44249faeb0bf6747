"""The queries of a deployment, one function per query.

Every function takes a Spark session and a tables directory (see
:mod:`fleetlog.sources.tables`) and returns a lazy DataFrame; jobs that
must write tables do so under the session's checkpoint directory and return
what they wrote, read back. Report queries take ``as_of``; when it is not
given, the session setting ``fleetlog.asOf`` is used, else the end of the
reporting week below.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog import schemas
from fleetlog.functions.time import trailing
from fleetlog.operators import (
    analytics,
    collector,
    detect,
    ingest,
    investigate,
    issues as issue_ops,
    load,
    metrics as metric_ops,
    report,
    rollup,
    traces,
    trends,
    word_index,
)
from fleetlog.plans import jobs
from fleetlog.workspace import run_dir
from fleetlog.sources import tables
from fleetlog.sources.entry_table import EntryTable
from fleetlog.sources.sinks import read_stored, write_partitions

# Report instant used when neither an argument nor ``fleetlog.asOf`` is set:
# the end of the reporting week of the bundled jobs.
DEFAULT_AS_OF = "2026-03-09 00:00:00"


def resolve_as_of(spark: SparkSession, as_of: str | None = None) -> str:
    return as_of or spark.conf.get("fleetlog.asOf", None) or DEFAULT_AS_OF


def _entries(spark: SparkSession, d: str) -> DataFrame:
    """The log entries: those stored at ``fleetlog.entries`` if the session
    names such a path or table, else parsed from the deliveries."""
    stored = spark.conf.get("fleetlog.entries", None)
    if stored:
        return jobs.stored_entries(spark, stored)
    return ingest.ingest_entries(tables.log_lines(spark, d))


def _metrics(spark: SparkSession, d: str) -> DataFrame:
    return metric_ops.normalize_metrics(tables.metric_samples(spark, d))


def _detections(spark: SparkSession, d: str) -> DataFrame:
    return detect.daily_detections(_entries(spark, d))


def _stored_detections(spark: SparkSession, d: str, job: str) -> DataFrame:
    """Daily detections written to the run's detections table and read back.

    Issue state is derived from the stored detections, as in production, so
    the several passes of the issue operators read a small table instead of
    re-running ingestion and detection.
    """
    path = os.path.join(run_dir(spark, job), "issue_detections")
    jobs.write_detections(_detections(spark, d), path)
    return jobs.read_detections(spark, path).select(
        "batch_day", "detected_at", "issue_type", "severity", "description", "component", "occurrence_count"
    )


# -- ingestion ----------------------------------------------------------------

def parse_logs(spark: SparkSession, d: str) -> DataFrame:
    """Every delivered line parsed, repeats kept, component trimmed."""
    return ingest.parse_logs(tables.log_lines(spark, d))


def parse_logs_untrimmed(spark: SparkSession, d: str) -> DataFrame:
    """Every delivered line parsed, component padding kept."""
    return ingest.parse_logs(tables.log_lines(spark, d), trim_component=False)


def ingest_logs(spark: SparkSession, d: str) -> DataFrame:
    """Batch ingestion job: writes entries by event date and rejects, returns
    the stored entries."""
    out = run_dir(spark, "ingest_logs")
    paths = jobs.ingest_logs_job(tables.log_lines(spark, d), out)
    return jobs.read_entries(spark, paths["log_entries"])


def log_rejects(spark: SparkSession, d: str) -> DataFrame:
    """Application-log positions whose line is not accepted, with the first failing reason."""
    return ingest.log_rejects(tables.log_lines(spark, d))


def scan_log_files(spark: SparkSession, d: str) -> DataFrame:
    """File inventory: name, application-log match, distinct lines, deliveries, size, read times."""
    return collector.scan_log_files(tables.log_lines(spark, d))


def scan_latest_log_file(spark: SparkSession, d: str) -> DataFrame:
    """Entries of the newest application log file of each directory only."""
    return ingest.scan_latest_log_file(tables.log_lines(spark, d))


def resume_log_ingest(spark: SparkSession, d: str) -> DataFrame:
    """Restart from saved read positions: appends the unread entries to the
    entries table of a run, saves new positions, returns what was appended."""
    lines = tables.log_lines(spark, d)
    positions = tables.read_positions(spark, d)
    out = run_dir(spark, "resume_log_ingest")
    entries_path = os.path.join(out, "log_entries")
    jobs.resume_ingest_job(lines, positions, entries_path, os.path.join(out, "read_positions"))
    return jobs.read_entries(spark, entries_path)


def init_tables(spark: SparkSession, d: str) -> DataFrame:
    """Reset the four stored tables, load them from the inputs, and list
    each table's rows and columns."""
    out = run_dir(spark, "init_tables")
    paths = jobs.init_tables(spark, out)
    jobs.add_lines(tables.log_lines(spark, d), paths["log_entries"])
    metric_paths = jobs.ingest_metrics_job(tables.metric_samples(spark, d), out)
    tables.issues(spark, d).select(*issue_ops.ISSUE_COLUMNS).write.mode("overwrite").parquet(paths["issues"])
    entries = jobs.read_entries(spark, paths["log_entries"])
    metrics = read_stored(spark, metric_paths["system_metrics"], schemas.SYSTEM_METRICS).select(*metric_ops.METRIC_COLUMNS)
    reports = rollup.daily_health_reports(entries, metrics)
    reports.withColumn("generated_at", F.localtimestamp()).write.mode("overwrite").parquet(paths["health_reports"])
    parts = []
    for name, path in [("log_entries", paths["log_entries"]), ("system_metrics", metric_paths["system_metrics"]),
                       ("issues", paths["issues"]), ("health_reports", paths["health_reports"])]:
        df = read_stored(spark, path, schemas.STORED_TABLES[name][0])
        cols = ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(path).alias("path"), "rows", F.lit(cols).alias("columns")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def ingest_metrics(spark: SparkSession, d: str) -> DataFrame:
    """Batch metric job: writes metrics by date and rejects, returns metrics."""
    out = run_dir(spark, "ingest_metrics")
    paths = jobs.ingest_metrics_job(tables.metric_samples(spark, d), out)
    return read_stored(spark, paths["system_metrics"], schemas.SYSTEM_METRICS).select(*metric_ops.METRIC_COLUMNS)


def metric_rejects(spark: SparkSession, d: str) -> DataFrame:
    """Distinct host samples that cannot become metric rows, with the first failing reading."""
    return metric_ops.metric_rejects(tables.metric_samples(spark, d))


# -- detection ----------------------------------------------------------------

def detect_error_rate(spark: SparkSession, d: str) -> DataFrame:
    """Daily High Error Rate detections per component."""
    return detect.daily_detections(_entries(spark, d), [detect.HIGH_ERROR_RATE])


def detect_db_timeouts(spark: SparkSession, d: str) -> DataFrame:
    """Daily Database Timeout detections."""
    return detect.daily_detections(_entries(spark, d), [detect.DATABASE_TIMEOUT])


def detect_slow_responses(spark: SparkSession, d: str) -> DataFrame:
    """Daily Slow Response Time detections, attributed to API."""
    return detect.daily_detections(_entries(spark, d), [detect.SLOW_RESPONSE])


def detect_auth_failures(spark: SparkSession, d: str) -> DataFrame:
    """Daily Authentication Failures detections."""
    return detect.daily_detections(_entries(spark, d), [detect.AUTH_FAILURES])


def detect_issues(spark: SparkSession, d: str) -> DataFrame:
    """All four rules per day; writes the detections table by batch day (a
    re-run day replaces itself) and returns it."""
    return _stored_detections(spark, d, "detect_issues")


def detect_issues_live(spark: SparkSession, d: str) -> DataFrame:
    """The four rules per host and 5-second collector poll."""
    return detect.live_detections(_entries(spark, d))


def detect_issues_literal(spark: SparkSession, d: str) -> DataFrame:
    """The four rules per day over components with their bracket padding kept."""
    return detect.daily_detections(ingest.padded_entries(tables.log_lines(spark, d)))


def detection_timeline(spark: SparkSession, d: str) -> DataFrame:
    """Per issue key: days the rules fired, first and last day, total count, worst severity."""
    return issue_ops.detection_timeline(_stored_detections(spark, d, "detection_timeline"))


# -- issues -------------------------------------------------------------------

def fold_issues(spark: SparkSession, d: str) -> DataFrame:
    """One tracked issue per issue type and component from all daily detections."""
    return issue_ops.fold_issues(_stored_detections(spark, d, "fold_issues"))


def merge_issues(spark: SparkSession, d: str) -> DataFrame:
    """Upsert the week's detections into the issues table; the result is
    written to a new location and read back."""
    merged = issue_ops.merge_issues(tables.issues(spark, d), _stored_detections(spark, d, "merge_issues"))
    path = os.path.join(run_dir(spark, "merge_issues"), "issues")
    merged.write.parquet(path)
    return spark.read.parquet(path)


def resolve_issues(spark: SparkSession, d: str) -> DataFrame:
    """Issue episodes from detections and operator resolutions; closed issues stay closed."""
    return issue_ops.resolve_issues(_stored_detections(spark, d, "resolve_issues"), tables.issue_resolutions(spark, d))


def replay_issue_state(spark: SparkSession, d: str) -> DataFrame:
    """The week replayed event by event onto the existing issues table."""
    return issue_ops.replay_issue_state(
        tables.issues(spark, d), _stored_detections(spark, d, "replay_issue_state"), tables.issue_resolutions(spark, d)
    )


def issue_flapping(spark: SparkSession, d: str) -> DataFrame:
    """Keys whose issue came back soon after an operator resolved it."""
    episodes = issue_ops.resolve_issues(
        _stored_detections(spark, d, "issue_flapping"), tables.issue_resolutions(spark, d)
    )
    return issue_ops.issue_flapping(episodes)


def active_issues(spark: SparkSession, d: str, as_of: str | None = None) -> DataFrame:
    """Unresolved issues by severity, then most recent, with seconds since last occurrence."""
    return issue_ops.active_issues(tables.issues(spark, d), resolve_as_of(spark, as_of))


def latest_open_issue_per_key(spark: SparkSession, d: str) -> DataFrame:
    """Per issue key, the open row a new detection would update, and the open row count."""
    return issue_ops.latest_open_issue_per_key(tables.issues(spark, d))


def open_issue_count(spark: SparkSession, d: str) -> DataFrame:
    """How many issues are open, and whether the report shows the no-issues line."""
    return issue_ops.open_issue_count(tables.issues(spark, d))


def open_issue_list(spark: SparkSession, d: str) -> DataFrame:
    """Open issues labelled with severity and type, with count and HH:mm of last occurrence."""
    return issue_ops.open_issue_list(tables.issues(spark, d))


def open_issues_by_severity(spark: SparkSession, d: str) -> DataFrame:
    """Open issues per severity: count, occurrences, oldest and latest times."""
    return issue_ops.open_issues_by_severity(tables.issues(spark, d))


def issue_resolution_times(spark: SparkSession, d: str) -> DataFrame:
    """How long closed issues stayed open, per issue type."""
    return issue_ops.issue_resolution_times(tables.issues(spark, d))


# -- metrics ------------------------------------------------------------------

def hourly_resources(spark: SparkSession, d: str, as_of: str | None = None) -> DataFrame:
    """Fleet CPU, memory and disk per hour over the last 24 hours."""
    return analytics.hourly_resources(_metrics(spark, d), resolve_as_of(spark, as_of))


def resource_summary(spark: SparkSession, d: str, as_of: str | None = None) -> DataFrame:
    """Mean and peak CPU, memory and disk over the last 24 hours, one decimal."""
    return report.resource_summary(_metrics(spark, d), resolve_as_of(spark, as_of))


def resource_alerts(spark: SparkSession, d: str) -> DataFrame:
    """Host-days whose readings exceed the configured warning or critical limits."""
    return metric_ops.resource_alerts(_metrics(spark, d), tables.alert_thresholds(spark, d))


def host_hourly_resources(spark: SparkSession, d: str) -> DataFrame:
    """Per-host hourly resource profile over the whole period."""
    return trends.host_hourly_resources(_metrics(spark, d))


# -- trailing-window log queries ----------------------------------------------

def error_summary(spark: SparkSession, d: str, as_of: str | None = None) -> DataFrame:
    """Errors, distinct error messages and latest error per component, last 24 hours."""
    return analytics.error_summary(_entries(spark, d), resolve_as_of(spark, as_of))


def slowest_components(spark: SparkSession, d: str, as_of: str | None = None) -> DataFrame:
    """Request count, mean, maximum and exact p95 response time per component, last 24 hours."""
    return analytics.slowest_components(_entries(spark, d), resolve_as_of(spark, as_of))


def hourly_error_rate(spark: SparkSession, d: str, as_of: str | None = None) -> DataFrame:
    """Entries, errors and error percentage per hour, last 24 hours."""
    return analytics.hourly_error_rate(_entries(spark, d), resolve_as_of(spark, as_of))


def top_error_users(spark: SparkSession, d: str, as_of: str | None = None) -> DataFrame:
    """The ten users with most errors (more than five) in the last 24 hours."""
    return analytics.top_error_users(_entries(spark, d), resolve_as_of(spark, as_of))


def database_problems(spark: SparkSession, d: str, as_of: str | None = None) -> DataFrame:
    """The twenty most frequent Database warning and error messages of the last 24 hours."""
    return analytics.database_problems(_entries(spark, d), resolve_as_of(spark, as_of))


def health_score_capped(spark: SparkSession, d: str, as_of: str | None = None) -> DataFrame:
    """Health score of the last hour with capped resource penalties and the error penalty."""
    return analytics.health_score_capped(_entries(spark, d), _metrics(spark, d), resolve_as_of(spark, as_of))


def health_score_linear(spark: SparkSession, d: str, as_of: str | None = None) -> DataFrame:
    """Health score out of 100 with linear CPU, memory and error penalties, last hour."""
    return analytics.health_score_linear(_entries(spark, d), _metrics(spark, d), resolve_as_of(spark, as_of))


def host_health_scores(spark: SparkSession, d: str, as_of: str | None = None) -> DataFrame:
    """The capped health score of the last hour per host."""
    return analytics.host_health_scores(_entries(spark, d), _metrics(spark, d), resolve_as_of(spark, as_of))


def log_statistics(spark: SparkSession, d: str, as_of: str | None = None) -> DataFrame:
    """Entries, errors and warnings of the last 24 hours with percentages."""
    return report.log_statistics(_entries(spark, d), resolve_as_of(spark, as_of))


def top_errors(spark: SparkSession, d: str, as_of: str | None = None) -> DataFrame:
    """The five most frequent error messages of the last 24 hours, shown cut to 60 characters."""
    return report.top_errors(_entries(spark, d), resolve_as_of(spark, as_of))


def performance_summary(spark: SparkSession, d: str, as_of: str | None = None) -> DataFrame:
    """Requests, rounded mean and maximum response time per component, last 24 hours."""
    return report.performance_summary(_entries(spark, d), resolve_as_of(spark, as_of))


def host_error_summary(spark: SparkSession, d: str, as_of: str | None = None) -> DataFrame:
    """Errors of the last 24 hours per host and component."""
    return trends.host_error_summary(_entries(spark, d), resolve_as_of(spark, as_of))


def health_report(spark: SparkSession, d: str, as_of: str | None = None) -> DataFrame:
    """The six-section report, written to the run directory and read back.

    Every section reads the last 24 hours, so that slice of entries and
    metrics is computed once and cached while the report is assembled.
    """
    as_of = resolve_as_of(spark, as_of)
    entries = analytics.in_window(_entries(spark, d), as_of, 24).persist()
    metrics = _metrics(spark, d).filter(trailing(F.col("metric_timestamp"), as_of, 24)).persist()
    path = os.path.join(run_dir(spark, "health_report"), "report")
    try:
        report.health_report(entries, metrics, tables.issues(spark, d), as_of).write.parquet(path)
    finally:
        entries.unpersist()
        metrics.unpersist()
    return spark.read.parquet(path).orderBy("section", "position")


def daily_health_reports(spark: SparkSession, d: str) -> DataFrame:
    """Daily rollup; writes the reports table overwriting only the dates it
    recomputes, and returns it."""
    reports = rollup.daily_health_reports(_entries(spark, d), _metrics(spark, d))
    path = os.path.join(run_dir(spark, "daily_health_reports"), "health_reports")
    jobs.write_daily_reports(reports, path)
    stored = read_stored(spark, path, schemas.HEALTH_REPORTS)
    return stored.select("report_date", *[c for c in reports.columns if c != "report_date"])  # generated_at left out


def apply_retention(spark: SparkSession, d: str, as_of: str | None = None, days: int = 7) -> DataFrame:
    """Retention on a managed table of the entries: the files of older dates
    are deleted. Returns the entries that the table has left."""
    as_of = resolve_as_of(spark, as_of)
    out = run_dir(spark, "apply_retention")
    table = EntryTable(spark, "fleetlog_log_entries_" + os.path.basename(out))
    try:
        table.add(jobs.stamped(ingest.ingest_entries(tables.log_lines(spark, d))), 0)
        jobs.retention_job(table, as_of, days)
        write_partitions(table.read(), out, ["log_date"])
    finally:
        table.drop()
    kept = read_stored(spark, out, schemas.LOG_ENTRIES)
    return rollup.apply_retention(kept, as_of, days, date_col="log_date").select(*ingest.ENTRY_COLUMNS)


def daily_report_revisions(spark: SparkSession, d: str) -> DataFrame:
    """Loads the log one read date after the other into lasting tables and
    returns every report issued, as each run's new lines changed it."""
    lines = tables.log_lines(spark, d)
    out = run_dir(spark, "daily_report_revisions")
    entries, reports = os.path.join(out, "log_entries"), os.path.join(out, "report_revisions")
    days = lines.select(F.to_date("read_at").alias("day")).distinct().orderBy("day")
    write_partitions(spark.createDataFrame([], schemas.REPORT_REVISIONS), reports, ["report_date", "run_date"])
    for row in days.collect():  # one row per date
        jobs.load_day(lines, row["day"], entries, reports)
    return read_stored(spark, reports, schemas.REPORT_REVISIONS).select(*schemas.REPORT_REVISIONS.names)


def erase_user(spark: SparkSession, d: str, user_id: int = 4242) -> DataFrame:
    """Erases a user's id from the stored entries and rejected lines, files
    included. Returns the entries as they then stand."""
    out = run_dir(spark, "erase_user")
    name = os.path.basename(out)
    entries = EntryTable(spark, "fleetlog_entries_" + name)
    rejects = EntryTable(spark, "fleetlog_rejects_" + name, schemas.STORED_REJECTS, "read_at")
    try:
        lines = tables.log_lines(spark, d)
        entries.add(jobs.stamped(ingest.ingest_entries(lines)), 0)
        rejects.add(ingest.log_rejects(lines).withColumn("log_date", F.to_date("read_at")), 0)
        jobs.erase_user_job(entries, rejects, user_id)
        # The table's files hold one date each, so they are copied as they lie.
        entries.read().write.partitionBy("log_date").parquet(os.path.join(out, "log_entries"))
    finally:
        entries.drop()
        rejects.drop()
    return jobs.read_entries(spark, os.path.join(out, "log_entries"))


def log_search_index(spark: SparkSession, d: str) -> DataFrame:
    """The stored index of all words in the log, by file."""
    out = run_dir(spark, "log_search_index")
    parsed = jobs.ingest_logs_job(tables.log_lines(spark, d), out)
    path = os.path.join(out, "word_index")
    word_index.write_index(word_index.index_words(
        jobs.stored_entries(spark, parsed["log_entries"]), jobs.read_rejects(spark, parsed["log_rejects"])), path)
    return word_index.read_index(spark, path)


# -- causes ------------------------------------------------------------------------

def stack_traces(spark: SparkSession, d: str) -> DataFrame:
    """Stack traces put together from rejected lines, with the entry that each follows."""
    parsed = jobs.ingest_logs_job(tables.log_lines(spark, d), run_dir(spark, "stack_traces"))
    return traces.stack_traces(jobs.stored_entries(spark, parsed["log_entries"]), jobs.read_rejects(spark, parsed["log_rejects"]))


def overload_episodes(spark: SparkSession, d: str) -> DataFrame:
    """When each host was above a resource limit, and its log entries meanwhile."""
    return load.overload_episodes(_metrics(spark, d), tables.alert_thresholds(spark, d), _entries(spark, d))


def resource_anomalies(spark: SparkSession, d: str) -> DataFrame:
    """Hours in which a host was far from its own usual CPU, memory or load."""
    return load.resource_anomalies(_metrics(spark, d))


def error_patterns(spark: SparkSession, d: str, as_of: str | None = None) -> DataFrame:
    """Kinds of error message per component, numbers and ids aside, and which are new."""
    return investigate.error_patterns(_entries(spark, d), resolve_as_of(spark, as_of))


def issue_evidence(spark: SparkSession, d: str) -> DataFrame:
    """Hosts, users, components and times behind each daily detection."""
    return investigate.issue_evidence(_entries(spark, d))


def release_error_rates(spark: SparkSession, d: str) -> DataFrame:
    """Error rate and response time of each component under each deployed version."""
    return investigate.release_error_rates(_entries(spark, d), tables.deployments(spark, d))


def error_cascades(spark: SparkSession, d: str) -> DataFrame:
    """Errors followed within a minute by errors of another component on the same host."""
    return investigate.error_cascades(_entries(spark, d))


def disk_full_forecast(spark: SparkSession, d: str, as_of: str | None = None) -> DataFrame:
    """Per host, the growth of its disk usage and the days until the disk is full."""
    return metric_ops.disk_full_forecast(_metrics(spark, d), resolve_as_of(spark, as_of))


def probe_gaps(spark: SparkSession, d: str) -> DataFrame:
    """Stretches without metric samples of a host, and whether its log lines still came."""
    return collector.probe_gaps(tables.probe_checkins(spark, d), tables.log_lines(spark, d))


# -- trends over all entries ----------------------------------------------------

def errors_vs_cpu_hourly(spark: SparkSession, d: str) -> DataFrame:
    """Per host and hour: log rows and errors next to CPU samples."""
    return trends.errors_vs_cpu_hourly(_entries(spark, d), _metrics(spark, d))


def daily_component_error_trend(spark: SparkSession, d: str) -> DataFrame:
    """Daily error rate per component and its change from the previous day."""
    return trends.daily_component_error_trend(_entries(spark, d))


def hourly_level_counts(spark: SparkSession, d: str) -> DataFrame:
    """Entries and distinct hosts per hour and level."""
    return trends.hourly_level_counts(_entries(spark, d))


def distinct_messages_daily(spark: SparkSession, d: str) -> DataFrame:
    """Entries and distinct messages per day, component and level."""
    return trends.distinct_messages_daily(_entries(spark, d))


def response_time_percentiles(spark: SparkSession, d: str) -> DataFrame:
    """Exact p50, p95 and p99 response times per day and component."""
    return trends.response_time_percentiles(_entries(spark, d))


def weekly_response_percentiles(spark: SparkSession, d: str) -> DataFrame:
    """Exact response-time percentiles of the week up to each date, from stored
    daily counts; a date loaded again replaces its own."""
    path = os.path.join(run_dir(spark, "weekly_response_percentiles"), "response_time_counts")
    counts = trends.response_time_counts(_entries(spark, d))
    write_partitions(counts, path, ["log_date"])
    return trends.weekly_response_percentiles(read_stored(spark, path, counts.schema))


def slow_requests_hourly(spark: SparkSession, d: str) -> DataFrame:
    """Share of requests slower than 3000 ms per hour and component."""
    return trends.slow_requests_hourly(_entries(spark, d))


def error_code_counts(spark: SparkSession, d: str) -> DataFrame:
    """Three-digit codes found in messages per component and level."""
    return trends.error_code_counts(_entries(spark, d))


def auth_failures_by_user(spark: SparkSession, d: str) -> DataFrame:
    """Failed authentication errors per user over the whole log."""
    return trends.auth_failures_by_user(_entries(spark, d))


def user_activity_summary(spark: SparkSession, d: str) -> DataFrame:
    """Per user: actions, errors, error rate, components and first and last times."""
    return trends.user_activity_summary(_entries(spark, d))


def component_latency_regressions(spark: SparkSession, d: str) -> DataFrame:
    """Daily p95 per component against the median daily p95 of the previous week."""
    return trends.component_latency_regressions(_entries(spark, d))


def error_bursts(spark: SparkSession, d: str) -> DataFrame:
    """Runs of 5-minute buckets whose errors exceed three times the component's median bucket."""
    return trends.error_bursts(_entries(spark, d))


def user_sessions(spark: SparkSession, d: str) -> DataFrame:
    """Per user, sessions split at 30 idle minutes, with entries, errors and components."""
    return trends.user_sessions(_entries(spark, d))


def approx_response_percentiles(spark: SparkSession, d: str) -> DataFrame:
    """Sketch-based p50, p95 and p99 per component with exact request counts."""
    return trends.approx_response_percentiles(_entries(spark, d))


def approx_distinct_messages(spark: SparkSession, d: str) -> DataFrame:
    """HyperLogLog distinct message counts per day and component."""
    return trends.approx_distinct_messages(_entries(spark, d))


def approx_top_error_users(spark: SparkSession, d: str) -> DataFrame:
    """Per day, the ten users with most error entries."""
    return trends.approx_top_error_users(_entries(spark, d))


# -- collector ------------------------------------------------------------------

def event_time_disorder(spark: SparkSession, d: str) -> DataFrame:
    """Per file: entries whose event time runs backwards, and the worst lag."""
    return collector.event_time_disorder(_entries(spark, d))


def late_arrivals(spark: SparkSession, d: str) -> DataFrame:
    """Per host and day of reading: entries read more than two minutes after their event."""
    return collector.late_arrivals(_entries(spark, d))


def redelivered_lines(spark: SparkSession, d: str) -> DataFrame:
    """Per file: positions delivered more than once, extra rows and exact repeats."""
    return collector.redelivered_lines(tables.log_lines(spark, d))


def host_silence(spark: SparkSession, d: str) -> DataFrame:
    """Stretches of 15 or more minutes with no delivery from a host."""
    return collector.host_silence(tables.log_lines(spark, d))


def host_log_throughput(spark: SparkSession, d: str) -> DataFrame:
    """Per host and hour of reading: deliveries, new positions, bytes and files."""
    return collector.host_log_throughput(tables.log_lines(spark, d))
