"""Fixed schemas of the four stored tables and of the raw inputs."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, B = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType()
TS, D = T.TimestampNTZType(), T.DateType()
PCT, LOAD = T.DecimalType(5, 2), T.DecimalType(4, 2)


def _struct(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


LOG_LINES = _struct(("host", S, False), ("file_path", S, False), ("byte_offset", L, False),
                    ("read_at", TS, False), ("value", S, False))

LOG_ENTRIES = _struct(
    ("host", S, True), ("file_path", S, True), ("byte_offset", L, True), ("read_at", TS, True),
    ("log_timestamp", TS, False), ("log_level", S, False), ("component", S, False), ("message", S, False),
    ("response_time", I, True), ("error_code", S, True), ("user_id", I, True), ("created_at", TS, True),
    ("log_date", D, False),
)

LOG_REJECTS = _struct(("file_path", S, True), ("byte_offset", L, True), ("read_at", TS, True),
                      ("value", S, True), ("reason", S, False))

#: Rejected lines in a lasting table, by the date they were read.
STORED_REJECTS = T.StructType([*LOG_REJECTS.fields, T.StructField("log_date", D, False)])

LOG_RANGES = _struct(("file_path", S, True), ("range_start", L, True), ("range_end", L, True), ("lines", L, True),
                     ("first_read", TS, True), ("last_read", TS, True))

METRIC_SAMPLES = _struct(("host", S, False), ("sampled_at", TS, False), ("cpu_line", S, True),
                         ("mem_line", S, True), ("df_line", S, True), ("ps_lines", I, True),
                         ("uptime_line", S, True))

SYSTEM_METRICS = _struct(
    ("host", S, True), ("metric_timestamp", TS, False), ("cpu_usage", PCT, False), ("memory_usage", PCT, False),
    ("memory_total_mb", I, False), ("memory_used_mb", I, False), ("disk_usage", PCT, False),
    ("disk_total_gb", I, False), ("disk_used_gb", I, False), ("active_processes", I, False),
    ("load_average", LOAD, True), ("created_at", TS, True), ("metric_date", D, False),
)

ISSUES = _struct(
    ("id", L, False), ("issue_type", S, False), ("severity", S, False), ("description", S, False),
    ("component", S, True), ("first_seen", TS, False), ("last_seen", TS, False), ("occurrence_count", L, True),
    ("resolved", B, True), ("resolved_at", TS, True), ("resolved_by", S, True), ("notes", S, True),
)

ISSUE_DETECTIONS = _struct(
    ("batch_day", D, False), ("detected_at", TS, False), ("issue_type", S, False), ("severity", S, False),
    ("description", S, False), ("component", S, True), ("occurrence_count", L, False),
)

HEALTH_REPORTS = _struct(
    ("report_date", D, False), ("total_log_entries", L, True), ("total_errors", L, True),
    ("total_warnings", L, True), ("avg_cpu_usage", T.DoubleType(), True), ("max_cpu_usage", PCT, True),
    ("avg_memory_usage", T.DoubleType(), True), ("max_memory_usage", PCT, True),
    ("avg_response_time", I, True), ("max_response_time", I, True), ("critical_issues_count", L, True),
    ("high_issues_count", L, True), ("system_health_score", I, True), ("generated_at", TS, True),
)

REPORT_REVISIONS = _struct(
    ("run_date", D, False), ("report_date", D, False), ("revision", L, False), ("added_entries", L, False),
    ("total_log_entries", L, False), ("total_errors", L, False), ("total_warnings", L, False),
    ("avg_response_time", I, True), ("max_response_time", I, True),
)

RESOURCE_ALERTS = _struct(
    ("host", S, True), ("metric", S, True), ("issue_type", S, True), ("severity", S, True), ("samples", L, True),
    ("over_warning", L, True), ("over_critical", L, True), ("peak", PCT, True), ("day", D, True),
)

#: Error messages seen, by hash.
ERROR_MESSAGES = _struct(("component", S, True), ("message_hash", L, True), ("day", D, True))

# The four stored tables, with the column each is partitioned by (if any).
STORED_TABLES = {
    "log_entries": (LOG_ENTRIES, "log_date"),
    "system_metrics": (SYSTEM_METRICS, "metric_date"),
    "issues": (ISSUES, None),
    "health_reports": (HEALTH_REPORTS, None),
}
