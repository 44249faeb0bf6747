"""Reference SQL (DuckDB dialect) stating what the queries return.

The statements run over the input tables registered as views under their
names (``log_lines``, ``metric_samples``, ``issues``, ``issue_resolutions``,
``alert_thresholds``, ``read_positions``). They restate each query's
definition independently of the Spark plans, and the test suite compares
the two. Shared steps (entries, metrics, daily detections) are common table
expressions prepended to the statements that need them.
"""

from __future__ import annotations

from fleetlog.functions.text import WS_CHARS

_WS = WS_CHARS.replace("'", "''")
# RE2 character class of the same whitespace set.
_WS_RE = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
_LINE_RE = (
    "^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})" + _WS_RE + "+([\\p{L}\\p{N}_]+)"
    + _WS_RE + "+\\[([^\\]]+)\\]" + _WS_RE + "+(.+)"
)
AS_OF = "TIMESTAMP '2026-03-09 00:00:00'"


def _parsed(source: str) -> str:
    return f"""
parsed_src AS (
  SELECT host, file_path, byte_offset, read_at, value,
         regexp_extract(trim(value, '{_WS}'), '{_LINE_RE}', ['ts', 'lvl', 'comp', 'msg']) AS g
  FROM {source}
),
parsed_f AS (
  SELECT host, file_path, byte_offset, read_at, value,
         coalesce(g.ts, '') AS ts_text, g.lvl AS log_level, g.comp AS bracket, g.msg AS message,
         regexp_extract(g.msg, '([0-9]+)ms', 1) AS dur,
         regexp_extract(g.msg, 'user_id[=:]([0-9]+)', 1) AS uid
  FROM parsed_src
),
parsed AS (
  SELECT *,
    CASE WHEN ts_text <> '' AND substr(ts_text, 1, 4) <> '0000' THEN TRY_CAST(ts_text AS TIMESTAMP) END AS log_timestamp,
    CASE WHEN dur <> '' THEN TRY_CAST(dur AS INTEGER) END AS response_time,
    CASE WHEN uid <> '' THEN TRY_CAST(uid AS INTEGER) END AS user_id,
    NULLIF(regexp_extract(message, '[0-9]{{3}}', 0), '') AS error_code
  FROM parsed_f
),
judged AS (
  SELECT *,
    CASE WHEN ts_text = '' THEN 'no_match'
         WHEN log_timestamp IS NULL THEN 'bad_timestamp'
         WHEN dur <> '' AND response_time IS NULL THEN 'response_time_overflow'
         WHEN uid <> '' AND user_id IS NULL THEN 'user_id_overflow' END AS reason
  FROM parsed
)"""


APP_FILTER = "regexp_matches(regexp_extract(file_path, '[^/]*$', 0), '^app.*\\.log$')"

FIRST_DELIVERIES = f"""
app AS (SELECT * FROM log_lines WHERE {APP_FILTER}),
firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path, byte_offset ORDER BY read_at, host, value) AS rn FROM app
  ) WHERE rn = 1
),"""

ENTRY_SELECT = f"""host, file_path, byte_offset, read_at, log_timestamp, log_level,
  trim(bracket, '{_WS}') AS component, message, response_time, error_code, user_id"""

ENTRIES_CTE = "WITH" + FIRST_DELIVERIES + _parsed("firsts") + f""",
entries AS (SELECT {ENTRY_SELECT} FROM judged WHERE reason IS NULL)
"""

_METRICS = r"""
samples AS (SELECT DISTINCT host, sampled_at, cpu_line, mem_line, df_line, ps_lines, uptime_line FROM metric_samples),
fields AS (
  SELECT *,
    regexp_extract(cpu_line, '(?s)^.*, *([0-9.]*)%* id', 1) AS idle_text,
    string_split_regex(trim(mem_line, ' ' || chr(9) || chr(10)), '[ \t\n]+') AS mf,
    string_split_regex(trim(df_line, ' ' || chr(9) || chr(10)), '[ \t\n]+') AS df,
    replace(regexp_extract(uptime_line, 'load average:[ \t\n]*([^ \t\n]*)', 1), ',', '') AS load_text
  FROM samples
),
readings AS (
  SELECT host, sampled_at, cpu_line, mem_line, df_line, ps_lines, uptime_line,
    CAST(date_trunc('second', sampled_at) AS TIMESTAMP) AS metric_timestamp,
    TRY_CAST(100 - TRY_CAST(NULLIF(idle_text, '') AS DECIMAL(38,18)) AS DECIMAL(5,2)) AS cpu_usage,
    TRY_CAST(NULLIF(mf[2], '') AS INTEGER) AS memory_total_mb,
    TRY_CAST(NULLIF(mf[3], '') AS INTEGER) AS memory_used_mb,
    TRY_CAST(NULLIF(replace(df[5], '%', ''), '') AS DECIMAL(5,2)) AS disk_usage,
    TRY_CAST(NULLIF(replace(df[2], 'G', ''), '') AS INTEGER) AS disk_total_gb,
    TRY_CAST(NULLIF(replace(df[3], 'G', ''), '') AS INTEGER) AS disk_used_gb,
    ps_lines AS active_processes,
    TRY_CAST(NULLIF(load_text, '') AS DECIMAL(4,2)) AS load_average
  FROM fields
),
judged_m AS (
  SELECT *,
    TRY_CAST(CASE WHEN memory_total_mb <> 0 THEN floor(100 * CAST(memory_used_mb AS DOUBLE) / memory_total_mb) END AS DECIMAL(5,2)) AS memory_usage
  FROM readings
),
reasons AS (
  SELECT *,
    CASE WHEN cpu_usage IS NULL THEN 'cpu'
         WHEN memory_total_mb IS NULL OR memory_used_mb IS NULL OR memory_usage IS NULL THEN 'memory'
         WHEN disk_usage IS NULL OR disk_total_gb IS NULL OR disk_used_gb IS NULL THEN 'disk'
         WHEN active_processes IS NULL THEN 'processes'
         WHEN load_average IS NULL THEN 'load' END AS reason
  FROM judged_m
),
metrics AS (
  SELECT host, metric_timestamp, cpu_usage, memory_usage, memory_total_mb, memory_used_mb, disk_usage,
         disk_total_gb, disk_used_gb, active_processes, load_average
  FROM reasons WHERE reason IS NULL
)"""

METRICS_CTE = "WITH" + _METRICS + "\n"
BOTH_CTE = ENTRIES_CTE.rstrip() + "," + _METRICS + "\n"

WIN24 = f"log_timestamp > {AS_OF} - INTERVAL 24 HOUR AND log_timestamp <= {AS_OF}"
WIN1 = f"log_timestamp > {AS_OF} - INTERVAL 1 HOUR AND log_timestamp <= {AS_OF}"
MWIN24 = f"metric_timestamp > {AS_OF} - INTERVAL 24 HOUR AND metric_timestamp <= {AS_OF}"
MWIN1 = f"metric_timestamp > {AS_OF} - INTERVAL 1 HOUR AND metric_timestamp <= {AS_OF}"


def pct(part: str, total: str, places: int) -> str:
    """``round(100 * part / total, places)`` half away from zero, exactly."""
    return (f"CAST(round(CAST({part} AS DECIMAL(38,0)) * 100 / NULLIF(CAST({total} AS DECIMAL(38,0)), 0), {places})"
            " AS DOUBLE)")


def _fmt1(x: str) -> str:
    return f"printf('%.1f', {x})"


def _detections(entries: str = "entries", key: str = "CAST(log_timestamp AS DATE)", key_name: str = "batch_day") -> str:
    """Rule rows over ``entries`` batched on ``key``."""
    return f"""
counts AS (
  SELECT {key} AS {key_name}, component, count(*) AS total,
    count(*) FILTER (WHERE log_level = 'ERROR') AS errors,
    count(*) FILTER (WHERE log_level = 'ERROR' AND component = 'Database' AND contains(lower(message), 'timeout')) AS timeouts,
    count(*) FILTER (WHERE log_level = 'ERROR' AND component = 'Auth'
                     AND (contains(lower(message), 'failed') OR contains(lower(message), 'invalid'))) AS auth,
    count(*) FILTER (WHERE response_time > 3000) AS slow,
    sum(response_time) FILTER (WHERE response_time > 3000) AS slow_ms
  FROM {entries} GROUP BY ALL
),
d1 AS (
  SELECT {key_name}, 'High Error Rate' AS issue_type,
    CASE WHEN errors * 5 > total THEN 'HIGH' ELSE 'MEDIUM' END AS severity,
    component || ' has ' || {_fmt1("errors / total * 100.0")} || '% error rate (' || errors || '/' || total || ' entries)' AS description,
    component, CAST(errors AS BIGINT) AS occurrence_count
  FROM counts WHERE errors * 10 > total
),
d2 AS (
  SELECT {key_name}, 'Database Timeout', CASE WHEN timeouts > 5 THEN 'CRITICAL' ELSE 'HIGH' END,
    'Database timeouts detected: ' || timeouts || ' occurrences', 'Database', CAST(timeouts AS BIGINT)
  FROM counts WHERE component = 'Database' AND timeouts >= 1
),
d3 AS (
  SELECT {key_name}, 'Slow Response Time', 'MEDIUM',
    'Slow responses detected: ' || sum(slow) || ' requests averaging ' || printf('%.0f', CAST(sum(slow_ms) AS DOUBLE) / sum(slow)) || 'ms',
    'API', CAST(sum(slow) AS BIGINT)
  FROM counts GROUP BY {key_name} HAVING sum(slow) >= 1
),
d4 AS (
  SELECT {key_name}, 'Authentication Failures', 'HIGH',
    'Multiple failed authentication attempts: ' || auth || ' occurrences', 'Auth', CAST(auth AS BIGINT)
  FROM counts WHERE component = 'Auth' AND auth > 5
),
rules AS (SELECT * FROM d1 UNION ALL SELECT * FROM d2 UNION ALL SELECT * FROM d3 UNION ALL SELECT * FROM d4)"""


DAILY = _detections()
DETECTIONS_CTE = ENTRIES_CTE.rstrip() + "," + DAILY + """,
detections AS (
  SELECT batch_day, CAST(batch_day + INTERVAL 1 DAY AS TIMESTAMP) AS detected_at, issue_type, severity,
         description, component, occurrence_count FROM rules
)
"""

DETECTIONS_SQL = DETECTIONS_CTE + "SELECT * FROM detections"


def _one_rule(issue_type: str) -> str:
    return DETECTIONS_SQL + f" WHERE issue_type = '{issue_type}'"


PARSE_LOGS_SQL = "WITH" + _parsed("log_lines") + f"\nSELECT {ENTRY_SELECT} FROM judged WHERE reason IS NULL"
PARSE_LOGS_UNTRIMMED_SQL = "WITH" + _parsed("log_lines") + (
    "\nSELECT host, file_path, byte_offset, read_at, log_timestamp, log_level, bracket AS component, message, "
    "response_time, error_code, user_id FROM judged WHERE reason IS NULL"
)
INGEST_LOGS_SQL = ENTRIES_CTE + "SELECT * FROM entries"
LOG_REJECTS_SQL = "WITH" + FIRST_DELIVERIES + _parsed("firsts") + (
    "\nSELECT file_path, byte_offset, read_at, value, reason FROM judged WHERE reason IS NOT NULL"
)
SCAN_LATEST_LOG_FILE_SQL = ENTRIES_CTE + """,
newest AS (
  SELECT regexp_extract(file_path, '^(.*)/', 1) AS dir, max(file_path) AS file_path FROM app GROUP BY 1
)
SELECT e.* FROM entries e JOIN newest n USING (file_path)"""
RESUME_LOG_INGEST_SQL = ENTRIES_CTE + """
SELECT e.* FROM entries e LEFT JOIN read_positions p USING (file_path)
WHERE p.position IS NULL OR e.byte_offset >= p.position"""

SCAN_LOG_FILES_SQL = f"""
SELECT file_path, max(host) AS host, regexp_extract(file_path, '[^/]*$', 0) AS file_name,
  {APP_FILTER.replace('file_path', 'any_value(file_path)')} AS matches,
  count(DISTINCT byte_offset) AS lines, count(*) AS deliveries,
  CAST(max(byte_offset) + arg_max(octet_length(encode(value)), byte_offset) + 1 AS BIGINT) AS size_bytes,
  min(read_at) AS first_read, max(read_at) AS last_read
FROM log_lines GROUP BY file_path"""

DETECT_ERROR_RATE_SQL = _one_rule("High Error Rate")
DETECT_DB_TIMEOUTS_SQL = _one_rule("Database Timeout")
DETECT_SLOW_RESPONSES_SQL = _one_rule("Slow Response Time")
DETECT_AUTH_FAILURES_SQL = _one_rule("Authentication Failures")
DETECT_ISSUES_SQL = DETECTIONS_SQL
DETECT_ISSUES_LITERAL_SQL = "WITH" + FIRST_DELIVERIES + _parsed("firsts") + """,
entries AS (
  SELECT host, file_path, byte_offset, read_at, log_timestamp, log_level, bracket AS component, message,
         response_time, error_code, user_id FROM judged WHERE reason IS NULL
),""" + DAILY + """
SELECT batch_day, CAST(batch_day + INTERVAL 1 DAY AS TIMESTAMP) AS detected_at, issue_type, severity, description,
       component, occurrence_count FROM rules"""

_LIVE_KEY = "host, CAST(date_trunc('minute', read_at) + to_seconds(CAST(floor(second(read_at) / 5) * 5 AS BIGINT)) AS TIMESTAMP)"
DETECT_ISSUES_LIVE_SQL = ENTRIES_CTE.rstrip() + "," + _detections(
    "entries_live", "batch_start", "batch_start"
).replace(
    "SELECT batch_start AS batch_start, component",
    "SELECT host, batch_start, component",
).replace("GROUP BY batch_start HAVING", "GROUP BY host, batch_start HAVING").replace(
    "SELECT batch_start, '", "SELECT host, batch_start, '"
).replace(
    "SELECT batch_start, 'High Error Rate'", "SELECT host, batch_start, 'High Error Rate'"
).replace("counts AS (", "entries_live AS (SELECT *, " + _LIVE_KEY.split(", ", 1)[1] + " AS batch_start FROM entries),\ncounts AS (", 1) + """
SELECT host, batch_start, batch_start + INTERVAL 5 SECOND AS detected_at, issue_type, severity, description,
       component, occurrence_count FROM rules"""

ERROR_SUMMARY_SQL = ENTRIES_CTE + f"""
SELECT component, count(*) AS error_count, count(DISTINCT message) AS unique_errors, max(log_timestamp) AS last_error
FROM entries WHERE log_level = 'ERROR' AND {WIN24} GROUP BY component ORDER BY error_count DESC, component"""

SLOWEST_COMPONENTS_SQL = ENTRIES_CTE + f"""
SELECT component, count(*) AS request_count, avg(response_time) AS avg_response_ms,
       max(response_time) AS max_response_ms, quantile_cont(response_time, 0.95) AS p95_response_ms
FROM entries WHERE response_time IS NOT NULL AND {WIN24} GROUP BY component ORDER BY avg_response_ms DESC"""

HOURLY_ERROR_RATE_SQL = ENTRIES_CTE + f"""
SELECT date_trunc('hour', log_timestamp) AS hour, count(*) AS total_logs,
       count(*) FILTER (WHERE log_level = 'ERROR') AS errors,
       {pct("count(*) FILTER (WHERE log_level = 'ERROR')", "count(*)", 2)} AS error_rate_percent
FROM entries WHERE {WIN24} GROUP BY 1 ORDER BY 1 DESC"""

TOP_ERROR_USERS_SQL = ENTRIES_CTE + f""",
u AS (
  SELECT user_id, count(*) AS total_actions, count(*) FILTER (WHERE log_level = 'ERROR') AS errors
  FROM entries WHERE user_id IS NOT NULL AND {WIN24} GROUP BY user_id
)
SELECT user_id, total_actions, errors, {pct("errors", "total_actions", 2)} AS error_rate_percent
FROM u WHERE errors > 5 ORDER BY errors DESC, user_id LIMIT 10"""

DATABASE_PROBLEMS_SQL = ENTRIES_CTE + f"""
SELECT 'Database' AS component, message, count(*) AS occurrence_count, avg(response_time) AS avg_time_ms,
       max(response_time) AS max_time_ms
FROM entries WHERE component = 'Database' AND log_level IN ('ERROR', 'WARN') AND {WIN24}
GROUP BY message ORDER BY occurrence_count DESC, message LIMIT 20"""

_SCORE_INPUTS = f""",
l AS (SELECT count(*) AS total, count(*) FILTER (WHERE log_level = 'ERROR') AS errors FROM entries WHERE {WIN1}),
m AS (SELECT avg(cpu_usage)::DOUBLE AS cpu, avg(memory_usage)::DOUBLE AS mem, avg(disk_usage)::DOUBLE AS disk
      FROM metrics WHERE {MWIN1}),
s AS (SELECT *, CASE WHEN errors > 0 THEN errors / total ELSE 0 END AS r FROM l, m)
"""

HEALTH_SCORE_CAPPED_SQL = BOTH_CTE.rstrip() + _SCORE_INPUTS + f"""
SELECT coalesce(greatest(0, 100 - CASE WHEN cpu > 80 THEN 20 ELSE cpu / 4 END
                         - CASE WHEN mem > 80 THEN 20 ELSE mem / 4 END
                         - CASE WHEN disk > 90 THEN 30 ELSE disk / 3 END - 100 * r), 0)::DOUBLE AS health_score,
       cpu AS avg_cpu, mem AS avg_memory, disk AS avg_disk, errors AS error_count,
       {pct("errors", "total", 2)} AS error_rate_percent
FROM s"""

HEALTH_SCORE_LINEAR_SQL = BOTH_CTE.rstrip() + _SCORE_INPUTS + """,
v AS (SELECT CAST(round_even(coalesce(greatest(0, 100 - cpu / 2 - mem / 2 - 50 * r), 0), 0) AS INTEGER) AS health_score FROM s)
SELECT health_score, health_score || '/100' AS score_text FROM v"""

LOG_STATISTICS_SQL = ENTRIES_CTE + f""",
w AS (SELECT count(*) AS total_logs, count(*) FILTER (WHERE log_level = 'ERROR') AS e,
             count(*) FILTER (WHERE log_level = 'WARN') AS wn FROM entries WHERE {WIN24})
SELECT total_logs, CASE WHEN total_logs > 0 THEN e END AS errors, {pct("e", "total_logs", 1)} AS error_percent,
       CASE WHEN total_logs > 0 THEN wn END AS warnings, {pct("wn", "total_logs", 1)} AS warning_percent FROM w"""

TOP_ERRORS_SQL = ENTRIES_CTE + f""",
g AS (SELECT component, message, count(*) AS count FROM entries WHERE log_level = 'ERROR' AND {WIN24} GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY count DESC, component, message) AS INTEGER) AS rank, component,
       substr(message, 1, 60) AS error_message, count
FROM g ORDER BY count DESC, component, message LIMIT 5"""

PERFORMANCE_SUMMARY_SQL = ENTRIES_CTE + f"""
SELECT component, count(*) AS requests,
       CAST(round(CAST(sum(response_time) AS DECIMAL(38,0)) / count(*), 0) AS BIGINT) AS avg_ms,
       max(response_time) AS max_ms
FROM entries WHERE response_time IS NOT NULL AND {WIN24} GROUP BY component ORDER BY avg_ms DESC"""

HOST_ERROR_SUMMARY_SQL = ENTRIES_CTE + f"""
SELECT host, component, count(*) AS error_count, count(DISTINCT message) AS unique_errors,
       max(log_timestamp) AS last_error
FROM entries WHERE log_level = 'ERROR' AND {WIN24} GROUP BY host, component"""

HOST_HEALTH_SCORES_SQL = BOTH_CTE.rstrip() + f""",
l AS (SELECT host, count(*) AS total, count(*) FILTER (WHERE log_level = 'ERROR') AS errors
      FROM entries WHERE {WIN1} GROUP BY host),
m AS (SELECT host, avg(cpu_usage)::DOUBLE AS cpu, avg(memory_usage)::DOUBLE AS mem, avg(disk_usage)::DOUBLE AS disk
      FROM metrics WHERE {MWIN1} GROUP BY host),
s AS (SELECT coalesce(l.host, m.host) AS host, cpu, mem, disk, coalesce(errors, 0) AS errors, coalesce(total, 0) AS total,
             CASE WHEN coalesce(errors, 0) > 0 THEN errors / total ELSE 0 END AS r
      FROM l FULL OUTER JOIN m ON l.host = m.host)
SELECT host, coalesce(greatest(0, 100 - CASE WHEN cpu > 80 THEN 20 ELSE cpu / 4 END
                         - CASE WHEN mem > 80 THEN 20 ELSE mem / 4 END
                         - CASE WHEN disk > 90 THEN 30 ELSE disk / 3 END - 100 * r), 0)::DOUBLE AS health_score,
       cpu AS avg_cpu, mem AS avg_memory, disk AS avg_disk, CAST(errors AS BIGINT) AS error_count,
       {pct("errors", "total", 2)} AS error_rate_percent
FROM s"""

ERRORS_VS_CPU_HOURLY_SQL = BOTH_CTE.rstrip() + """,
l AS (SELECT host, date_trunc('hour', log_timestamp) AS hour, count(*) AS log_rows,
             count(*) FILTER (WHERE log_level = 'ERROR') AS errors FROM entries GROUP BY ALL),
m AS (SELECT host, date_trunc('hour', metric_timestamp) AS hour, count(*) AS samples,
             avg(cpu_usage)::DOUBLE AS avg_cpu, max(cpu_usage) AS max_cpu FROM metrics GROUP BY ALL)
SELECT coalesce(l.host, m.host) AS host, coalesce(l.hour, m.hour) AS hour, coalesce(log_rows, 0) AS log_rows,
       coalesce(errors, 0) AS errors, coalesce(samples, 0) AS samples, avg_cpu, max_cpu
FROM l FULL OUTER JOIN m ON l.host = m.host AND l.hour = m.hour"""

DAILY_COMPONENT_ERROR_TREND_SQL = ENTRIES_CTE + f""",
d AS (SELECT CAST(log_timestamp AS DATE) AS day, component, count(*) AS entries,
             count(*) FILTER (WHERE log_level = 'ERROR') AS errors FROM entries GROUP BY ALL),
r AS (SELECT *, {pct("errors", "entries", 2)} AS error_rate_percent FROM d)
SELECT *, error_rate_percent - lag(error_rate_percent) OVER (PARTITION BY component ORDER BY day) AS change_points FROM r"""

HOURLY_LEVEL_COUNTS_SQL = ENTRIES_CTE + """
SELECT date_trunc('hour', log_timestamp) AS hour, log_level, count(*) AS entries, count(DISTINCT host) AS hosts
FROM entries GROUP BY ALL"""

DISTINCT_MESSAGES_DAILY_SQL = ENTRIES_CTE + """
SELECT CAST(log_timestamp AS DATE) AS day, component, log_level, count(*) AS entries,
       count(DISTINCT message) AS distinct_messages FROM entries GROUP BY ALL"""

RESPONSE_TIME_PERCENTILES_SQL = ENTRIES_CTE + """
SELECT CAST(log_timestamp AS DATE) AS day, component, count(*) AS requests,
       quantile_cont(response_time, 0.5) AS p50, quantile_cont(response_time, 0.95) AS p95,
       quantile_cont(response_time, 0.99) AS p99, max(response_time) AS max_ms
FROM entries WHERE response_time IS NOT NULL GROUP BY ALL"""

SLOW_REQUESTS_HOURLY_SQL = ENTRIES_CTE + f"""
SELECT date_trunc('hour', log_timestamp) AS hour, component, count(*) AS requests,
       count(*) FILTER (WHERE response_time > 3000) AS slow,
       {pct("count(*) FILTER (WHERE response_time > 3000)", "count(*)", 2)} AS slow_percent,
       max(response_time) AS max_response_ms
FROM entries WHERE response_time IS NOT NULL GROUP BY ALL"""

ERROR_CODE_COUNTS_SQL = ENTRIES_CTE + """
SELECT component, log_level, error_code, count(*) AS entries, min(log_timestamp) AS first_seen,
       max(log_timestamp) AS last_seen FROM entries WHERE error_code IS NOT NULL GROUP BY ALL"""

AUTH_FAILURES_BY_USER_SQL = ENTRIES_CTE + """
SELECT user_id, count(*) AS failures, min(log_timestamp) AS first_failure, max(log_timestamp) AS last_failure,
       count(DISTINCT CAST(log_timestamp AS DATE)) AS days
FROM entries WHERE component = 'Auth' AND log_level = 'ERROR' AND user_id IS NOT NULL
  AND (contains(lower(message), 'failed') OR contains(lower(message), 'invalid'))
GROUP BY user_id"""

USER_ACTIVITY_SUMMARY_SQL = ENTRIES_CTE + f""",
u AS (SELECT user_id, count(*) AS total_actions, count(*) FILTER (WHERE log_level = 'ERROR') AS errors,
             count(DISTINCT component) AS components, min(log_timestamp) AS first_seen, max(log_timestamp) AS last_seen
      FROM entries WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, total_actions, errors, {pct("errors", "total_actions", 2)} AS error_rate_percent, components,
       first_seen, last_seen FROM u"""

EVENT_TIME_DISORDER_SQL = ENTRIES_CTE + """,
p AS (SELECT file_path, host, log_timestamp,
             max(log_timestamp) OVER (PARTITION BY file_path ORDER BY byte_offset
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM entries)
SELECT file_path, max(host) AS host, count(*) AS entries,
       count(*) FILTER (WHERE log_timestamp < prior) AS out_of_order,
       CAST(coalesce(max(CASE WHEN log_timestamp < prior THEN date_diff('second', log_timestamp, prior) END), 0) AS BIGINT)
         AS worst_lag_seconds
FROM p GROUP BY file_path"""

LATE_ARRIVALS_SQL = ENTRIES_CTE + """,
d AS (SELECT host, CAST(read_at AS DATE) AS day,
             CAST(floor(epoch_us(read_at) / 1e6 - epoch_us(log_timestamp) / 1e6) AS BIGINT) AS delay FROM entries)
SELECT host, day, count(*) AS entries, count(*) FILTER (WHERE delay > 120) AS late,
       count(*) FILTER (WHERE delay < 0) AS ahead, max(delay) AS max_delay_seconds FROM d GROUP BY ALL"""

REDELIVERED_LINES_SQL = """
WITH pos AS (
  SELECT file_path, byte_offset, count(*) AS n, count(DISTINCT read_at) AS distinct_rows, max(host) AS host
  FROM log_lines GROUP BY ALL
)
SELECT file_path, max(host) AS host, count(*) AS positions, count(*) FILTER (WHERE n > 1) AS redelivered_positions,
       CAST(sum(n) - count(*) AS BIGINT) AS extra_rows, CAST(sum(n) - sum(distinct_rows) AS BIGINT) AS exact_repeats
FROM pos GROUP BY file_path HAVING count(*) FILTER (WHERE n > 1) > 0"""

HOST_LOG_THROUGHPUT_SQL = """
WITH load AS (
  SELECT host, date_trunc('hour', read_at) AS hour, count(*) AS deliveries,
         CAST(sum(octet_length(encode(value)) + 1) AS BIGINT) AS bytes, count(DISTINCT file_path) AS files
  FROM log_lines GROUP BY ALL
),
firsts AS (SELECT file_path, byte_offset, arg_min(host, read_at) AS host, min(read_at) AS first FROM log_lines GROUP BY ALL),
new AS (SELECT host, date_trunc('hour', first) AS hour, count(*) AS positions FROM firsts GROUP BY ALL)
SELECT host, hour, deliveries, coalesce(positions, 0) AS positions, bytes, files
FROM load LEFT JOIN new USING (host, hour)"""

INGEST_METRICS_SQL = METRICS_CTE + "SELECT * FROM metrics"
METRIC_REJECTS_SQL = METRICS_CTE + (
    "SELECT host, sampled_at, cpu_line, mem_line, df_line, ps_lines, uptime_line, reason FROM reasons "
    "WHERE reason IS NOT NULL"
)

HOURLY_RESOURCES_SQL = METRICS_CTE + f"""
SELECT date_trunc('hour', metric_timestamp) AS hour, avg(cpu_usage)::DOUBLE AS avg_cpu, max(cpu_usage) AS max_cpu,
       avg(memory_usage)::DOUBLE AS avg_memory, max(memory_usage) AS max_memory, avg(disk_usage)::DOUBLE AS avg_disk
FROM metrics WHERE {MWIN24} GROUP BY 1 ORDER BY 1 DESC"""

RESOURCE_SUMMARY_SQL = METRICS_CTE + f"""
SELECT CAST(round(CAST(sum(cpu_usage) AS DECIMAL(38,2)) / count(cpu_usage), 1) AS DOUBLE) AS cpu_avg,
       CAST(max(cpu_usage) AS DOUBLE) AS cpu_max,
       CAST(round(CAST(sum(memory_usage) AS DECIMAL(38,2)) / count(memory_usage), 1) AS DOUBLE) AS memory_avg,
       CAST(max(memory_usage) AS DOUBLE) AS memory_max,
       CAST(round(CAST(sum(disk_usage) AS DECIMAL(38,2)) / count(disk_usage), 1) AS DOUBLE) AS disk_avg,
       CAST(max(disk_usage) AS DOUBLE) AS disk_max
FROM metrics WHERE {MWIN24}"""

RESOURCE_ALERTS_SQL = METRICS_CTE + """,
long AS (
  SELECT host, CAST(metric_timestamp AS DATE) AS day, 'cpu' AS metric, cpu_usage AS value FROM metrics
  UNION ALL SELECT host, CAST(metric_timestamp AS DATE), 'memory', memory_usage FROM metrics
  UNION ALL SELECT host, CAST(metric_timestamp AS DATE), 'disk', disk_usage FROM metrics
),
a AS (
  SELECT host, l.metric, day, count(*) AS samples, count(*) FILTER (WHERE value > warning_pct) AS over_warning,
         count(*) FILTER (WHERE value > critical_pct) AS over_critical, max(value) AS peak
  FROM long l JOIN alert_thresholds t ON l.metric = t.metric GROUP BY ALL
)
SELECT host, metric, day,
       CASE metric WHEN 'cpu' THEN 'High CPU Usage' WHEN 'memory' THEN 'High Memory Usage' ELSE 'High Disk Usage' END
         AS issue_type,
       CASE WHEN over_critical >= 1 THEN 'CRITICAL' ELSE 'MEDIUM' END AS severity,
       samples, over_warning, over_critical, peak
FROM a WHERE over_warning >= 1"""

HOST_HOURLY_RESOURCES_SQL = METRICS_CTE + """
SELECT host, date_trunc('hour', metric_timestamp) AS hour, count(*) AS samples, avg(cpu_usage)::DOUBLE AS avg_cpu,
       max(cpu_usage) AS max_cpu, avg(memory_usage)::DOUBLE AS avg_memory, max(memory_usage) AS max_memory,
       avg(disk_usage)::DOUBLE AS avg_disk, max(load_average) AS max_load
FROM metrics GROUP BY ALL"""

_SEV = "CASE severity WHEN 'CRITICAL' THEN 1 WHEN 'HIGH' THEN 2 WHEN 'MEDIUM' THEN 3 ELSE 4 END"

ACTIVE_ISSUES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_SEV}, last_seen DESC, id) AS INTEGER) AS position, id, issue_type,
       severity, component, occurrence_count, first_seen, last_seen,
       date_diff('second', last_seen, {AS_OF}) AS time_since_last_occurrence
FROM issues WHERE resolved = false ORDER BY position"""

LATEST_OPEN_ISSUE_PER_KEY_SQL = """
SELECT issue_type, component, arg_max(id, (last_seen, id)) AS id, max(last_seen) AS last_seen, count(*) AS open_rows
FROM issues WHERE resolved = false GROUP BY issue_type, component"""

OPEN_ISSUE_COUNT_SQL = """
SELECT count(*) FILTER (WHERE resolved = false) AS open_issues,
       count(*) FILTER (WHERE resolved = false) = 0 AS no_active_issues FROM issues"""

OPEN_ISSUE_LIST_SQL = f"""
SELECT id, '  [' || severity || '] ' || issue_type AS issue, component, occurrence_count AS count,
       strftime(last_seen, '%H:%M') AS last_seen_hhmm, {_SEV} AS severity_rank
FROM issues WHERE resolved = false"""

OPEN_ISSUES_BY_SEVERITY_SQL = """
SELECT severity, count(*) AS issues, sum(occurrence_count) AS occurrences, min(first_seen) AS oldest_first_seen,
       max(last_seen) AS latest_last_seen FROM issues WHERE resolved = false GROUP BY severity"""

ISSUE_RESOLUTION_TIMES_SQL = """
WITH c AS (SELECT issue_type, resolved_by,
                  CAST(floor((epoch_us(resolved_at) - epoch_us(first_seen)) / 1e6) AS BIGINT) AS s
           FROM issues WHERE resolved = true AND resolved_at IS NOT NULL)
SELECT issue_type, count(*) AS resolved_issues, avg(s) AS avg_open_seconds, max(s) AS max_open_seconds,
       count(DISTINCT resolved_by) AS resolvers FROM c GROUP BY issue_type"""

FOLD_ISSUES_SQL = DETECTIONS_CTE + """,
f AS (
  SELECT issue_type, component, min(detected_at) AS first_seen, max(detected_at) AS last_seen,
         CAST(sum(occurrence_count) AS BIGINT) AS occurrence_count, arg_max(severity, detected_at) AS severity,
         arg_max(description, detected_at) AS description FROM detections GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY first_seen, issue_type, component) AS id, issue_type, severity, description,
       component, first_seen, last_seen, occurrence_count, false AS resolved, CAST(NULL AS TIMESTAMP) AS resolved_at,
       CAST(NULL AS VARCHAR) AS resolved_by, CAST(NULL AS VARCHAR) AS notes FROM f"""

DETECTION_TIMELINE_SQL = DETECTIONS_CTE + """
SELECT issue_type, component, count(DISTINCT batch_day) AS days_fired, min(batch_day) AS first_day,
       max(batch_day) AS last_day, CAST(sum(occurrence_count) AS BIGINT) AS total_occurrences,
       ['CRITICAL', 'HIGH', 'MEDIUM', 'LOW'][min(list_position(['CRITICAL', 'HIGH', 'MEDIUM', 'LOW'], severity))]
         AS worst_severity
FROM detections GROUP BY ALL"""

DAILY_HEALTH_REPORTS_SQL = DETECTIONS_CTE.rstrip() + "," + _METRICS + """,
l AS (SELECT CAST(log_timestamp AS DATE) AS report_date, count(*) AS total_log_entries,
             count(*) FILTER (WHERE log_level = 'ERROR') AS total_errors,
             count(*) FILTER (WHERE log_level = 'WARN') AS total_warnings,
             CAST(round(CAST(sum(response_time) AS DECIMAL(38,0)) / count(response_time), 0) AS INTEGER) AS avg_response_time,
             max(response_time) AS max_response_time FROM entries GROUP BY 1),
m AS (SELECT CAST(metric_timestamp AS DATE) AS report_date,
             CAST(round(CAST(sum(cpu_usage) AS DECIMAL(38,2)) / count(*), 2) AS DOUBLE) AS avg_cpu_usage,
             max(cpu_usage) AS max_cpu_usage,
             CAST(round(CAST(sum(memory_usage) AS DECIMAL(38,2)) / count(*), 2) AS DOUBLE) AS avg_memory_usage,
             max(memory_usage) AS max_memory_usage,
             avg(cpu_usage)::DOUBLE AS cpu, avg(memory_usage)::DOUBLE AS mem FROM metrics GROUP BY 1),
d AS (SELECT batch_day AS report_date, count(*) FILTER (WHERE severity = 'CRITICAL') AS c,
             count(*) FILTER (WHERE severity = 'HIGH') AS h FROM detections GROUP BY 1),
j AS (SELECT coalesce(l.report_date, m.report_date) AS report_date, * EXCLUDE (report_date)
      FROM l FULL OUTER JOIN m ON l.report_date = m.report_date)
SELECT j.report_date, coalesce(total_log_entries, 0) AS total_log_entries, coalesce(total_errors, 0) AS total_errors,
       coalesce(total_warnings, 0) AS total_warnings, avg_cpu_usage, max_cpu_usage, avg_memory_usage, max_memory_usage,
       avg_response_time, max_response_time, coalesce(c, 0) AS critical_issues_count, coalesce(h, 0) AS high_issues_count,
       CAST(round_even(coalesce(greatest(0, 100 - cpu / 2 - mem / 2
            - 50 * CASE WHEN coalesce(total_errors, 0) > 0 THEN total_errors / total_log_entries ELSE 0 END), 0), 0)
            AS INTEGER) AS system_health_score
FROM j LEFT JOIN d ON j.report_date = d.report_date"""

APPLY_RETENTION_SQL = ENTRIES_CTE + f"""
SELECT * FROM entries WHERE CAST(log_timestamp AS DATE) >= CAST({AS_OF} AS DATE) - INTERVAL 7 DAY"""

TAIL_PROGRESS_SQL = f"""
SELECT file_path, max(host) AS host, count(DISTINCT byte_offset) AS lines_read,
       CAST(max(byte_offset) + arg_max(octet_length(encode(value)), byte_offset) + 1 AS BIGINT) AS end_position,
       max(read_at) AS last_read
FROM log_lines WHERE {APP_FILTER} GROUP BY file_path"""

STREAM_HOURLY_ERROR_RATE_SQL = ENTRIES_CTE + f"""
SELECT date_trunc('hour', log_timestamp) AS hour, count(*) AS total_logs,
       count(*) FILTER (WHERE log_level = 'ERROR') AS errors,
       {pct("count(*) FILTER (WHERE log_level = 'ERROR')", "count(*)", 2)} AS error_rate_percent
FROM entries GROUP BY 1"""

STREAM_ERROR_SUMMARY_SQL = ENTRIES_CTE + """
SELECT CAST(log_timestamp AS DATE) AS day, component, count(*) AS error_count,
       count(DISTINCT message) AS unique_errors, max(log_timestamp) AS last_error
FROM entries WHERE log_level = 'ERROR' GROUP BY ALL"""

HOST_SILENCE_SQL = """
WITH m AS (SELECT DISTINCT host, date_trunc('minute', read_at) AS minute FROM log_lines),
g AS (SELECT host, lag(minute) OVER (PARTITION BY host ORDER BY minute) AS last, minute AS heard_again FROM m)
SELECT host, last + INTERVAL 1 MINUTE AS silent_from, heard_again,
       CAST(date_diff('minute', last, heard_again) - 1 AS BIGINT) AS silent_minutes
FROM g WHERE date_diff('minute', last, heard_again) - 1 >= 15"""

COMPONENT_LATENCY_REGRESSIONS_SQL = ENTRIES_CTE + """,
daily AS (
  SELECT CAST(log_timestamp AS DATE) AS day, component, count(*) AS requests,
         quantile_cont(response_time, 0.95) AS p95_ms
  FROM entries WHERE response_time IS NOT NULL GROUP BY ALL
),
b AS (
  SELECT *, quantile_cont(p95_ms, 0.5) OVER (PARTITION BY component ORDER BY day
            RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS baseline_p95_ms
  FROM daily
)
SELECT day, component, requests, p95_ms, baseline_p95_ms,
       CASE WHEN baseline_p95_ms <> 0 THEN p95_ms / baseline_p95_ms END AS ratio,
       coalesce(CASE WHEN baseline_p95_ms <> 0 THEN p95_ms / baseline_p95_ms END > 1.5, false) AS regression
FROM b"""

USER_SESSIONS_SQL = ENTRIES_CTE + """,
u AS (SELECT user_id, log_timestamp, log_level, component FROM entries WHERE user_id IS NOT NULL),
g AS (
  SELECT *, CASE WHEN lag(log_timestamp) OVER w IS NULL
                   OR log_timestamp - lag(log_timestamp) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
  FROM u WINDOW w AS (PARTITION BY user_id ORDER BY log_timestamp)
),
s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY log_timestamp, new DESC ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT user_id, min(log_timestamp) AS session_start, max(log_timestamp) AS session_end, count(*) AS entries,
       count(*) FILTER (WHERE log_level = 'ERROR') AS errors, count(DISTINCT component) AS components
FROM s GROUP BY user_id, session"""

ERROR_BURSTS_SQL = ENTRIES_CTE + """,
c AS (
  SELECT component, date_trunc('minute', log_timestamp) - (minute(log_timestamp) % 5) * INTERVAL 1 MINUTE AS bucket,
         count(*) FILTER (WHERE log_level = 'ERROR') AS errors
  FROM entries GROUP BY ALL
),
m AS (SELECT component, quantile_cont(errors, 0.5) AS median_errors FROM c GROUP BY component),
h AS (
  SELECT c.*, median_errors,
         CAST(epoch(bucket) // 300 AS BIGINT) - row_number() OVER (PARTITION BY c.component ORDER BY bucket) AS run
  FROM c JOIN m USING (component) WHERE errors > greatest(3 * median_errors, 3 - 1e-9)
)
SELECT component, min(bucket) AS burst_start, max(bucket) + INTERVAL 5 MINUTE AS burst_end, count(*) AS buckets,
       CAST(sum(errors) AS BIGINT) AS errors, max(median_errors) AS median_errors
FROM h GROUP BY component, run"""

# Query name -> statement.
ERROR_PATTERNS_SQL = ENTRIES_CTE + f"""
SELECT component, regexp_replace(message, '[A-Za-z]*[0-9][A-Za-z0-9]*', '#', 'g') AS pattern, count(*) AS errors,
       count(DISTINCT host) AS hosts, count(DISTINCT user_id) AS users, min(log_timestamp) AS first_seen,
       max(log_timestamp) AS last_seen, count(*) FILTER (WHERE {WIN24}) AS last_day_errors,
       min(log_timestamp) > {AS_OF} - INTERVAL 24 HOUR AS is_new
FROM entries WHERE log_level = 'ERROR' GROUP BY ALL"""

RELEASE_ERROR_RATES_SQL = ENTRIES_CTE + f""",
running AS (
  SELECT e.*, (SELECT arg_max(version, (deployed_at, deployment_id)) FROM deployments d
               WHERE d.host = e.host AND d.component = e.component AND d.deployed_at <= e.log_timestamp) AS version
  FROM entries e
)
SELECT component, version, count(*) AS entries, count(*) FILTER (WHERE log_level = 'ERROR') AS errors,
       {pct("count(*) FILTER (WHERE log_level = 'ERROR')", "count(*)", 2)} AS error_rate_percent,
       avg(response_time) AS avg_response_ms, count(DISTINCT host) AS hosts
FROM running GROUP BY ALL"""

ERROR_CASCADES_SQL = ENTRIES_CTE + """,
e AS (SELECT host, component, log_timestamp AS t, CAST(log_timestamp AS DATE) AS day, file_path, byte_offset
      FROM entries WHERE log_level = 'ERROR'),
f AS (
  SELECT a.host, a.day, a.component, b.component AS next_component, a.t, date_diff('second', a.t, min(b.t)) AS lag
  FROM e a JOIN e b ON a.host = b.host AND a.component <> b.component
   AND b.t BETWEEN a.t + INTERVAL 1 SECOND AND a.t + INTERVAL 60 SECOND
  GROUP BY a.host, a.day, a.component, b.component, a.t, a.file_path, a.byte_offset
)
SELECT host, day, component, next_component,
       (SELECT count(*) FROM e WHERE e.host = f.host AND e.day = f.day AND e.component = f.component) AS errors,
       count(*) AS followed, avg(lag) AS avg_lag_seconds, min(t) AS first_followed, max(t) AS last_followed
FROM f GROUP BY ALL"""

DISK_FULL_FORECAST_SQL = METRICS_CTE + f""",
p AS (SELECT *, CAST(disk_usage AS DOUBLE) AS y, date_diff('second', {AS_OF}, metric_timestamp) / 86400.0 AS x FROM metrics),
l AS (
  SELECT host, count(*) AS samples, arg_max(disk_usage, (metric_timestamp, disk_usage)) AS latest_disk_usage,
         CASE WHEN min(x) = max(x) THEN NULL WHEN min(y) = max(y) THEN 0 ELSE regr_slope(y, x) END AS growth_per_day,
         avg(y) AS my, avg(x) AS mx
  FROM p GROUP BY host
)
SELECT host, samples, latest_disk_usage, growth_per_day,
       CASE WHEN growth_per_day > 0 THEN (100 - my) / growth_per_day + mx END AS days_to_full
FROM l"""

PROBE_GAPS_SQL = """
WITH a AS (SELECT DISTINCT host, received_at FROM probe_checkins),
g AS (SELECT host, lag(received_at) OVER (PARTITION BY host ORDER BY received_at) AS gap_start, received_at AS gap_end FROM a)
SELECT g.host, gap_start, gap_end, epoch(gap_end - gap_start) AS gap_seconds,
       count(DISTINCT (file_path, byte_offset)) FILTER (WHERE file_path IS NOT NULL) AS log_lines_read,
       max(read_at) AS last_log_read
FROM g LEFT JOIN log_lines l ON l.host = g.host AND read_at > gap_start AND read_at < gap_end
WHERE gap_end - gap_start > INTERVAL 180 SECOND GROUP BY ALL"""

ISSUE_EVIDENCE_SQL = DETECTIONS_CTE + """,
ev AS (
  SELECT CAST(log_timestamp AS DATE) AS batch_day, unnest(list_filter([
      CASE WHEN log_level = 'ERROR' THEN {'t': 'High Error Rate', 'c': component} END,
      CASE WHEN log_level = 'ERROR' AND component = 'Database' AND contains(lower(message), 'timeout')
           THEN {'t': 'Database Timeout', 'c': 'Database'} END,
      CASE WHEN response_time > 3000 THEN {'t': 'Slow Response Time', 'c': 'API'} END,
      CASE WHEN log_level = 'ERROR' AND component = 'Auth'
                AND (contains(lower(message), 'failed') OR contains(lower(message), 'invalid'))
           THEN {'t': 'Authentication Failures', 'c': 'Auth'} END], lambda x: x IS NOT NULL)) AS i,
    host, user_id, component AS source, log_timestamp
  FROM entries
),
h AS (SELECT batch_day, i, host, count(*) AS n FROM ev GROUP BY ALL),
s AS (SELECT batch_day, i, source, count(*) AS n FROM ev GROUP BY ALL),
th AS (SELECT * FROM h QUALIFY row_number() OVER (PARTITION BY batch_day, i ORDER BY n DESC, host) = 1),
ts AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY batch_day, i ORDER BY n DESC, source) = 1),
totals AS (SELECT batch_day, i, count(DISTINCT host) AS hosts, count(DISTINCT user_id) AS users,
                  min(log_timestamp) AS first_entry, max(log_timestamp) AS last_entry FROM ev GROUP BY ALL)
SELECT d.batch_day, d.issue_type, d.component, d.severity, d.occurrence_count, hosts, users, first_entry, last_entry,
       th.host AS top_host, th.n AS top_host_entries, ts.source AS top_component
FROM detections d JOIN totals ON totals.batch_day = d.batch_day AND totals.i = {'t': d.issue_type, 'c': d.component}
JOIN th ON th.batch_day = totals.batch_day AND th.i = totals.i
JOIN ts ON ts.batch_day = totals.batch_day AND ts.i = totals.i"""

DAILY_REPORT_REVISIONS_SQL = ENTRIES_CTE + """,
firsts_in AS (
  SELECT CAST(read_at AS DATE) AS run_date, CAST(log_timestamp AS DATE) AS report_date, log_level, response_time FROM entries
),
runs AS (SELECT run_date, report_date, count(*) AS added_entries FROM firsts_in GROUP BY ALL)
SELECT r.run_date, r.report_date,
       (SELECT count(*) FROM runs q WHERE q.report_date = r.report_date AND q.run_date <= r.run_date) AS revision,
       added_entries, count(*) AS total_log_entries, count(*) FILTER (WHERE log_level = 'ERROR') AS total_errors,
       count(*) FILTER (WHERE log_level = 'WARN') AS total_warnings,
       CAST(round(avg(response_time)) AS INTEGER) AS avg_response_time, max(response_time) AS max_response_time
FROM runs r JOIN firsts_in f ON f.report_date = r.report_date AND f.run_date <= r.run_date
GROUP BY r.run_date, r.report_date, added_entries"""

WEEKLY_RESPONSE_PERCENTILES_SQL = ENTRIES_CTE + """,
timed AS (SELECT CAST(log_timestamp AS DATE) AS day, component, response_time FROM entries WHERE response_time IS NOT NULL),
dates AS (SELECT DISTINCT day AS report_date, component FROM timed)
SELECT report_date, d.component, count(*) AS requests, quantile_cont(response_time, 0.5) AS p50,
       quantile_cont(response_time, 0.95) AS p95, quantile_cont(response_time, 0.99) AS p99, max(response_time) AS max_ms
FROM dates d JOIN timed t ON t.component = d.component AND t.day BETWEEN report_date - 6 AND report_date GROUP BY ALL"""

STACK_TRACES_SQL = "WITH" + FIRST_DELIVERIES + _parsed("firsts") + f""",
stripped AS (SELECT *, trim(value, '{_WS}') AS line, trim(bracket, '{_WS}') AS component FROM judged),
lines AS (
  SELECT *, reason IS NOT NULL AND (starts_with(line, 'at ') OR starts_with(line, '... ') OR starts_with(line, 'Caused by: ')) AS traced
  FROM stripped
),
before AS (
  SELECT *, lag(traced) OVER w AS was_traced,
         lag(CASE WHEN reason IS NULL THEN {{'o': byte_offset, 't': log_timestamp, 'l': log_level, 'c': component, 'm': message}} END) OVER w AS entry
  FROM lines WINDOW w AS (PARTITION BY file_path ORDER BY byte_offset)
),
runs AS (
  SELECT *, sum(CASE WHEN traced AND was_traced IS NOT TRUE THEN 1 ELSE 0 END) OVER (PARTITION BY file_path ORDER BY byte_offset) AS run
  FROM before
)
SELECT file_path, min(byte_offset) AS trace_offset, count(*) AS trace_lines, string_agg(line, chr(10) ORDER BY byte_offset) AS trace,
       substr(arg_max(line, byte_offset) FILTER (WHERE starts_with(line, 'Caused by: ')), 12) AS root_cause,
       min(CASE WHEN was_traced IS NOT TRUE THEN entry.o END) AS entry_offset, min(CASE WHEN was_traced IS NOT TRUE THEN entry.t END) AS log_timestamp,
       min(CASE WHEN was_traced IS NOT TRUE THEN entry.l END) AS log_level, min(CASE WHEN was_traced IS NOT TRUE THEN entry.c END) AS component,
       min(CASE WHEN was_traced IS NOT TRUE THEN entry.m END) AS message
FROM runs WHERE traced GROUP BY file_path, run"""

# Applied twice, as a match takes the character after the number with it.
_ERASED = "regexp_replace({0}, '(user_id[=:])0*4242($|[^0-9])', '\\1#\\2', 'g')"
ERASE_USER_SQL = ENTRIES_CTE + f""",
erased AS (SELECT * REPLACE ({_ERASED.format(_ERASED.format("message"))} AS message) FROM entries)
SELECT host, file_path, byte_offset, read_at, log_timestamp, log_level, component, message,
       TRY_CAST(NULLIF(regexp_extract(message, '([0-9]+)ms', 1), '') AS INTEGER) AS response_time,
       NULLIF(regexp_extract(message, '[0-9]{{3}}', 0), '') AS error_code, NULLIF(user_id, 4242) AS user_id
FROM erased"""

LOG_SEARCH_INDEX_SQL = "WITH" + FIRST_DELIVERIES + _parsed("firsts") + """,
texts AS (
  SELECT file_path, byte_offset,
         translate(CASE WHEN reason IS NULL THEN message ELSE value END, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM judged
),
terms AS (SELECT file_path, byte_offset, unnest(list_distinct(string_split_regex(text, '[^\\p{L}\\p{Nd}]+'))) AS term FROM texts)
SELECT term, file_path, count(*) AS lines, min(byte_offset) AS first_offset, max(byte_offset) AS last_offset
FROM terms WHERE term <> '' GROUP BY ALL"""

OVERLOAD_EPISODES_SQL = BOTH_CTE + """,
long AS (
  SELECT host, metric_timestamp AS moment, 'cpu' AS metric, cpu_usage AS value FROM metrics
  UNION ALL SELECT host, metric_timestamp, 'memory', memory_usage FROM metrics
  UNION ALL SELECT host, metric_timestamp, 'disk', disk_usage FROM metrics
),
marked AS (
  SELECT l.host, l.metric, moment, max(value) AS value, any_value(critical_pct) AS critical_pct, max(value) > any_value(warning_pct) AS above
  FROM long l JOIN alert_thresholds t ON l.metric = t.metric GROUP BY ALL
),
before AS (SELECT *, lag(above) OVER (PARTITION BY host, metric ORDER BY moment) AS was_above FROM marked),
starts AS (SELECT * FROM before WHERE above AND was_above IS NOT TRUE),
episodes AS (
  SELECT s.host, s.metric, s.moment AS started_at, (SELECT min(m.moment) FROM marked m WHERE m.host = s.host AND m.metric = s.metric AND m.moment > s.moment AND NOT m.above) AS ended_at
  FROM starts s
),
peaks AS (
  SELECT e.host, e.metric, started_at, ended_at, max(value) AS peak, any_value(critical_pct) AS critical_pct
  FROM episodes e JOIN marked m ON m.host = e.host AND m.metric = e.metric AND m.moment >= started_at AND (ended_at IS NULL OR m.moment < ended_at)
  GROUP BY ALL
)
SELECT p.host, metric, started_at, ended_at, peak, CASE WHEN peak > critical_pct THEN 'CRITICAL' ELSE 'MEDIUM' END AS severity,
       count(n.host) AS entries, count(n.host) FILTER (WHERE log_level = 'ERROR') AS errors
FROM peaks p LEFT JOIN entries n ON n.host = p.host AND log_timestamp >= started_at AND (ended_at IS NULL OR log_timestamp < ended_at)
GROUP BY ALL"""

RESOURCE_ANOMALIES_SQL = METRICS_CTE + """,
long AS (
  SELECT host, date_trunc('hour', metric_timestamp) AS hour, 'cpu' AS metric, cpu_usage AS value FROM metrics
  UNION ALL SELECT host, date_trunc('hour', metric_timestamp), 'memory', memory_usage FROM metrics
  UNION ALL SELECT host, date_trunc('hour', metric_timestamp), 'load', load_average FROM metrics
),
levels AS (SELECT host, metric, hour, CAST(max(value) AS DECIMAL(5,2)) AS level, CAST(max(value) * 100 AS BIGINT) AS h FROM long GROUP BY ALL),
pairs AS (
  SELECT a.host, a.metric, a.hour, a.level, a.h, b.h AS earlier FROM levels a JOIN levels b
  ON a.host = b.host AND a.metric = b.metric AND b.hour < a.hour AND b.hour >= a.hour - INTERVAL 7 DAY
),
usual AS (SELECT host, metric, hour, quantile_cont(earlier, 0.5) AS u FROM pairs GROUP BY ALL),
spread AS (
  SELECT p.host, p.metric, p.hour, level, any_value(h) AS h, u, quantile_cont(abs(earlier - u), 0.5) AS s, count(*) AS baseline_hours
  FROM pairs p JOIN usual USING (host, metric, hour) GROUP BY ALL
)
SELECT host, metric, hour, level, u / 100 AS usual, s / 100 AS spread, baseline_hours
FROM spread WHERE baseline_hours >= 24 AND s > 0 AND abs(h - u) > 5 * s"""

STORED_LOG_RANGES_SQL = """
WITH lines AS (
  SELECT file_path, byte_offset AS a, byte_offset + strlen(arg_min(value, read_at)) + 1 AS b, min(read_at) AS read_at
  FROM log_lines GROUP BY file_path, byte_offset
),
begins AS (
  SELECT *, coalesce(max(b) OVER (PARTITION BY file_path ORDER BY a ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) < a, true) AS begins FROM lines
),
runs AS (SELECT *, sum(begins::INT) OVER (PARTITION BY file_path ORDER BY a) AS run FROM begins),
ranges AS (
  SELECT file_path, min(a) AS range_start, max(b) AS range_end, count(*) AS lines, min(read_at) AS first_read, max(read_at) AS last_read
  FROM runs GROUP BY file_path, run
)
SELECT file_path, range_start, range_end, lines,
       range_start - lag(range_end, 1, 0) OVER (PARTITION BY file_path ORDER BY range_start) AS missing_before, first_read, last_read
FROM ranges"""


ORACLE_SQL: dict[str, str] = {
    "parse_logs": PARSE_LOGS_SQL,
    "parse_logs_untrimmed": PARSE_LOGS_UNTRIMMED_SQL,
    "ingest_logs": INGEST_LOGS_SQL,
    "stream_ingest_logs": INGEST_LOGS_SQL,
    "log_rejects": LOG_REJECTS_SQL,
    "scan_log_files": SCAN_LOG_FILES_SQL,
    "scan_latest_log_file": SCAN_LATEST_LOG_FILE_SQL,
    "resume_log_ingest": RESUME_LOG_INGEST_SQL,
    "stream_tail_files": TAIL_PROGRESS_SQL,
    "detect_error_rate": DETECT_ERROR_RATE_SQL,
    "detect_db_timeouts": DETECT_DB_TIMEOUTS_SQL,
    "detect_slow_responses": DETECT_SLOW_RESPONSES_SQL,
    "detect_auth_failures": DETECT_AUTH_FAILURES_SQL,
    "detect_issues": DETECT_ISSUES_SQL,
    "detect_issues_literal": DETECT_ISSUES_LITERAL_SQL,
    "detect_issues_live": DETECT_ISSUES_LIVE_SQL,
    "fold_issues": FOLD_ISSUES_SQL,
    "stream_issues": FOLD_ISSUES_SQL,
    "detection_timeline": DETECTION_TIMELINE_SQL,
    "active_issues": ACTIVE_ISSUES_SQL,
    "latest_open_issue_per_key": LATEST_OPEN_ISSUE_PER_KEY_SQL,
    "open_issue_count": OPEN_ISSUE_COUNT_SQL,
    "open_issue_list": OPEN_ISSUE_LIST_SQL,
    "open_issues_by_severity": OPEN_ISSUES_BY_SEVERITY_SQL,
    "issue_resolution_times": ISSUE_RESOLUTION_TIMES_SQL,
    "ingest_metrics": INGEST_METRICS_SQL,
    "stream_ingest_metrics": INGEST_METRICS_SQL,
    "metric_rejects": METRIC_REJECTS_SQL,
    "hourly_resources": HOURLY_RESOURCES_SQL,
    "resource_summary": RESOURCE_SUMMARY_SQL,
    "resource_alerts": RESOURCE_ALERTS_SQL,
    "stream_resource_alerts": RESOURCE_ALERTS_SQL,
    "host_hourly_resources": HOST_HOURLY_RESOURCES_SQL,
    "error_summary": ERROR_SUMMARY_SQL,
    "slowest_components": SLOWEST_COMPONENTS_SQL,
    "hourly_error_rate": HOURLY_ERROR_RATE_SQL,
    "top_error_users": TOP_ERROR_USERS_SQL,
    "database_problems": DATABASE_PROBLEMS_SQL,
    "health_score_capped": HEALTH_SCORE_CAPPED_SQL,
    "health_score_linear": HEALTH_SCORE_LINEAR_SQL,
    "log_statistics": LOG_STATISTICS_SQL,
    "top_errors": TOP_ERRORS_SQL,
    "performance_summary": PERFORMANCE_SUMMARY_SQL,
    "host_error_summary": HOST_ERROR_SUMMARY_SQL,
    "host_health_scores": HOST_HEALTH_SCORES_SQL,
    "errors_vs_cpu_hourly": ERRORS_VS_CPU_HOURLY_SQL,
    "daily_component_error_trend": DAILY_COMPONENT_ERROR_TREND_SQL,
    "hourly_level_counts": HOURLY_LEVEL_COUNTS_SQL,
    "distinct_messages_daily": DISTINCT_MESSAGES_DAILY_SQL,
    "response_time_percentiles": RESPONSE_TIME_PERCENTILES_SQL,
    "slow_requests_hourly": SLOW_REQUESTS_HOURLY_SQL,
    "error_code_counts": ERROR_CODE_COUNTS_SQL,
    "auth_failures_by_user": AUTH_FAILURES_BY_USER_SQL,
    "user_activity_summary": USER_ACTIVITY_SUMMARY_SQL,
    "event_time_disorder": EVENT_TIME_DISORDER_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "redelivered_lines": REDELIVERED_LINES_SQL,
    "host_log_throughput": HOST_LOG_THROUGHPUT_SQL,
    "daily_health_reports": DAILY_HEALTH_REPORTS_SQL,
    "apply_retention": APPLY_RETENTION_SQL,
    "stream_hourly_error_rate": STREAM_HOURLY_ERROR_RATE_SQL,
    "stream_error_summary": STREAM_ERROR_SUMMARY_SQL,
    "host_silence": HOST_SILENCE_SQL,
    "component_latency_regressions": COMPONENT_LATENCY_REGRESSIONS_SQL,
    "user_sessions": USER_SESSIONS_SQL,
    "error_bursts": ERROR_BURSTS_SQL,
    "error_patterns": ERROR_PATTERNS_SQL,
    "release_error_rates": RELEASE_ERROR_RATES_SQL,
    "error_cascades": ERROR_CASCADES_SQL,
    "disk_full_forecast": DISK_FULL_FORECAST_SQL,
    "probe_gaps": PROBE_GAPS_SQL,
    "issue_evidence": ISSUE_EVIDENCE_SQL,
    "daily_report_revisions": DAILY_REPORT_REVISIONS_SQL,
    "weekly_response_percentiles": WEEKLY_RESPONSE_PERCENTILES_SQL,
    "stack_traces": STACK_TRACES_SQL,
    "erase_user": ERASE_USER_SQL,
    "log_search_index": LOG_SEARCH_INDEX_SQL,
    "overload_episodes": OVERLOAD_EPISODES_SQL,
    "resource_anomalies": RESOURCE_ANOMALIES_SQL,
}
