"""Health report sections and their assembly into one text report.

Sections: resource summary (24 h), log statistics (24 h), open issues (count
and list), top error messages (24 h), performance summary (24 h) and the
linear health score (last hour). Each section is a typed DataFrame;
:func:`health_report` renders all of them into ``(section, position, line)``
text rows with one ``as_of`` for every section.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.functions.numeric import percent
from fleetlog.operators import analytics, issues as issue_ops

TS = "log_timestamp"


def resource_summary(metrics: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Mean and peak CPU, memory and disk, rounded to 1 decimal half up."""
    win = analytics.in_window(metrics, as_of, hours, "metric_timestamp")
    aggs = []
    for col, name in [("cpu_usage", "cpu"), ("memory_usage", "memory"), ("disk_usage", "disk")]:
        aggs.append(F.round(analytics.exact_mean(col), 1).cast("double").alias(f"{name}_avg"))
        aggs.append(F.round(F.max(col), 1).cast("double").alias(f"{name}_max"))
    return win.agg(*aggs)


def log_statistics(entries: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Entries, errors and warnings with percentages to 1 decimal; with no
    entries the total is 0 and the rest NULL."""
    win = analytics.in_window(entries, as_of, hours)
    counted = win.agg(
        F.count(F.lit(1)).alias("total_logs"),
        F.count_if(F.col("log_level") == "ERROR").alias("_errors"),
        F.count_if(F.col("log_level") == "WARN").alias("_warnings"),
    )
    any_rows = F.col("total_logs") > 0
    errors = F.when(any_rows, F.col("_errors"))
    warnings = F.when(any_rows, F.col("_warnings"))
    return counted.select(
        "total_logs",
        errors.alias("errors"),
        percent(errors, F.col("total_logs"), 1).alias("error_percent"),
        warnings.alias("warnings"),
        percent(warnings, F.col("total_logs"), 1).alias("warning_percent"),
    )


def top_errors(entries: DataFrame, as_of, hours: int = 24, k: int = 5, width: int = 60) -> DataFrame:
    """The ``k`` most frequent (component, full message) error groups, ranked,
    with the message shown cut to ``width`` characters."""
    errs = analytics.in_window(entries, as_of, hours).filter(F.col("log_level") == "ERROR")
    top = (
        errs.groupBy("component", "message")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), "component", "message")
        .limit(k)
    )
    # At most k rows remain, so this window is bounded.
    rank = F.row_number().over(Window.orderBy(F.desc("count"), "component", "message"))
    return top.select(
        rank.alias("rank"), "component", F.substring("message", 1, width).alias("error_message"), "count"
    )


def performance_summary(entries: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Requests, mean (rounded half up to whole ms) and maximum per component."""
    timed = analytics.in_window(entries, as_of, hours).filter(F.col("response_time").isNotNull())
    mean = F.try_divide(F.sum("response_time").cast("decimal(38,0)"), F.count(F.lit(1)).cast("decimal(38,0)"))
    return (
        timed.groupBy("component")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.round(mean, 0).cast("bigint").alias("avg_ms"),
            F.max("response_time").alias("max_ms"),
        )
        .orderBy(F.desc("avg_ms"), "component")
    )


def _fmt(col: Column, decimals: int = 1) -> Column:
    return F.coalesce(F.format_number(col, decimals), F.lit("n/a"))


def health_report(entries: DataFrame, metrics: DataFrame, issues: DataFrame, as_of) -> DataFrame:
    """The six-section text report as ``(section, position, line)`` rows.

    Sections: 1 system resources, 2 log statistics, 3 active issues (the list,
    or a no-issues line), 4 top errors, 5 performance, 6 health score. Every
    section is a small aggregate; lines are assembled with ``unionByName``.
    """
    def lines(section: int, title: str, df: DataFrame, text: Column, order: list[Column]) -> DataFrame:
        pos = F.row_number().over(Window.orderBy(*order))
        return df.select(F.lit(section).alias("section"), F.lit(title).alias("title"), pos.alias("position"), text.alias("line"))

    res = resource_summary(metrics, as_of)
    res_lines = res.select(
        F.posexplode(
            F.array(
                F.concat(F.lit("CPU usage: avg "), _fmt(F.col("cpu_avg")), F.lit("%, max "), _fmt(F.col("cpu_max")), F.lit("%")),
                F.concat(F.lit("Memory usage: avg "), _fmt(F.col("memory_avg")), F.lit("%, max "), _fmt(F.col("memory_max")), F.lit("%")),
                F.concat(F.lit("Disk usage: avg "), _fmt(F.col("disk_avg")), F.lit("%, max "), _fmt(F.col("disk_max")), F.lit("%")),
            )
        ).alias("pos", "text")
    )
    stats = log_statistics(entries, as_of)
    stat_lines = stats.select(
        F.posexplode(
            F.array(
                F.concat(F.lit("Total log entries: "), F.col("total_logs").cast("string")),
                F.concat(F.lit("Errors: "), F.coalesce(F.col("errors").cast("string"), F.lit("0")), F.lit(" ("), _fmt(F.col("error_percent")), F.lit("%)")),
                F.concat(F.lit("Warnings: "), F.coalesce(F.col("warnings").cast("string"), F.lit("0")), F.lit(" ("), _fmt(F.col("warning_percent")), F.lit("%)")),
            )
        ).alias("pos", "text")
    )
    listed = issue_ops.open_issue_list(issues)
    count = issue_ops.open_issue_count(issues)
    issue_lines = listed.select(
        F.concat(
            F.col("issue"), F.lit(" | "), F.coalesce(F.col("component"), F.lit("-")), F.lit(" | count "),
            F.coalesce(F.col("count").cast("string"), F.lit("-")), F.lit(" | last seen "), F.col("last_seen_hhmm"),
        ).alias("text"),
        "severity_rank",
        "id",
    )
    none_line = count.filter(F.col("no_active_issues")).select(
        F.lit("No active issues").alias("text"), F.lit(0).alias("severity_rank"), F.lit(0).cast("bigint").alias("id")
    )
    top = top_errors(entries, as_of).select(
        F.concat(F.col("rank").cast("string"), F.lit(". ["), F.col("component"), F.lit("] "), F.col("error_message"),
                 F.lit(" ("), F.col("count").cast("string"), F.lit(")")).alias("text"),
        "rank",
    )
    perf = performance_summary(entries, as_of).select(
        F.concat(F.col("component"), F.lit(": "), F.col("requests").cast("string"), F.lit(" requests, avg "),
                 F.col("avg_ms").cast("string"), F.lit("ms, max "), F.col("max_ms").cast("string"), F.lit("ms")).alias("text"),
        "avg_ms",
        "component",
    )
    score = analytics.health_score_linear(entries, metrics, as_of).select(
        F.concat(F.lit("Health score: "), F.col("score_text")).alias("text")
    )
    parts = [
        lines(1, "SYSTEM RESOURCES (last 24 hours)", res_lines, F.col("text"), [F.col("pos")]),
        lines(2, "LOG STATISTICS (last 24 hours)", stat_lines, F.col("text"), [F.col("pos")]),
        lines(3, "ACTIVE ISSUES", issue_lines.unionByName(none_line), F.col("text"), [F.col("severity_rank"), F.col("id")]),
        lines(4, "TOP ERRORS (last 24 hours)", top, F.col("text"), [F.col("rank")]),
        lines(5, "PERFORMANCE (last 24 hours)", perf, F.col("text"), [F.desc("avg_ms"), F.col("component")]),
        lines(6, "HEALTH SCORE (last hour)", score, F.col("text"), [F.lit(0)]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("section", "position")
