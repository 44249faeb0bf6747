"""Daily rollup and retention.

The daily report joins three per-date aggregates (log counts and response
times, resource means and peaks, serious detections); each side has one row
per date before the full outer join, so the join shuffles only those rows.
Retention keeps the trailing days by date, which on a table partitioned by
event date prunes whole partitions.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.functions.time import as_of_literal, day_of
from fleetlog.operators import detect
from fleetlog.operators.analytics import exact_mean, error_share, linear_score


def daily_health_reports(entries: DataFrame, metrics: DataFrame, detections: DataFrame | None = None) -> DataFrame:
    """One row per date with entries or metrics.

    The log side and the detections both come from one aggregation of the
    entries per (day, component); without ``detections`` they are derived
    from it, so the entries are read and shuffled once.
    """
    counts = detect.daily_counts(entries)
    if detections is None:
        detections = detect.daily_detections_from_counts(counts)
    logs = counts.groupBy(F.col("batch_day").alias("report_date")).agg(
        F.sum("total").alias("total_log_entries"),
        F.sum("errors").alias("total_errors"),
        F.sum("warnings").alias("total_warnings"),
        F.round(
            F.try_divide(F.sum("rt_sum").cast("decimal(38,0)"), F.sum("rt_count").cast("decimal(38,0)")), 0
        ).cast("int").alias("avg_response_time"),
        F.max("rt_max").alias("max_response_time"),
    )
    res = metrics.groupBy(day_of(F.col("metric_timestamp")).alias("report_date")).agg(
        F.round(exact_mean("cpu_usage"), 2).cast("double").alias("avg_cpu_usage"),
        F.max("cpu_usage").alias("max_cpu_usage"),
        F.round(exact_mean("memory_usage"), 2).cast("double").alias("avg_memory_usage"),
        F.max("memory_usage").alias("max_memory_usage"),
        exact_mean("cpu_usage").cast("double").alias("_cpu"),
        exact_mean("memory_usage").cast("double").alias("_mem"),
    )
    serious = detections.groupBy(F.col("batch_day").alias("report_date")).agg(
        F.count_if(F.col("severity") == "CRITICAL").alias("_critical"),
        F.count_if(F.col("severity") == "HIGH").alias("_high"),
    )
    days = logs.join(res, "report_date", "full_outer").join(serious, "report_date", "left")
    errors = F.coalesce(F.col("total_errors"), F.lit(0))
    total = F.coalesce(F.col("total_log_entries"), F.lit(0))
    score = linear_score(F.col("_cpu"), F.col("_mem"), error_share(errors, total))
    return days.select(
        "report_date",
        total.cast("bigint").alias("total_log_entries"),
        errors.cast("bigint").alias("total_errors"),
        F.coalesce(F.col("total_warnings"), F.lit(0)).cast("bigint").alias("total_warnings"),
        "avg_cpu_usage",
        "max_cpu_usage",
        "avg_memory_usage",
        "max_memory_usage",
        "avg_response_time",
        "max_response_time",
        F.coalesce(F.col("_critical"), F.lit(0)).cast("bigint").alias("critical_issues_count"),
        F.coalesce(F.col("_high"), F.lit(0)).cast("bigint").alias("high_issues_count"),
        score.alias("system_health_score"),
    )


def report_revisions(entries: DataFrame, run_date: datetime.date) -> DataFrame:
    """The reports that a load run issues, one per event date of ``entries``.

    ``entries`` are the stored entries up to that run with their ``run_date``.
    A report's revision is the number of runs that added to its date."""
    rt = F.col("response_time")
    mean = F.try_divide(F.sum(rt).cast("decimal(38,0)"), F.count(rt).cast("decimal(38,0)"))
    per_run = entries.groupBy(F.col("log_date").alias("report_date")).agg(
        F.size(F.collect_set("run_date")).cast("bigint").alias("revision"),
        F.count_if(F.col("run_date") == F.lit(run_date)).alias("added_entries"),
        F.count(F.lit(1)).alias("total_log_entries"),
        F.count_if(F.col("log_level") == "ERROR").alias("total_errors"),
        F.count_if(F.col("log_level") == "WARN").alias("total_warnings"),
        F.round(mean, 0).cast("int").alias("avg_response_time"),
        F.max(rt).alias("max_response_time"),
    )
    return per_run.select(F.lit(run_date).alias("run_date"), "*")


def retention_cutoff(as_of, days: int = 7):
    """First kept date: the date of ``as_of`` minus ``days``."""
    return F.date_sub(F.to_date(as_of_literal(as_of)), days)


def apply_retention(entries: DataFrame, as_of, days: int = 7, date_col: str | None = None) -> DataFrame:
    """Entries dated on or after the cutoff; later-than-``as_of`` entries stay.

    On a table partitioned by event date pass ``date_col`` (the partition
    column) so the filter prunes partitions instead of reading them.
    """
    date = F.col(date_col) if date_col else day_of(F.col("log_timestamp"))
    return entries.filter(date >= retention_cutoff(as_of, days))
