"""Operational queries over log entries and host metrics.

Each function takes typed entries (see :mod:`fleetlog.operators.ingest`) or
normalized metrics (see :mod:`fleetlog.operators.metrics`) and returns a lazy
DataFrame. Trailing-window queries take ``as_of``; the window is
``as_of - lookback < time <= as_of``.

Means over ``decimal`` readings divide the exact decimal sum by the count, so
rounding happens once, on the exact value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlog.functions.numeric import percent
from fleetlog.functions.time import hour_of, trailing, trailing_dates

TS = "log_timestamp"
MTS = "metric_timestamp"


def exact_mean(col: str | Column) -> Column:
    """Mean of a decimal column computed as exact decimal sum over count."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_divide(F.sum(c), F.count(c).cast("decimal(20,0)"))


def mean_double(col: str | Column) -> Column:
    """Exact mean of a decimal column, as a double."""
    return exact_mean(col).cast("double")


def is_error() -> Column:
    return F.col("log_level") == F.lit("ERROR")


DATE_PARTITIONS = {TS: "log_date", MTS: "metric_date"}


def in_window(rows: DataFrame, as_of, hours: int = 24, ts: str = TS) -> DataFrame:
    """Rows with ``as_of - hours < ts <= as_of``.

    On a stored table partitioned by date (``log_date``/``metric_date``) the
    matching date filter is added, so only the touched partitions are read.
    """
    out = rows.filter(trailing(F.col(ts), as_of, hours))
    date_col = DATE_PARTITIONS.get(ts)
    if date_col in rows.columns:
        out = out.filter(trailing_dates(F.col(date_col), as_of, hours))
    return out


def error_summary(entries: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Errors, distinct error messages and latest error per component."""
    errs = in_window(entries, as_of, hours).filter(is_error())
    return (
        errs.groupBy("component")
        .agg(
            F.count(F.lit(1)).alias("error_count"),
            F.count_distinct("message").alias("unique_errors"),
            F.max(TS).alias("last_error"),
        )
        .orderBy(F.desc("error_count"), "component")
    )


def slowest_components(entries: DataFrame, as_of, hours: int = 24, quantile: float = 0.95) -> DataFrame:
    """Request count, mean, maximum and exact interpolated p95 per component."""
    timed = in_window(entries, as_of, hours).filter(F.col("response_time").isNotNull())
    return (
        timed.groupBy("component")
        .agg(
            F.count(F.lit(1)).alias("request_count"),
            F.avg("response_time").alias("avg_response_ms"),
            F.max("response_time").alias("max_response_ms"),
            F.percentile("response_time", quantile).alias("p95_response_ms"),
        )
        .orderBy(F.desc("avg_response_ms"), "component")
    )


def hourly_error_rate(entries: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Entries, errors and error percentage per hour, newest hour first."""
    win = in_window(entries, as_of, hours)
    return (
        win.groupBy(hour_of(F.col(TS)).alias("hour"))
        .agg(F.count(F.lit(1)).alias("total_logs"), F.count_if(is_error()).alias("errors"))
        .select("hour", "total_logs", "errors", percent(F.col("errors"), F.col("total_logs"), 2).alias("error_rate_percent"))
        .orderBy(F.desc("hour"))
    )


def user_error_counts(entries: DataFrame) -> DataFrame:
    """Per user: actions, errors and error percentage."""
    return (
        entries.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("total_actions"), F.count_if(is_error()).alias("errors"))
        .withColumn("error_rate_percent", percent(F.col("errors"), F.col("total_actions"), 2))
    )


def top_error_users(entries: DataFrame, as_of, hours: int = 24, min_errors: int = 5, k: int = 10) -> DataFrame:
    """The ``k`` users with most errors among those with more than ``min_errors``."""
    users = user_error_counts(in_window(entries, as_of, hours))
    return (
        users.filter(F.col("errors") > F.lit(min_errors))
        .orderBy(F.desc("errors"), "user_id")
        .limit(k)
        .select("user_id", "total_actions", "errors", "error_rate_percent")
    )


def database_problems(entries: DataFrame, as_of, hours: int = 24, k: int = 20, component: str = "Database") -> DataFrame:
    """Most frequent warning and error messages of one component."""
    rows = in_window(entries, as_of, hours).filter(
        (F.col("component") == F.lit(component)) & F.col("log_level").isin("ERROR", "WARN")
    )
    return (
        rows.groupBy("message")
        .agg(
            F.count(F.lit(1)).alias("occurrence_count"),
            F.avg("response_time").alias("avg_time_ms"),
            F.max("response_time").alias("max_time_ms"),
        )
        .orderBy(F.desc("occurrence_count"), "message")
        .limit(k)
        .select(F.lit(component).alias("component"), "message", "occurrence_count", "avg_time_ms", "max_time_ms")
    )


def hourly_resources(metrics: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Fleet CPU, memory and disk per hour, newest first, means unrounded."""
    win = in_window(metrics, as_of, hours, MTS)
    return (
        win.groupBy(hour_of(F.col(MTS)).alias("hour"))
        .agg(
            mean_double("cpu_usage").alias("avg_cpu"),
            F.max("cpu_usage").alias("max_cpu"),
            mean_double("memory_usage").alias("avg_memory"),
            F.max("memory_usage").alias("max_memory"),
            mean_double("disk_usage").alias("avg_disk"),
        )
        .orderBy(F.desc("hour"))
    )


def _log_window_counts(entries: DataFrame, as_of, hours: int, group: list[str]) -> DataFrame:
    win = in_window(entries, as_of, hours)
    return win.groupBy(*group).agg(F.count(F.lit(1)).alias("total"), F.count_if(is_error()).alias("errors"))


def _metric_window_means(metrics: DataFrame, as_of, hours: int, group: list[str]) -> DataFrame:
    win = in_window(metrics, as_of, hours, MTS)
    return win.groupBy(*group).agg(
        mean_double("cpu_usage").alias("cpu"),
        mean_double("memory_usage").alias("mem"),
        mean_double("disk_usage").alias("disk"),
        F.count(F.lit(1)).alias("samples"),
    )


def error_share(errors: Column, total: Column) -> Column:
    """``errors / total`` when there are errors, else 0."""
    return F.when(errors > 0, errors.cast("double") / total.cast("double")).otherwise(F.lit(0.0))


def capped_score(cpu: Column, mem: Column, disk: Column, r: Column) -> Column:
    """``max(0, 100 - cpu/4 - mem/4 - disk/3 - 100 r)`` with the resource
    penalties capped at 20, 20 and 30 above 80 %, 80 % and 90 %.

    NULL means make the sum NULL, which ``greatest`` skips, so no samples
    gives 0.
    """
    p_cpu = F.when(cpu > 80, F.lit(20.0)).otherwise(cpu / 4)
    p_mem = F.when(mem > 80, F.lit(20.0)).otherwise(mem / 4)
    p_disk = F.when(disk > 90, F.lit(30.0)).otherwise(disk / 3)
    return F.greatest(F.lit(0.0), F.lit(100.0) - p_cpu - p_mem - p_disk - F.lit(100.0) * r)


def linear_score(cpu: Column, mem: Column, r: Column) -> Column:
    """``round_half_even(max(0, 100 - cpu/2 - mem/2 - 50 r))`` as an int;
    disk plays no part and no samples gives 0."""
    raw = F.greatest(F.lit(0.0), F.lit(100.0) - cpu / 2 - mem / 2 - F.lit(50.0) * r)
    return F.bround(raw, 0).cast("int")


def health_score_capped(entries: DataFrame, metrics: DataFrame, as_of, hours: int = 1) -> DataFrame:
    """One row: the capped health score of the last hour and its inputs.

    Both sides are global aggregates of one row each, so the cross join pairs
    exactly one row with one row.
    """
    logs = _log_window_counts(entries, as_of, hours, [])
    res = _metric_window_means(metrics, as_of, hours, [])
    both = res.crossJoin(logs)
    r = error_share(F.col("errors"), F.col("total"))
    return both.select(
        capped_score(F.col("cpu"), F.col("mem"), F.col("disk"), r).alias("health_score"),
        F.col("cpu").alias("avg_cpu"),
        F.col("mem").alias("avg_memory"),
        F.col("disk").alias("avg_disk"),
        F.col("errors").alias("error_count"),
        percent(F.col("errors"), F.col("total"), 2).alias("error_rate_percent"),
    )


def health_score_linear(entries: DataFrame, metrics: DataFrame, as_of, hours: int = 1) -> DataFrame:
    """One row: the linear health score of the last hour and its ``N/100`` text."""
    logs = _log_window_counts(entries, as_of, hours, [])
    res = _metric_window_means(metrics, as_of, hours, [])
    both = res.crossJoin(logs)
    score = linear_score(F.col("cpu"), F.col("mem"), error_share(F.col("errors"), F.col("total")))
    return both.select(score.alias("health_score")).select(
        "health_score", F.concat(F.col("health_score").cast("string"), F.lit("/100")).alias("score_text")
    )


def host_health_scores(entries: DataFrame, metrics: DataFrame, as_of, hours: int = 1) -> DataFrame:
    """The capped score per host, for hosts with entries or samples in the hour.

    Both sides are per-host aggregates; the full outer join on host shuffles
    one row per host.
    """
    logs = _log_window_counts(entries, as_of, hours, ["host"])
    res = _metric_window_means(metrics, as_of, hours, ["host"])
    both = res.join(logs, "host", "full_outer")
    errors = F.coalesce(F.col("errors"), F.lit(0)).cast("bigint")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("bigint")
    r = error_share(errors, total)
    return both.select(
        "host",
        capped_score(F.col("cpu"), F.col("mem"), F.col("disk"), r).alias("health_score"),
        F.col("cpu").alias("avg_cpu"),
        F.col("mem").alias("avg_memory"),
        F.col("disk").alias("avg_disk"),
        errors.alias("error_count"),
        percent(errors, total, 2).alias("error_rate_percent"),
    )
