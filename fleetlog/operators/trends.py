"""Trends and distributions over all log entries: per hour, day, component,
level and user, plus approximate variants for very large fleets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.functions.numeric import percent
from fleetlog.functions.time import day_of, epoch_micros, hour_of, minute_of
from fleetlog.operators.analytics import in_window, is_error, mean_double

TS = "log_timestamp"


def hourly_level_counts(entries: DataFrame) -> DataFrame:
    return entries.groupBy(hour_of(F.col(TS)).alias("hour"), "log_level").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("host").alias("hosts")
    )


def distinct_messages_daily(entries: DataFrame) -> DataFrame:
    return entries.groupBy(day_of(F.col(TS)).alias("day"), "component", "log_level").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("message").alias("distinct_messages")
    )


def response_time_percentiles(entries: DataFrame) -> DataFrame:
    """Exact interpolated p50, p95 and p99 per day and component."""
    timed = entries.filter(F.col("response_time").isNotNull())
    q = F.percentile("response_time", [0.5, 0.95, 0.99])
    return (
        timed.groupBy(day_of(F.col(TS)).alias("day"), "component")
        .agg(F.count(F.lit(1)).alias("requests"), q.alias("_q"), F.max("response_time").alias("max_ms"))
        .select("day", "component", "requests", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                F.col("_q")[2].alias("p99"), "max_ms")
    )


def response_time_counts(entries: DataFrame) -> DataFrame:
    """How often each response time occurs, by date and component. The counts
    of several dates add up, and give exact percentiles of all of them."""
    timed = entries.filter(F.col("response_time").isNotNull())
    return timed.groupBy(day_of(F.col(TS)).alias("log_date"), "component", "response_time").agg(F.count(F.lit(1)).alias("requests"))


def weekly_response_percentiles(counts: DataFrame, days: int = 7) -> DataFrame:
    """Exact interpolated p50, p95 and p99 of the ``days`` dates up to each date
    on which a component has entries, from :func:`response_time_counts`."""
    dates = counts.select("component", F.col("log_date").alias("report_date")).distinct()
    covers = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    spread = counts.select("component", "response_time", "requests", "log_date", covers.alias("_later")).select(
        "component", "response_time", "requests", F.date_add("log_date", F.col("_later")).alias("report_date"))
    q = F.percentile("response_time", [0.5, 0.95, 0.99], F.col("requests"))
    found = spread.join(dates, ["report_date", "component"]).groupBy("report_date", "component").agg(
        F.sum("requests").alias("n"), q.alias("_q"), F.max("response_time").alias("max_ms"))
    return found.select("report_date", "component", F.col("n").alias("requests"), F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                        F.col("_q")[2].alias("p99"), "max_ms")


def daily_component_error_trend(entries: DataFrame) -> DataFrame:
    """Daily error rate per component and the change from its previous day
    with entries. The window runs over the small per-day aggregate."""
    daily = entries.groupBy(day_of(F.col(TS)).alias("day"), "component").agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(is_error()).alias("errors")
    )
    rate = percent(F.col("errors"), F.col("entries"), 2)
    w = Window.partitionBy("component").orderBy("day")
    return daily.withColumn("error_rate_percent", rate).withColumn(
        "change_points", F.col("error_rate_percent") - F.lag("error_rate_percent").over(w)
    )


def slow_requests_hourly(entries: DataFrame, slow_ms: int = 3000) -> DataFrame:
    timed = entries.filter(F.col("response_time").isNotNull())
    return (
        timed.groupBy(hour_of(F.col(TS)).alias("hour"), "component")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("response_time") > slow_ms).alias("slow"),
            F.max("response_time").alias("max_response_ms"),
        )
        .select("hour", "component", "requests", "slow", percent(F.col("slow"), F.col("requests"), 2).alias("slow_percent"),
                "max_response_ms")
    )


def error_code_counts(entries: DataFrame) -> DataFrame:
    return (
        entries.filter(F.col("error_code").isNotNull())
        .groupBy("component", "log_level", "error_code")
        .agg(F.count(F.lit(1)).alias("entries"), F.min(TS).alias("first_seen"), F.max(TS).alias("last_seen"))
    )


def _auth_failure():
    msg = F.lower(F.col("message"))
    return (
        (F.col("component") == "Auth")
        & (F.col("log_level") == "ERROR")
        & (msg.contains("failed") | msg.contains("invalid"))
    )


def auth_failures_by_user(entries: DataFrame) -> DataFrame:
    fails = entries.filter(_auth_failure() & F.col("user_id").isNotNull())
    return fails.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("failures"),
        F.min(TS).alias("first_failure"),
        F.max(TS).alias("last_failure"),
        F.count_distinct(day_of(F.col(TS))).alias("days"),
    )


def user_activity_summary(entries: DataFrame) -> DataFrame:
    users = entries.filter(F.col("user_id").isNotNull())
    return (
        users.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("total_actions"),
            F.count_if(is_error()).alias("errors"),
            F.count_distinct("component").alias("components"),
            F.min(TS).alias("first_seen"),
            F.max(TS).alias("last_seen"),
        )
        .select("user_id", "total_actions", "errors",
                percent(F.col("errors"), F.col("total_actions"), 2).alias("error_rate_percent"),
                "components", "first_seen", "last_seen")
    )


def host_error_summary(entries: DataFrame, as_of, hours: int = 24) -> DataFrame:
    errs = in_window(entries, as_of, hours).filter(is_error())
    return errs.groupBy("host", "component").agg(
        F.count(F.lit(1)).alias("error_count"),
        F.count_distinct("message").alias("unique_errors"),
        F.max(TS).alias("last_error"),
    )


def host_hourly_resources(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("host", hour_of(F.col("metric_timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("samples"),
        mean_double("cpu_usage").alias("avg_cpu"),
        F.max("cpu_usage").alias("max_cpu"),
        mean_double("memory_usage").alias("avg_memory"),
        F.max("memory_usage").alias("max_memory"),
        mean_double("disk_usage").alias("avg_disk"),
        F.max("load_average").alias("max_load"),
    )


def errors_vs_cpu_hourly(entries: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per host and hour: log rows and errors next to CPU samples; both sides
    are per-(host, hour) aggregates before the full outer join."""
    logs = entries.groupBy("host", hour_of(F.col(TS)).alias("hour")).agg(
        F.count(F.lit(1)).alias("log_rows"), F.count_if(is_error()).alias("errors")
    )
    cpu = metrics.groupBy("host", hour_of(F.col("metric_timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("samples"), mean_double("cpu_usage").alias("avg_cpu"), F.max("cpu_usage").alias("max_cpu")
    )
    both = logs.join(cpu, ["host", "hour"], "full_outer")
    return both.select(
        "host", "hour",
        F.coalesce(F.col("log_rows"), F.lit(0)).cast("bigint").alias("log_rows"),
        F.coalesce(F.col("errors"), F.lit(0)).cast("bigint").alias("errors"),
        F.coalesce(F.col("samples"), F.lit(0)).cast("bigint").alias("samples"),
        "avg_cpu", "max_cpu",
    )


def approx_response_percentiles(entries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per component: exact request count and p50/p95/p99 from Spark's
    Greenwald-Khanna sketch (rank error at most ``requests / accuracy``);
    memory per group is bounded by the sketch, not the data."""
    timed = entries.filter(F.col("response_time").isNotNull())
    q = F.percentile_approx("response_time", [0.5, 0.95, 0.99], accuracy)
    return timed.groupBy("component").agg(F.count(F.lit(1)).alias("requests"), q.alias("_q")).select(
        "component", "requests", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p95"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def approx_distinct_messages(entries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct message counts per day and component; a 1 %
    standard error keeps results well inside 5 %."""
    return entries.groupBy(day_of(F.col(TS)).alias("day"), "component").agg(
        F.count(F.lit(1)).alias("entries"),
        F.approx_count_distinct("message", rsd).alias("distinct_messages_approx"),
    )


def approx_top_error_users(entries: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` users with most error entries.

    Counts per (day, user) come from a partially aggregated group-by, so they
    are exact and within any error bound. The per-day ranking filter is
    planned with a window group limit: each map task keeps only its top
    ``k`` per day before the shuffle, so a day with many users does not pile
    into one task.
    """
    errs = entries.filter(F.col("user_id").isNotNull() & is_error())
    counts = errs.groupBy(day_of(F.col(TS)).alias("day"), "user_id").agg(F.count(F.lit(1)).alias("errors_approx"))
    w = Window.partitionBy("day").orderBy(F.desc("errors_approx"), "user_id")
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("day", "rank", "user_id", "errors_approx")
    )


def component_latency_regressions(entries: DataFrame, factor: float = 1.5, days: int = 7) -> DataFrame:
    """Per day and component: the day's exact p95 response time against a
    baseline, the median of the component's daily p95 over the previous
    ``days`` days with requests; ``regression`` when the day exceeds
    ``factor`` times the baseline.

    Daily percentiles are not mergeable, so the baseline is taken over the
    small per-day table with a range window on the day number, not over the
    raw entries.
    """
    timed = entries.filter(F.col("response_time").isNotNull())
    daily = timed.groupBy(day_of(F.col(TS)).alias("day"), "component").agg(
        F.count(F.lit(1)).alias("requests"), F.percentile("response_time", 0.95).alias("p95_ms")
    )
    prior = (
        Window.partitionBy("component")
        .orderBy(F.unix_date(F.col("day")))
        .rangeBetween(-days, -1)
    )
    with_base = daily.withColumn("baseline_p95_ms", F.percentile("p95_ms", 0.5).over(prior))
    ratio = F.try_divide(F.col("p95_ms"), F.col("baseline_p95_ms"))
    return with_base.select(
        "day", "component", "requests", "p95_ms", "baseline_p95_ms", ratio.alias("ratio"),
        F.coalesce(ratio > F.lit(factor), F.lit(False)).alias("regression"),
    )


def error_bursts(entries: DataFrame, bucket_minutes: int = 5, factor: float = 3.0, min_errors: int = 3) -> DataFrame:
    """Runs of consecutive ``bucket_minutes`` buckets in which a component's
    errors exceed ``factor`` times its median bucket (over the buckets in
    which it logged anything) and reach ``min_errors``.

    Entries are first counted per (component, bucket), so the median and
    the run detection work on at most one row per component and bucket.
    Consecutive hot buckets are grouped by the difference between a
    bucket's index and its rank (gaps and islands).
    """
    ts = F.col(TS)
    bucket = minute_of(ts) - F.make_dt_interval(
        F.lit(0), F.lit(0), (F.minute(ts) % F.lit(bucket_minutes)).cast("int"), F.lit(0).cast("decimal(18,6)")
    )
    counts = entries.groupBy("component", bucket.alias("bucket")).agg(F.count_if(is_error()).alias("errors"))
    medians = counts.groupBy("component").agg(F.percentile("errors", 0.5).alias("median_errors"))
    limit = F.greatest(F.col("median_errors") * F.lit(factor), F.lit(float(min_errors) - 1e-9))
    hot = counts.join(medians, "component").filter(F.col("errors") > limit)
    index = F.floor(epoch_micros(F.col("bucket")) / F.lit(bucket_minutes * 60_000_000)).cast("bigint")
    rank = F.row_number().over(Window.partitionBy("component").orderBy("bucket"))
    islands = hot.withColumn("_run", index - rank)
    return islands.groupBy("component", "_run").agg(
        F.min("bucket").alias("burst_start"),
        (F.max("bucket") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(bucket_minutes))).alias("burst_end"),
        F.count(F.lit(1)).alias("buckets"),
        F.sum("errors").alias("errors"),
        F.max("median_errors").alias("median_errors"),
    ).drop("_run")


def user_sessions(entries: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """Per user, activity sessions split where the user was idle for more
    than ``idle_minutes``: start, end, entries, errors and components.

    A very active user would put all its entries into one window task, so
    sessions are found on a per-(user, minute) aggregate of first and last
    event times: entries of one minute are never ``idle_minutes`` apart, so
    the gaps between consecutive minutes decide every boundary exactly.
    Entries then find their session by an equi-join on (user, minute), which
    spreads even the busiest user evenly.
    """
    users = entries.filter(F.col("user_id").isNotNull()).withColumn("_minute", minute_of(F.col(TS)))
    minutes = users.groupBy("user_id", "_minute").agg(F.min(TS).alias("_first"), F.max(TS).alias("_last"))
    w = Window.partitionBy("user_id").orderBy("_minute")
    gap = epoch_micros(F.col("_first")) - epoch_micros(F.lag("_last").over(w))
    starts = minutes.withColumn(
        "_new", F.coalesce(gap > F.lit(idle_minutes * 60_000_000), F.lit(True)).cast("int")
    ).withColumn("session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    tagged = users.join(starts.select("user_id", "_minute", "session"), ["user_id", "_minute"])
    return tagged.groupBy("user_id", "session").agg(
        F.min(TS).alias("session_start"),
        F.max(TS).alias("session_end"),
        F.count(F.lit(1)).alias("entries"),
        F.count_if(is_error()).alias("errors"),
        F.count_distinct("component").alias("components"),
    ).select("user_id", "session_start", "session_end", "entries", "errors", "components")
