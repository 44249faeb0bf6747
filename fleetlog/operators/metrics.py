"""Host metric normalization: raw probe samples to typed metric rows.

Samples are keyed by ``(host, sampled_at)``; a sample sent twice is an exact
copy, so plain ``distinct()`` removes repeats with a hash aggregate. Each
reading is parsed with the expressions of :mod:`fleetlog.functions.probes`;
a sample with any invalid reading is set aside with the first failing
reading as its reason, in the order cpu, memory, disk, processes, load.
Parsing is a per-row projection: no shuffle beyond the distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.functions import probes
from fleetlog.functions.time import as_of_literal, day_of, epoch_micros, second_of
from fleetlog.operators.selection import keep_where

SAMPLE_COLUMNS = ["host", "sampled_at", "cpu_line", "mem_line", "df_line", "ps_lines", "uptime_line"]
METRIC_COLUMNS = [
    "host",
    "metric_timestamp",
    "cpu_usage",
    "memory_usage",
    "memory_total_mb",
    "memory_used_mb",
    "disk_usage",
    "disk_total_gb",
    "disk_used_gb",
    "active_processes",
    "load_average",
]


def parse_samples(samples: DataFrame) -> DataFrame:
    """Distinct samples with every reading parsed and a ``reason`` column
    (NULL when all readings are valid)."""
    col = F.col
    base = samples.select(*SAMPLE_COLUMNS).distinct()
    read = base.select(
        *SAMPLE_COLUMNS,
        second_of(col("sampled_at")).alias("metric_timestamp"),
        probes.cpu_usage(col("cpu_line")).alias("cpu_usage"),
        probes.memory_total_mb(col("mem_line")).alias("memory_total_mb"),
        probes.memory_used_mb(col("mem_line")).alias("memory_used_mb"),
        probes.disk_usage(col("df_line")).alias("disk_usage"),
        probes.disk_total_gb(col("df_line")).alias("disk_total_gb"),
        probes.disk_used_gb(col("df_line")).alias("disk_used_gb"),
        col("ps_lines").cast("int").alias("active_processes"),
        probes.load_average(col("uptime_line")).alias("load_average"),
    )
    with_mem = read.withColumn(
        "memory_usage", probes.memory_usage(col("memory_total_mb"), col("memory_used_mb"))
    )
    memory_ok = col("memory_total_mb").isNotNull() & col("memory_used_mb").isNotNull() & col("memory_usage").isNotNull()
    disk_ok = col("disk_usage").isNotNull() & col("disk_total_gb").isNotNull() & col("disk_used_gb").isNotNull()
    reason = (
        F.when(col("cpu_usage").isNull(), F.lit("cpu"))
        .when(~memory_ok, F.lit("memory"))
        .when(~disk_ok, F.lit("disk"))
        .when(col("active_processes").isNull(), F.lit("processes"))
        .when(col("load_average").isNull(), F.lit("load"))
    )
    return with_mem.withColumn("reason", reason)


def valid(parsed: DataFrame) -> DataFrame:
    """Metric rows of the valid samples of :func:`parse_samples`."""
    return keep_where(parsed, F.col("reason").isNull(), [F.col(c) for c in METRIC_COLUMNS])


def invalid(parsed: DataFrame) -> DataFrame:
    """Raw columns and reason of the invalid samples of :func:`parse_samples`."""
    return keep_where(parsed, F.col("reason").isNotNull(), [F.col(c) for c in SAMPLE_COLUMNS + ["reason"]])


def normalize_metrics(samples: DataFrame) -> DataFrame:
    """Typed metric rows of the valid distinct samples."""
    return valid(parse_samples(samples))


def metric_rejects(samples: DataFrame) -> DataFrame:
    """Distinct samples that cannot become metric rows, raw columns unchanged."""
    return invalid(parse_samples(samples))


ALERT_TYPES = {"cpu": "High CPU Usage", "memory": "High Memory Usage", "disk": "High Disk Usage"}
READING_OF = {"cpu": "cpu_usage", "memory": "memory_usage", "disk": "disk_usage"}


def limits_of(thresholds: DataFrame) -> DataFrame:
    """The limits of the three readings, at most three rows."""
    return F.broadcast(thresholds.filter(F.col("metric").isin(*READING_OF)).select("metric", "warning_pct", "critical_pct"))


def limit_counts(metrics: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Per host, metric and day the samples, those over each limit, and the
    peak. Counts of separate samples add up.

    Readings are unpivoted to ``(host, day, metric, value)`` and joined to the
    limits; comparisons are strict.
    """
    wide = metrics.select(
        "host",
        day_of(F.col("metric_timestamp")).alias("day"),
        *[F.col(src).alias(name) for name, src in READING_OF.items()],
    )
    long = wide.unpivot(["host", "day"], list(READING_OF), "metric", "value")
    joined = long.join(limits_of(thresholds), "metric")
    return joined.groupBy("host", "metric", "day").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.col("value") > F.col("warning_pct")).alias("over_warning"),
        F.count_if(F.col("value") > F.col("critical_pct")).alias("over_critical"),
        F.max("value").alias("peak"),
    )


def alerts_from_counts(counts: DataFrame) -> DataFrame:
    """Alerts for the :func:`limit_counts` over the warning limit. Severity is
    CRITICAL when any reading exceeds the critical limit, else MEDIUM."""
    issue_type = F.element_at(F.create_map(*[x for k, v in ALERT_TYPES.items() for x in (F.lit(k), F.lit(v))]), F.col("metric"))
    return counts.filter(F.col("over_warning") >= 1).select(
        "host",
        "metric",
        "day",
        issue_type.alias("issue_type"),
        F.when(F.col("over_critical") >= 1, F.lit("CRITICAL")).otherwise(F.lit("MEDIUM")).alias("severity"),
        "samples",
        "over_warning",
        "over_critical",
        F.col("peak").cast("decimal(5,2)"),
    )


def resource_alerts(metrics: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Host-days whose CPU, memory or disk readings exceed the warning limit."""
    return alerts_from_counts(limit_counts(metrics, thresholds))


def disk_full_forecast(metrics: DataFrame, as_of: str | None) -> DataFrame:
    """When each host's disk will be full, by a least-squares line through its
    disk usage.

    The sums are exact (whole seconds from ``as_of``, hundredths of a percent),
    so a level or falling line is told from a rising one without rounding.
    """
    at = F.floor((epoch_micros(F.col("metric_timestamp")) - epoch_micros(as_of_literal(as_of))) / 1_000_000)
    whole = "decimal(38,0)"
    points = metrics.select("host", "metric_timestamp", "disk_usage", at.cast(whole).alias("x"),
                            (F.col("disk_usage") * 100).cast(whole).alias("y"))
    x, y, n = F.col("x"), F.col("y"), F.count(F.lit(1))

    def total(c):
        return F.sum(c.cast("decimal(28,0)")).cast(whole)

    sums = points.groupBy("host").agg(
        n.alias("samples"),
        F.max(F.struct("metric_timestamp", "disk_usage")).alias("_latest"),
        total(x).alias("sx"), total(y).alias("sy"),
        (n.cast(whole) * total(x * y) - total(x) * total(y)).cast("double").alias("_rise"),
        (n.cast(whole) * total(x * x) - total(x) * total(x)).cast("double").alias("_run"),
    )
    slope = F.try_divide(F.col("_rise"), F.nullif(F.col("_run"), F.lit(0.0)))  # hundredths a second
    level = (F.col("sy").cast("double") - slope * F.col("sx").cast("double")) / F.col("samples")
    return sums.select(
        "host", "samples", F.col("_latest.disk_usage").alias("latest_disk_usage"),
        (slope * 864.0).alias("growth_per_day"),
        F.when(slope > 0, (F.lit(10000.0) - level) / slope / 86400.0).alias("days_to_full"),
    )
