"""When hosts were overloaded, or far from their usual load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.functions.time import hour_of
from fleetlog.operators.analytics import is_error
from fleetlog.operators.metrics import READING_OF, limits_of

_SERIES = ["host", "metric"]


def overload_episodes(metrics: DataFrame, thresholds: DataFrame, entries: DataFrame) -> DataFrame:
    """Stretches in which a reading stayed above its warning limit, with the
    log entries and errors of the host meanwhile."""
    wide = metrics.select("host", "metric_timestamp", *[F.col(src).alias(name) for name, src in READING_OF.items()])
    readings = wide.unpivot(["host", "metric_timestamp"], list(READING_OF), "metric", "value").groupBy(*_SERIES, "metric_timestamp").agg(
        F.max("value").alias("value")).join(limits_of(thresholds), "metric")
    order = Window.partitionBy(*_SERIES).orderBy("metric_timestamp")
    over = F.col("value") > F.col("warning_pct")
    marked = readings.withColumns({"over": over, "was_over": F.coalesce(F.lag(over).over(order), F.lit(False))})
    start = F.when(F.col("over") & ~F.col("was_over"), F.col("metric_timestamp"))
    episodes = marked.withColumn("started_at", F.last(start, ignorenulls=True).over(order)).filter("over OR was_over").groupBy(
        *_SERIES, "started_at").agg(
        F.min(F.when(~F.col("over"), F.col("metric_timestamp"))).alias("ended_at"),
        F.max(F.when(F.col("over"), F.col("value"))).cast("decimal(5,2)").alias("peak"),
        F.max("critical_pct").alias("critical_pct"))
    severity = F.when(F.col("peak") > F.col("critical_pct"), "CRITICAL").otherwise("MEDIUM")
    return _with_entries(episodes.withColumn("severity", severity), entries).select(
        *_SERIES, "started_at", "ended_at", "peak", "severity", "entries", "errors")


def _with_entries(episodes: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the host's entries and errors between start and end. Entries are
    counted by second and summed up along time, and the sum at the start is
    taken from that at the end; no entry meets an episode in a join."""
    by_second = entries.groupBy("host", F.col("log_timestamp").alias("at")).agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(is_error()).alias("errors"))
    last = F.lit("9999-12-31 23:59:59").cast("timestamp_ntz")
    ends = F.array(F.struct(F.col("started_at").alias("at"), F.lit(-1).alias("sign")),
                   F.struct(F.coalesce("ended_at", last).alias("at"), F.lit(1).alias("sign")))
    marks = episodes.select(*_SERIES, "started_at", F.inline(ends))
    # A mark stands before the entries of its second.
    order = Window.partitionBy("host").orderBy("at", F.col("sign").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    along = marks.unionByName(by_second, allowMissingColumns=True)
    sums = along.select(*_SERIES, "started_at", "sign", *[F.coalesce(F.sum(c).over(order), F.lit(0)).alias(c) for c in ("entries", "errors")])
    between = sums.filter("sign IS NOT NULL").groupBy(*_SERIES, "started_at").agg(
        *[F.sum(F.col("sign") * F.col(c)).alias(c) for c in ("entries", "errors")])
    return episodes.join(between, [*_SERIES, "started_at"])


def _twice_median(values: Column) -> Column:
    """The two middle values of a sorted array added, or its middle one twice."""
    n = F.size(values)
    return F.get(values, F.floor((n - 1) / 2).cast("int")) + F.get(values, F.floor(n / 2).cast("int"))


def resource_anomalies(metrics: DataFrame, days: int = 7, least_hours: int = 24, factor: int = 5) -> DataFrame:
    """Hours whose level (the greatest reading) lies more than ``factor`` spreads
    from the median level of the ``days`` before; the spread is the median
    distance from it.

    Levels are whole hundredths and medians are kept doubled, so comparisons
    are exact. A series has one row per hour and a baseline at most
    ``24 * days``.
    """
    names = {"cpu": "cpu_usage", "memory": "memory_usage", "load": "load_average"}
    wide = metrics.select("host", hour_of(F.col("metric_timestamp")).alias("hour"), *[F.col(c).cast("decimal(5,2)").alias(n) for n, c in names.items()])
    levels = wide.unpivot(["host", "hour"], list(names), "metric", "value").groupBy(*_SERIES, "hour").agg(F.max("value").alias("level"))
    exact = levels.withColumns({"number": F.timestamp_diff("HOUR", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("hour")),
                                "hundredths": (F.col("level") * 100).cast("bigint")})
    before = Window.partitionBy(*_SERIES).orderBy("number").rangeBetween(-24 * days, -1)
    based = exact.withColumn("baseline", F.sort_array(F.collect_list("hundredths").over(before)))
    usual = based.withColumn("usual2", _twice_median(F.col("baseline")))  # in 1/200
    distances = F.sort_array(F.transform("baseline", lambda x: F.abs(2 * x - F.col("usual2"))))
    spread = usual.withColumn("spread4", _twice_median(distances))  # in 1/400
    far = 2 * F.abs(2 * F.col("hundredths") - F.col("usual2")) > factor * F.col("spread4")
    return spread.filter((F.size("baseline") >= least_hours) & (F.col("spread4") > 0) & far).select(
        *_SERIES, "hour", "level", (F.col("usual2") / 200).alias("usual"), (F.col("spread4") / 400).alias("spread"),
        F.size("baseline").cast("bigint").alias("baseline_hours"))
