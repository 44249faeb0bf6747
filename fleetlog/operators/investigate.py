"""What lies behind errors: kinds of message, releases, failures that spread,
and the entries that a detection counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.functions.numeric import percent, ratio
from fleetlog.functions.time import as_of_literal, day_of, epoch_micros
from fleetlog.operators import detect
from fleetlog.operators.analytics import is_error

# A run of ASCII letters and digits with a digit in it. A match can only begin
# where the run does, and nothing is given back, so long words are read once.
NUMBERED_WORD = "(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"


def message_pattern(message: Column) -> Column:
    """The message with every word that holds a digit replaced by ``#``."""
    return F.regexp_replace(message, NUMBERED_WORD, "#")


def error_patterns(entries: DataFrame, as_of: str | None) -> DataFrame:
    """Errors per component and message pattern, and whether the pattern first
    appeared in the 24 hours before ``as_of`` or later."""
    ts = F.col("log_timestamp")
    day_ago = as_of_literal(as_of) - F.make_dt_interval(F.lit(1))
    errors = entries.filter(is_error()).withColumn("pattern", message_pattern(F.col("message")))
    return errors.groupBy("component", "pattern").agg(
        F.count(F.lit(1)).alias("errors"),
        F.count_distinct("host").alias("hosts"),
        F.count_distinct("user_id").alias("users"),
        F.min(ts).alias("first_seen"),
        F.max(ts).alias("last_seen"),
        F.count_if((ts > day_ago) & (ts <= as_of_literal(as_of))).alias("last_day_errors"),
        (F.min(ts) > day_ago).alias("is_new"),
    )


def release_error_rates(entries: DataFrame, deployments: DataFrame) -> DataFrame:
    """Entries, errors and response time of each component under each version.

    Entries are counted per host, component and second before they meet the
    deployments, so a busy host brings a bounded number of rows to the join.
    Each deployment holds from its own time to that of the next one.
    """
    rt = F.col("response_time")
    seconds = entries.groupBy("host", "component", "log_timestamp").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_error()).alias("bad"), F.sum(rt).alias("ms"), F.count(rt).alias("timed"))
    live = deployments.groupBy("host", "component", "deployed_at").agg(F.max_by("version", "deployment_id").alias("version"))
    history = Window.partitionBy("host", "component").orderBy("deployed_at")
    live = live.withColumn("replaced_at", F.lead("deployed_at").over(history)).alias("d")
    ts = F.col("e.log_timestamp")
    running = seconds.alias("e").join(
        live,
        (F.col("e.host") == F.col("d.host")) & (F.col("e.component") == F.col("d.component"))
        & (F.col("d.deployed_at") <= ts) & (F.col("d.replaced_at").isNull() | (ts < F.col("d.replaced_at"))),
        "left",
    )
    rates = running.groupBy("e.component", "d.version").agg(
        F.sum("n").alias("entries"), F.sum("bad").alias("errors"), F.sum("ms").alias("ms"), F.sum("timed").alias("timed"),
        F.count_distinct("e.host").alias("hosts"))
    return rates.select("component", "version", "entries", "errors",
                        percent(F.col("errors"), F.col("entries"), 2).alias("error_rate_percent"),
                        ratio(F.col("ms"), F.col("timed")).alias("avg_response_ms"), "hosts")


def error_cascades(entries: DataFrame, within: int = 60) -> DataFrame:
    """Errors of one component that another follows on the same host within
    ``within`` seconds, per host, day and pair of components.

    Errors are counted per second first. Seconds are dealt into spans of
    ``within``, and a component's error seconds of a span and the next one are
    one short array, so that each second meets one row per other component.
    """
    second = F.floor(epoch_micros(F.col("log_timestamp")) / 1_000_000).cast("bigint")
    errors = entries.filter(is_error()).groupBy("host", "component", "log_timestamp").agg(F.count(F.lit(1)).alias("n"))
    errors = errors.withColumn("at", second).withColumn("span", F.floor(F.col("at") / within))
    later = errors.select("host", F.col("component").alias("next_component"), "at",
                          F.explode(F.array(F.col("span"), F.col("span") - 1)).alias("span"))
    later = later.groupBy("host", "span", "next_component").agg(F.collect_list("at").alias("later"))
    soon = F.array_min(F.filter("later", lambda t: (t > F.col("at")) & (t <= F.col("at") + within)))
    pairs = errors.join(later, ["host", "span"]).filter(F.col("component") != F.col("next_component"))
    pairs = pairs.withColumn("lag", soon - F.col("at")).filter(F.col("lag").isNotNull())
    day = day_of(F.col("log_timestamp")).alias("day")
    followed = pairs.groupBy("host", day, "component", "next_component").agg(
        F.sum("n").alias("followed"),
        ratio(F.sum(F.col("n") * F.col("lag")), F.sum("n")).alias("avg_lag_seconds"),
        F.min("log_timestamp").alias("first_followed"),
        F.max("log_timestamp").alias("last_followed"),
    )
    totals = errors.groupBy("host", day, "component").agg(F.sum("n").alias("errors"))
    return followed.join(totals, ["host", "day", "component"]).select(
        "host", "day", "component", "next_component", "errors", "followed", "avg_lag_seconds", "first_followed", "last_followed")


def issue_evidence(entries: DataFrame) -> DataFrame:
    """Each daily detection with the hosts, users and components of the entries
    it counts.

    One aggregation counts the evidence per host, per component and per user.
    Its groups are merged before the shuffle, and what is left per detection
    is one row for each host, component and user.
    """
    day = day_of(F.col("log_timestamp")).alias("batch_day")
    ts, component = F.col("log_timestamp"), F.col("component")
    counted = [F.when(cond, F.struct(F.lit(rule).alias("issue_type"), blamed.alias("component")))
               for rule, cond, blamed in detect.evidence_rules()]
    evidence = entries.select(day, ts, "host", component.alias("source"), "user_id",
                              F.explode(F.array_compact(F.array(*counted))).alias("issue"))
    sides = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).cast("string").alias("name"))
                      for kind, c in (("host", "host"), ("component", "source"), ("user", "user_id"))])
    key = ["batch_day", "issue_type", "component"]
    per_name = evidence.select("batch_day", "issue.*", ts, F.explode(sides).alias("side")).groupBy(*key, "side").agg(
        F.count(F.lit(1)).alias("n"), F.min(ts).alias("first"), F.max(ts).alias("last"))
    kind, name = F.col("side.kind"), F.col("side.name")

    def most(wanted: str) -> Column:
        return F.min(F.when(kind == wanted, F.struct((-F.col("n")).alias("n"), name.alias("name"))))

    found = per_name.groupBy(*key).agg(
        F.count_if(kind == "host").alias("hosts"),
        F.count_if((kind == "user") & name.isNotNull()).alias("users"),
        F.min("first").alias("first_entry"), F.max("last").alias("last_entry"),
        most("host").alias("_host"), most("component").alias("_component"))
    detections = detect.daily_detections(entries).select(*key, "severity", "occurrence_count")
    return detections.join(found, key).select(
        *key, "severity", "occurrence_count", "hosts", "users", "first_entry", "last_entry",
        F.col("_host.name").alias("top_host"), (-F.col("_host.n")).alias("top_host_entries"),
        F.col("_component.name").alias("top_component"))
