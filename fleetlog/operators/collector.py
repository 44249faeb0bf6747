"""Collector health: file inventory, re-deliveries, arrival delay, disorder
and throughput, computed from the raw delivery rows or the entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.functions.text import file_name
from fleetlog.functions.time import day_of, epoch_micros, hour_of, minute_of, whole_seconds
from fleetlog.operators.ingest import is_app_log


def _line_end(offset: str = "byte_offset", value: str = "value"):
    """Offset just past a line: its start, its UTF-8 length and the ``\\n``."""
    return F.col(offset) + F.octet_length(F.col(value)) + F.lit(1)


def scan_log_files(lines: DataFrame) -> DataFrame:
    """One row per file: name, whether it is an application log, distinct
    lines, deliveries, size in bytes and first/last read time."""
    # Dealt out by position first: a task groups its share of the positions,
    # not all lines of the input that it reads.
    positions = (
        lines.select("file_path", "byte_offset", "host", "read_at", F.octet_length("value").alias("_size"))
        .repartition("file_path", "byte_offset")
        .groupBy("file_path", "byte_offset")
        .agg(
            F.max("host").alias("host"), F.count(F.lit(1)).alias("_rows"), F.max("_size").alias("_size"),
            F.min("read_at").alias("_first"), F.max("read_at").alias("_last"),
        )
    )
    return (
        positions.groupBy("file_path")
        .agg(
            F.max("host").alias("host"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("_rows").alias("deliveries"),
            (F.max("byte_offset") + F.max_by("_size", "byte_offset") + F.lit(1)).alias("size_bytes"),
            F.min("_first").alias("first_read"),
            F.max("_last").alias("last_read"),
        )
        .select(
            "file_path",
            "host",
            file_name(F.col("file_path")).alias("file_name"),
            is_app_log(F.col("file_path")).alias("matches"),
            "lines",
            "deliveries",
            F.col("size_bytes").cast("bigint"),
            "first_read",
            "last_read",
        )
    )


def tail_progress(lines: DataFrame) -> DataFrame:
    """Per application log file: lines read, the offset where the next unread
    line starts, and the latest read time."""
    app = lines.filter(is_app_log(F.col("file_path")))
    return app.groupBy("file_path").agg(
        F.max("host").alias("host"),
        F.count_distinct("byte_offset").alias("lines_read"),
        (F.max("byte_offset") + F.max_by(F.octet_length("value"), "byte_offset") + F.lit(1)).cast("bigint").alias("end_position"),
        F.max("read_at").alias("last_read"),
    )


def redelivered_lines(lines: DataFrame) -> DataFrame:
    """Files with at least one position delivered more than once.

    Rows equal in (file_path, byte_offset, read_at) are exact copies, so the
    first aggregation groups on those keys only and never shuffles the line
    text; later levels aggregate the per-delivery and per-position counts.
    """
    per_delivery = lines.groupBy("file_path", "byte_offset", "read_at").agg(
        F.count(F.lit(1)).alias("_rows"), F.max("host").alias("host")
    )
    per_position = per_delivery.groupBy("file_path", "byte_offset").agg(
        F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_distinct"), F.max("host").alias("host")
    )
    per_file = per_position.groupBy("file_path").agg(
        F.max("host").alias("host"),
        F.count(F.lit(1)).alias("positions"),
        F.count_if(F.col("_rows") > 1).alias("redelivered_positions"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("extra_rows"),
        (F.sum("_rows") - F.sum("_distinct")).alias("exact_repeats"),
    )
    return per_file.filter(F.col("redelivered_positions") > 0).select(
        "file_path", "host", "positions", "redelivered_positions",
        F.col("extra_rows").cast("bigint"), F.col("exact_repeats").cast("bigint"),
    )


def host_log_throughput(lines: DataFrame) -> DataFrame:
    """Per host and hour of reading: deliveries, positions first delivered in
    that hour, bytes delivered (line plus newline) and files touched."""
    hour = hour_of(F.col("read_at"))
    load = lines.groupBy("host", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum(F.octet_length("value") + F.lit(1)).alias("bytes"),
        F.count_distinct("file_path").alias("files"),
    )
    first = lines.groupBy("file_path", "byte_offset").agg(
        F.min("read_at").alias("_first"), F.min_by("host", "read_at").alias("host")
    )
    new = first.groupBy("host", hour_of(F.col("_first")).alias("hour")).agg(F.count(F.lit(1)).alias("positions"))
    out = load.join(new, ["host", "hour"], "left")
    return out.select(
        "host", "hour", "deliveries", F.coalesce(F.col("positions"), F.lit(0)).cast("bigint").alias("positions"),
        F.col("bytes").cast("bigint"), "files",
    )


def late_arrivals(entries: DataFrame, late_seconds: int = 120) -> DataFrame:
    """Per host and day of reading: entries, late ones (delay over
    ``late_seconds``), ones with the event time ahead of the read, worst delay."""
    delay = whole_seconds(F.col("log_timestamp"), F.col("read_at"))
    return (
        entries.withColumn("_delay", delay)
        .groupBy("host", day_of(F.col("read_at")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count_if(F.col("_delay") > late_seconds).alias("late"),
            F.count_if(F.col("_delay") < 0).alias("ahead"),
            F.max("_delay").alias("max_delay_seconds"),
        )
    )


def event_time_disorder(entries: DataFrame, chunk_bytes: int = 1 << 26) -> DataFrame:
    """Per file: entries whose event time is earlier than the latest event
    time of the file's earlier entries, and the worst such lag in seconds.

    The running maximum is computed in two levels so no file has to fit in
    one task: each file is cut into chunks of ``chunk_bytes`` of byte offsets;
    a small per-chunk aggregate gives every chunk the maximum of all chunks
    before it, and a window over each (file, chunk) finishes the scan.
    """
    chunked = entries.select(
        "file_path", "host", "byte_offset", "log_timestamp",
        F.floor(F.col("byte_offset") / F.lit(chunk_bytes)).alias("_chunk"),
    )
    per_chunk = chunked.groupBy("file_path", "_chunk").agg(F.max("log_timestamp").alias("_chunk_max"))
    before = Window.partitionBy("file_path").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select("file_path", "_chunk", F.max("_chunk_max").over(before).alias("_carry"))
    inside = Window.partitionBy("file_path", "_chunk").orderBy("byte_offset").rowsBetween(Window.unboundedPreceding, -1)
    marked = chunked.join(carried, ["file_path", "_chunk"]).select(
        "file_path", "host", "log_timestamp",
        F.greatest(F.max("log_timestamp").over(inside), F.col("_carry")).alias("_prior"),
    )
    lag = F.when(F.col("log_timestamp") < F.col("_prior"), whole_seconds(F.col("log_timestamp"), F.col("_prior")))
    return (
        marked.withColumn("_lag", lag)
        .groupBy("file_path")
        .agg(
            F.max("host").alias("host"),
            F.count(F.lit(1)).alias("entries"),
            F.count("_lag").alias("out_of_order"),
            F.coalesce(F.max("_lag"), F.lit(0)).cast("bigint").alias("worst_lag_seconds"),
        )
    )


def host_silence(lines: DataFrame, min_gap_minutes: int = 15) -> DataFrame:
    """Stretches of at least ``min_gap_minutes`` whole minutes in which a host
    delivered no line, between two minutes in which it did.

    Deliveries are first reduced to the distinct minutes each host was heard
    from, so the per-host ordering runs over at most one row per minute of
    the period, however many lines the host sends.
    """
    minutes = lines.select("host", minute_of(F.col("read_at")).alias("minute")).distinct()
    w = Window.partitionBy("host").orderBy("minute")
    gaps = minutes.select("host", F.lag("minute").over(w).alias("_last"), F.col("minute").alias("heard_again"))
    silent = F.floor(whole_seconds(F.col("_last"), F.col("heard_again")) / F.lit(60)) - F.lit(1)
    return gaps.filter(silent >= F.lit(min_gap_minutes)).select(
        "host",
        (F.col("_last") + F.expr("INTERVAL 1 MINUTE")).alias("silent_from"),
        "heard_again",
        silent.cast("bigint").alias("silent_minutes"),
    )


def probe_gaps(checkins: DataFrame, lines: DataFrame, longest: int = 180) -> DataFrame:
    """Stretches of more than ``longest`` seconds in which no sample of a host
    arrived, with the log lines read from the host meanwhile.

    Gaps and lines meet per host and hour, which spreads a host that writes
    much of the log.
    """
    arrivals = checkins.select("host", "received_at").distinct()
    micros = epoch_micros(F.col("gap_end")) - epoch_micros(F.col("gap_start"))
    gaps = arrivals.select(
        "host", F.lag("received_at").over(Window.partitionBy("host").orderBy("received_at")).alias("gap_start"),
        F.col("received_at").alias("gap_end"),
    ).filter(micros > longest * 1_000_000)

    def hour(ts):
        return F.floor(epoch_micros(F.col(ts)) / 3_600_000_000)

    hourly = gaps.withColumn("_hour", F.explode(F.sequence(hour("gap_start"), hour("gap_end"))))
    read = lines.select("host", "file_path", "byte_offset", "read_at", hour("read_at").alias("_hour"))
    inside = hourly.join(read, ["host", "_hour"]).filter(
        (F.col("read_at") > F.col("gap_start")) & (F.col("read_at") < F.col("gap_end")))
    positions = inside.groupBy("host", "gap_start", "file_path", "byte_offset").agg(F.max("read_at").alias("read_at"))
    heard = positions.groupBy("host", "gap_start").agg(
        F.count(F.lit(1)).alias("_lines"), F.max("read_at").alias("last_log_read"))
    return gaps.join(heard, ["host", "gap_start"], "left").select(
        "host", "gap_start", "gap_end", (micros / 1_000_000).alias("gap_seconds"),
        F.coalesce("_lines", F.lit(0)).cast("bigint").alias("log_lines_read"), "last_log_read")
