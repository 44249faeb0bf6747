"""Streaming log ingestion and the live views built on it.

:class:`LogStream` processes each micro-batch of raw deliveries:

1. keep application log files and each position's earliest delivery in the
   batch; drop lines in the byte ranges that earlier batches stored (the stream
   runs in ``read_at`` order, so the first delivery is the earliest);
2. parse; append entries partitioned by ``(log_date, batch_id)`` and rejects
   by ``batch_id``, overwriting this batch's own partitions only;
3. count the batch's new entries for the enabled views and add the counts to
   those of the batches before it. No view reads the stored entries again, so
   a batch costs the same however long the stream has run.

Totals are small snapshots, one per batch. A replayed batch adds its counts to
the snapshot before its own and so changes nothing.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog import schemas
from fleetlog.functions.time import day_of, hour_of
from fleetlog.operators import analytics, coverage, detect, ingest, issues as issue_ops
from fleetlog.sources.entry_table import EntryTable
from fleetlog.sources.ranges import RangeTable
from fleetlog.sources.sinks import numbered_folders, read_stored
from fleetlog.streaming.common import persist_in_parts, touched_days, write_batch

POSITION_KEYS = ["file_path", "byte_offset"]
VIEWS = ("hourly_error_rate", "error_summary", "issues", "progress")


class LogStream:
    """Per-batch logic of the log stream, writing under ``out_dir``. Entries can
    go to a managed table instead, which can be compacted meanwhile."""

    def __init__(self, out_dir: str, views: tuple[str, ...] = (), entries_table: str | None = None):
        self.out_dir, self.entries_table = out_dir, entries_table
        self.views = views
        self._steps = {"hourly_error_rate": self._hours, "error_summary": self._messages, "issues": self._issues}
        self.paths = {
            name: os.path.join(out_dir, name)
            for name in ("log_entries", "log_rejects", "hourly_counts", "error_messages", "error_totals",
                         "daily_counts", "issue_detections", "issues", "progress", "log_ranges")
        }
        self.ranges = RangeTable(self.paths["log_ranges"])

    # -- reading the sinks ------------------------------------------------------

    def entries(self, spark: SparkSession) -> DataFrame:
        if self.entries_table:
            return EntryTable(spark, self.entries_table).read()
        return read_stored(spark, self.paths["log_entries"], schemas.LOG_ENTRIES, batches=True)

    def progress(self, spark: SparkSession) -> DataFrame:
        return latest_snapshot(spark, self.paths["progress"])

    def hourly_counts(self, spark: SparkSession) -> DataFrame:
        """Entries and errors per hour of the event time."""
        return latest_snapshot(spark, self.paths["hourly_counts"])

    def error_summary(self, spark: SparkSession) -> DataFrame:
        """ERROR entries per event day and component: count, distinct messages
        and latest time."""
        totals = latest_snapshot(spark, self.paths["error_totals"])
        return totals.select("day", "component", "error_count", "unique_errors", F.col("last_error_max").alias("last_error"))

    # -- one micro-batch ----------------------------------------------------------

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        app = ingest.app_log_lines(batch)
        fresh = ingest.first_deliveries(coverage.not_stored(app, self.ranges.read(spark, before=batch_id)))
        parsed = persist_in_parts(fresh, lambda lines: ingest.parse_deliveries(lines).withColumn("batch_id", F.lit(batch_id)))
        try:
            entries = ingest.accepted(parsed.drop("batch_id")).withColumn("batch_id", F.lit(batch_id))
            entries = entries.withColumn("log_date", day_of(F.col("log_timestamp")))
            if self.entries_table:
                EntryTable(spark, self.entries_table).add(entries.withColumn("created_at", F.localtimestamp()), batch_id)
            else:
                write_batch(entries, self.paths["log_entries"], ["log_date", "batch_id"], POSITION_KEYS)
            # The entries' write has stored the parsed batch; what follows is small
            # and independent, so its jobs run side by side.
            steps = [self._rejects, self._ranges, *(self._steps[view] for view in self.views if view != "progress")]
            if "progress" in self.views:
                steps.append(lambda spark, parsed, batch_id: self._progress(spark, app, parsed, batch_id))
            with ThreadPoolExecutor(len(steps)) as pool:
                running = [pool.submit(inheritable_thread_target(step), spark, parsed, batch_id) for step in steps]
                for step in running:
                    step.result()
        finally:
            parsed.unpersist()

    def _rejects(self, spark: SparkSession, parsed: DataFrame, batch_id: int) -> None:
        # Most polls have no rejected line; skip the write job for them.
        # A replay of a batch that had rejects writes them again.
        if parsed.filter(F.col("reject_reason").isNotNull()).limit(1).count():
            rejects = ingest.rejected(parsed.drop("batch_id")).withColumn("batch_id", F.lit(batch_id))
            write_batch(rejects, self.paths["log_rejects"], ["batch_id"], POSITION_KEYS)

    def _ranges(self, spark: SparkSession, parsed: DataFrame, batch_id: int) -> None:
        self.ranges.add(coverage.line_ranges(parsed), batch_id)

    def _hours(self, spark: SparkSession, parsed: DataFrame, batch_id: int) -> None:
        counts = ingest.accepted(parsed).groupBy(hour_of(F.col("log_timestamp")).alias("hour")).agg(
            F.count(F.lit(1)).alias("total_logs"), F.count_if(analytics.is_error()).alias("errors"))
        self._add(spark, "hourly_counts", counts, ["hour"], batch_id)

    def _messages(self, spark: SparkSession, parsed: DataFrame, batch_id: int) -> None:
        """Count the batch's errors, and those of its messages that the day and
        component did not have before. Hashes of all messages seen are kept by
        day, and only those of the batch's days are read."""
        ts = F.col("log_timestamp")
        errors = ingest.accepted(parsed).filter(analytics.is_error())
        messages = errors.groupBy(day_of(ts).alias("day"), "component", F.xxhash64("message").alias("message_hash")).agg(
            F.count(F.lit(1)).alias("error_count"), F.max(ts).alias("last_error_max"))
        path, keys = self.paths["error_messages"], ["day", "component", "message_hash"]
        seen = read_stored(spark, path, schemas.ERROR_MESSAGES, batches=True).filter(
            (F.col("batch_id") < batch_id) & F.col("day").isin(touched_days(messages, "day")))
        new = messages.join(seen, keys, "left_anti").select(*keys, F.lit(batch_id).alias("batch_id"))
        write_batch(new, path, ["day", "batch_id"])
        stored = read_stored(spark, path, schemas.ERROR_MESSAGES, batches=True).filter(F.col("batch_id") == batch_id)
        counts = messages.withColumn("unique_errors", F.lit(0)).drop("message_hash").unionByName(
            stored.select("day", "component", F.lit(1).alias("unique_errors")), allowMissingColumns=True)
        self._add(spark, "error_totals", counts, ["day", "component"], batch_id)

    def _issues(self, spark: SparkSession, parsed: DataFrame, batch_id: int) -> None:
        counts = detect.daily_counts(ingest.accepted(parsed))
        totals = self._add(spark, "daily_counts", counts, ["batch_day", "component"], batch_id)
        found = self._snapshot(spark, "issue_detections", detect.daily_detections_from_counts(totals), batch_id)
        self._snapshot(spark, "issues", issue_ops.fold_issues(found), batch_id)

    def _snapshot(self, spark: SparkSession, name: str, df: DataFrame, batch_id: int) -> DataFrame:
        path = os.path.join(self.paths[name], f"batch_id={batch_id}")
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    def _add(self, spark: SparkSession, name: str, counts: DataFrame, keys: list[str], batch_id: int) -> DataFrame:
        """The totals after this batch: its counts and those before it."""
        before = previous_snapshot(spark, self.paths[name], batch_id)
        parts = counts if before is None else counts.unionByName(before)
        totals = parts.groupBy(*keys).agg(
            *[(F.max(c) if c.endswith("_max") else F.sum(c)).alias(c) for c in counts.columns if c not in keys])
        return self._snapshot(spark, name, totals, batch_id)

    def _progress(self, spark: SparkSession, lines: DataFrame, fresh: DataFrame, batch_id: int) -> None:
        """Per-file read progress after this batch: the previous snapshot,
        this batch's deliveries (latest read time) and its new positions
        (lines read, end of the last line) folded in one aggregation; one
        small row per file. Of the deliveries only file, host and time are read
        again; the raw lines are not kept.

        ``end_position`` is the offset just past the greatest delivered line,
        so a reader resumes at the start of the next complete line.
        """
        none_l = F.lit(None).cast("bigint")
        delivered = lines.select("file_path", "host", F.lit(0).cast("bigint").alias("lines_read"),
                                 none_l.alias("_last_offset"), none_l.alias("end_position"),
                                 F.col("read_at").alias("last_read"))
        new = fresh.select("file_path", "host", F.lit(1).cast("bigint").alias("lines_read"),
                           F.col("byte_offset").alias("_last_offset"),
                           (F.col("byte_offset") + F.octet_length("value") + F.lit(1)).alias("end_position"),
                           F.col("read_at").alias("last_read"))
        parts = delivered.unionByName(new)
        prev = previous_snapshot(spark, self.paths["progress"], batch_id)
        if prev is not None:
            parts = parts.unionByName(prev.select(*parts.columns))
        folded = [
            F.sum("lines_read").alias("lines_read"),
            F.max_by("end_position", "_last_offset").alias("end_position"),
            F.max("last_read").alias("last_read"),
            F.max("_last_offset").alias("_last_offset"),
        ]
        # By host first: a maximum of strings would have every task sort its lines.
        merged = parts.groupBy("file_path", "host").agg(*folded).groupBy("file_path").agg(F.max("host").alias("host"), *folded)
        self._snapshot(spark, "progress", merged, batch_id)


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The snapshot written by the greatest batch id under ``path``."""
    return spark.read.parquet(os.path.join(path, f"batch_id={numbered_folders(spark, path)[-1]}"))


def previous_snapshot(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """The latest snapshot of a batch before ``batch_id``."""
    earlier = [b for b in numbered_folders(spark, path) if b < batch_id]
    return spark.read.parquet(os.path.join(path, f"batch_id={earlier[-1]}")) if earlier else None


def start_log_stream(lines: DataFrame, out_dir: str, checkpoint: str, views: tuple[str, ...] = (),
                     trigger: dict | None = None, entries_table: str | None = None):
    """Start the log stream over a streaming DataFrame of deliveries.

    ``trigger`` defaults to a micro-batch every 5 seconds, the collector's
    poll interval; pass ``{"availableNow": True}`` to drain the input and stop.
    """
    job = LogStream(out_dir, views, entries_table)
    writer = lines.writeStream.foreachBatch(job).option("checkpointLocation", checkpoint)
    query = writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()
    return job, query


def start_directory_stream(spark: SparkSession, log_dir: str, out_dir: str, checkpoint: str,
                           views: tuple[str, ...] = VIEWS, pattern: str = "app*.log", trigger: dict | None = None):
    """Tail the application log files under ``log_dir`` (files growing in
    place) and run the log stream over them. The listing of the files is kept
    beside the checkpoint, which must then be a mounted path."""
    from fleetlog.sources.logfiles import register

    register(spark)
    reader = spark.readStream.format("fleetlog_logfiles").option("path", log_dir).option("pattern", pattern)
    lines = reader.option("state", checkpoint.removeprefix("file:").rstrip("/") + "_files.json").load()
    return start_log_stream(lines, out_dir, checkpoint, views, trigger)
