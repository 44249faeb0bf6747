"""The streaming queries of a deployment, run to completion over the
deliveries currently in the tables directory.

Each function starts the stream with ``availableNow`` (drain what is there,
then stop) under a fresh run directory with its own checkpoint, waits for
it, and returns the resulting table. A live deployment calls
:func:`fleetlog.streaming.logs.start_log_stream` or
:func:`fleetlog.streaming.metrics.start_metric_stream` with the default
processing-time triggers instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog import schemas
from fleetlog.functions.numeric import percent
from fleetlog.operators import ingest, issues as issue_ops, metrics as metric_ops
from fleetlog.workspace import run_dir
from fleetlog.sources import tables
from fleetlog.sources.sinks import read_stored
from fleetlog.streaming.common import parquet_stream
from fleetlog.streaming.logs import latest_snapshot, start_log_stream
from fleetlog.streaming.metrics import start_metric_stream

DRAIN = {"availableNow": True}


def _source(spark: SparkSession, d: str, name: str) -> DataFrame:
    path = tables.table_path(d, name)
    return parquet_stream(spark, path, spark.read.parquet(path).schema)


def _drain_logs(spark: SparkSession, d: str, job_name: str, views: tuple[str, ...]):
    out = run_dir(spark, job_name)
    job, query = start_log_stream(
        _source(spark, d, tables.LOG_LINES), os.path.join(out, "tables"), os.path.join(out, "checkpoint"), views, DRAIN
    )
    query.awaitTermination()
    return job


def stream_ingest_logs(spark: SparkSession, d: str) -> DataFrame:
    """Streaming ingestion drained to the end: the stored entries."""
    job = _drain_logs(spark, d, "stream_ingest_logs", ())
    return job.entries(spark).select(*ingest.ENTRY_COLUMNS)


def stream_tail_files(spark: SparkSession, d: str) -> DataFrame:
    """Per-file read progress kept by the stream: lines read, next offset, last read."""
    job = _drain_logs(spark, d, "stream_tail_files", ("progress",))
    return job.progress(spark).select(
        "file_path", "host", F.col("lines_read").cast("bigint"), F.col("end_position").cast("bigint"), "last_read"
    )


def stream_hourly_error_rate(spark: SparkSession, d: str) -> DataFrame:
    """Hourly error rate by event time, kept current by the stream; late lines count."""
    job = _drain_logs(spark, d, "stream_hourly_error_rate", ("hourly_error_rate",))
    return job.hourly_counts(spark).select(
        "hour", "total_logs", "errors", percent(F.col("errors"), F.col("total_logs"), 2).alias("error_rate_percent")
    )


def stream_error_summary(spark: SparkSession, d: str) -> DataFrame:
    """Per day and component error counts kept current by the stream."""
    job = _drain_logs(spark, d, "stream_error_summary", ("error_summary",))
    return job.error_summary(spark).select(
        "day", "component", "error_count", "unique_errors", "last_error"
    )


def stream_issues(spark: SparkSession, d: str) -> DataFrame:
    """Issue state kept current by the stream, batch by batch."""
    job = _drain_logs(spark, d, "stream_issues", ("issues",))
    return latest_snapshot(spark, job.paths["issues"]).select(*issue_ops.ISSUE_COLUMNS)


def _drain_metrics(spark: SparkSession, d: str, job_name: str, with_alerts: bool):
    out = run_dir(spark, job_name)
    thresholds = tables.alert_thresholds(spark, d) if with_alerts else None
    job, query = start_metric_stream(
        _source(spark, d, tables.METRIC_SAMPLES), os.path.join(out, "tables"), os.path.join(out, "checkpoint"),
        thresholds, DRAIN,
    )
    query.awaitTermination()
    return job


def stream_ingest_metrics(spark: SparkSession, d: str) -> DataFrame:
    """Streaming metric ingestion drained to the end: the stored metric rows."""
    job = _drain_metrics(spark, d, "stream_ingest_metrics", False)
    return read_stored(spark, job.paths["system_metrics"], schemas.SYSTEM_METRICS, batches=True).select(*metric_ops.METRIC_COLUMNS)


def stream_resource_alerts(spark: SparkSession, d: str) -> DataFrame:
    """Resource alerts kept current as samples arrive, late samples included."""
    job = _drain_metrics(spark, d, "stream_resource_alerts", True)
    return read_stored(spark, job.paths["resource_alerts"], schemas.RESOURCE_ALERTS).select(
        "host", "metric", "day", "issue_type", "severity", "samples", "over_warning", "over_critical", "peak"
    )
