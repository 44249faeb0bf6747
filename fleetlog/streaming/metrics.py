"""Streaming metric ingestion and live resource alerts.

Each micro-batch keeps the distinct samples not stored by earlier batches,
normalizes them, and appends metrics partitioned by ``(metric_date,
batch_id)`` and rejects by ``batch_id``. When alerts are enabled, the batch's
counts are added to those of its days, one row per host and metric, and the
days' alerts are written anew. A sample arriving late for an earlier day thus
updates that day's row, and no stored sample is read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.functions.time import day_of
from fleetlog.operators import metrics as metric_ops
from fleetlog.sources.sinks import read_stored
from fleetlog.streaming.common import drop_seen, earlier_keys, touched_days, write_batch
from fleetlog.streaming.logs import previous_snapshot

SAMPLE_KEYS = ["host", "sampled_at"]


class MetricStream:
    """Per-batch logic of the metric stream, writing under ``out_dir``."""

    def __init__(self, out_dir: str, thresholds: DataFrame | None = None):
        self.thresholds = thresholds
        self.paths = {n: os.path.join(out_dir, n) for n in ("system_metrics", "metric_rejects", "resource_alerts", "limit_counts")}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        distinct = batch.select(*metric_ops.SAMPLE_COLUMNS).distinct()
        seen = earlier_keys(spark, [self.paths["system_metrics"] + "_keys", self.paths["metric_rejects"]],
                            SAMPLE_KEYS, batch_id)
        fresh = drop_seen(distinct, seen, SAMPLE_KEYS)
        parsed = metric_ops.parse_samples(fresh).persist()
        try:
            good = parsed.filter(F.col("reason").isNull())
            metrics = good.select(*metric_ops.METRIC_COLUMNS).withColumn(
                "metric_date", day_of(F.col("metric_timestamp"))
            ).withColumn("batch_id", F.lit(batch_id))
            write_batch(metrics, self.paths["system_metrics"], ["metric_date", "batch_id"])
            # Accepted sample keys, kept apart because metric rows carry the
            # second-truncated time, not the raw sample time.
            keys = good.select(*SAMPLE_KEYS).withColumn("batch_id", F.lit(batch_id))
            write_batch(keys, self.paths["system_metrics"] + "_keys", ["batch_id"])
            rejects = parsed.filter(F.col("reason").isNotNull()).select(*metric_ops.SAMPLE_COLUMNS, "reason")
            write_batch(rejects.withColumn("batch_id", F.lit(batch_id)), self.paths["metric_rejects"], ["batch_id"])
            if self.thresholds is not None:
                counts = metric_ops.limit_counts(good.select(*metric_ops.METRIC_COLUMNS), self.thresholds)
                self._alerts(spark, counts, touched_days(metrics, "metric_date"), batch_id)
        finally:
            parsed.unpersist()

    def _alerts(self, spark: SparkSession, counts: DataFrame, days: list, batch_id: int) -> None:
        """Add new counts to those that their days had before, and replace the
        days' alerts."""
        path = self.paths["limit_counts"]
        parts = counts
        for day in days:
            before = previous_snapshot(spark, os.path.join(path, f"day={day}"), batch_id)
            if before is not None:
                parts = parts.unionByName(before.withColumn("day", F.lit(day)))
        totals = parts.groupBy("host", "metric", "day").agg(
            *[F.sum(c).alias(c) for c in ("samples", "over_warning", "over_critical")], F.max("peak").alias("peak"))
        write_batch(totals.withColumn("batch_id", F.lit(batch_id)), path, ["day", "batch_id"])
        stored = read_stored(spark, path, totals.schema, batches=True).filter(F.col("batch_id") == batch_id)
        write_batch(metric_ops.alerts_from_counts(stored), self.paths["resource_alerts"], ["day"])


def start_metric_stream(samples: DataFrame, out_dir: str, checkpoint: str, thresholds: DataFrame | None = None,
                        trigger: dict | None = None):
    """Start the metric stream; ``trigger`` defaults to one micro-batch per
    60 seconds, the probe interval."""
    job = MetricStream(out_dir, thresholds)
    writer = samples.writeStream.foreachBatch(job).option("checkpointLocation", checkpoint)
    query = writer.trigger(**(trigger or {"processingTime": "60 seconds"})).start()
    return job, query
