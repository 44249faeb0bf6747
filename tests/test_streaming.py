"""Streaming jobs: results equal the batch jobs after the input is drained,
across restarts from the checkpoint and replays of a batch."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from fleetlog.operators import detect, ingest, issues as issue_ops, metrics as metric_ops
from fleetlog.sources import tables
from fleetlog.streaming.common import parquet_stream, persist_in_parts
from fleetlog.streaming.logs import LogStream, latest_snapshot, start_log_stream
from fleetlog.streaming.metrics import MetricStream, start_metric_stream
from tests.conftest import tables_dir
from tests.helpers import entry_lines, lines_df

DRAIN = {"availableNow": True}


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _split_by_read_at(df, out: str, parts: int):
    """Write ``df`` as ``parts`` files in read_at order, oldest first."""
    ranked = df.withColumn("_part", F.ntile(parts).over(__import__("pyspark.sql").sql.Window.orderBy("read_at")))
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(out, f"part{i:03d}")
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _land(paths, landing, upto):
    """Move the first ``upto`` prepared files into the landing directory."""
    os.makedirs(landing, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                target = os.path.join(landing, f"{i:03d}-{f}")
                if not os.path.exists(target):
                    shutil.copy(os.path.join(p, f), target)


def test_log_stream_restart_equals_batch(spark):
    d = tables_dir("odd")
    lines = tables.log_lines(spark, d)
    work = tempfile.mkdtemp(prefix="fleetlog-stream-")
    parts = _split_by_read_at(lines, os.path.join(work, "prepared"), 4)
    landing = os.path.join(work, "landing")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    views = ("hourly_error_rate", "error_summary", "issues", "progress")
    _land(parts, landing, 2)
    job, q = start_log_stream(parquet_stream(spark, landing, lines.schema, 1), out, ckpt, views, DRAIN)
    q.awaitTermination()
    _land(parts, landing, 4)
    job, q = start_log_stream(parquet_stream(spark, landing, lines.schema, 1), out, ckpt, views, DRAIN)
    q.awaitTermination()
    got = job.entries(spark).select(*ingest.ENTRY_COLUMNS)
    assert _same(got, ingest.ingest_entries(lines))
    want_issues = issue_ops.fold_issues(detect.daily_detections(ingest.ingest_entries(lines)))
    from fleetlog.streaming.logs import latest_snapshot

    assert _same(latest_snapshot(spark, job.paths["issues"]).select(*issue_ops.ISSUE_COLUMNS), want_issues)
    progress = job.progress(spark).select("file_path", "lines_read", "end_position")
    from fleetlog.operators import collector

    assert _same(progress, collector.tail_progress(lines).select("file_path", "lines_read", "end_position"))


def test_replayed_batch_changes_nothing(spark):
    d = tables_dir("sf0.001")
    lines = tables.log_lines(spark, d)
    out = tempfile.mkdtemp(prefix="fleetlog-replay-")
    job = LogStream(out, ("error_summary", "hourly_error_rate", "issues"))
    first, second = lines.filter("read_at < '2026-03-05'"), lines.filter("read_at >= '2026-03-05'")
    job(first, 0)
    job(second, 1)
    before = job.entries(spark).count()
    views = [job.error_summary, job.hourly_counts, lambda s: latest_snapshot(s, job.paths["issues"])]
    shown = [sorted(map(str, view(spark).collect())) for view in views]
    job(second, 1)
    assert shown == [sorted(map(str, view(spark).collect())) for view in views] and all(shown)
    assert job.entries(spark).count() == before == ingest.ingest_entries(lines).count()


def test_metric_stream_equals_batch(spark):
    d = tables_dir("odd")
    samples = tables.metric_samples(spark, d)
    work = tempfile.mkdtemp(prefix="fleetlog-mstream-")
    job, q = start_metric_stream(parquet_stream(spark, tables.table_path(d, "metric_samples"), samples.schema),
                                 os.path.join(work, "out"), os.path.join(work, "ckpt"),
                                 tables.alert_thresholds(spark, d), DRAIN)
    q.awaitTermination()
    got = spark.read.parquet(job.paths["system_metrics"]).select(*metric_ops.METRIC_COLUMNS)
    assert _same(got, metric_ops.normalize_metrics(samples))
    alerts = spark.read.parquet(job.paths["resource_alerts"]).select(
        "host", "metric", "day", "issue_type", "severity", "samples", "over_warning", "over_critical", "peak")
    assert _same(alerts, metric_ops.resource_alerts(metric_ops.normalize_metrics(samples),
                                                    tables.alert_thresholds(spark, d)))


def test_a_day_that_turns_healthy_loses_its_issue(spark):
    job = LogStream(os.path.join(tempfile.mkdtemp(prefix="fleetlog-day-"), "out"), ("issues",))
    info = entry_lines(60, "INFO", "API", "ok")
    job(lines_df(spark, info[:1]), 0)  # a healthy first batch
    job(lines_df(spark, entry_lines(1, "ERROR", "API", "boom"), "/var/log/shop/h1/w1/app_20260301.log"), 1)
    assert latest_snapshot(spark, job.paths["issues"]).count() > 0
    job(lines_df(spark, info, "/var/log/shop/h1/w2/app_20260301.log"), 2)
    assert latest_snapshot(spark, job.paths["issues"]).count() == 0


def test_batches_of_rejects_only(spark):
    job = LogStream(os.path.join(tempfile.mkdtemp(prefix="fleetlog-bad-"), "out"))
    for batch in range(2):
        job(lines_df(spark, ["not a log line"] * 3, f"/var/log/shop/h1/w{batch}/app_20260301.log"), batch)
    assert job.entries(spark).count() == 0


def test_healthy_metric_batches_in_a_row(spark):
    samples = tables.metric_samples(spark, tables_dir("sf0.001"))
    good = metric_ops.parse_samples(samples).filter("reason is null").select(*metric_ops.SAMPLE_COLUMNS).limit(20)
    job = MetricStream(tempfile.mkdtemp(prefix="fleetlog-good-"))
    job(good, 0)
    job(good, 1)  # nothing new
    stored = spark.read.parquet(job.paths["system_metrics"])
    assert stored.filter("batch_id = 0").count() == stored.count() > 0


def test_a_batch_does_not_read_stored_entries(spark):
    job = LogStream(os.path.join(tempfile.mkdtemp(prefix="fleetlog-once-"), "out"))
    lines = lines_df(spark, entry_lines(6, "INFO", "API", "ok"))
    job(lines.filter("byte_offset < 100"), 0)
    entries = job.paths["log_entries"]
    os.rename(entries, entries + "_away")
    job(lines, 1)
    assert job.entries(spark).count() + spark.read.parquet(entries + "_away").count() == 6


def test_a_batch_keeps_no_raw_lines(spark, monkeypatch):
    """While the views are counted, only the parsed lines are cached."""
    spark.catalog.clearCache()
    job = LogStream(os.path.join(tempfile.mkdtemp(prefix="fleetlog-cache-"), "out"), ("progress",))
    cached = spark.sparkContext._jsc.sc().getPersistentRDDs
    before, during = cached().size(), []
    monkeypatch.setattr(job, "_rejects", lambda *step: during.append(cached().size()))
    job(lines_df(spark, entry_lines(3, "INFO", "API", "ok")), 0)
    assert during == [before + 1]
    assert job.progress(spark).select("lines_read").collect() == [(3,)]


def test_parts_of_a_cached_batch_do_not_grow(spark):
    """A larger batch is cached in more parts, beyond the partitions of a shuffle."""
    lines = spark.range(200_000).select(F.timestamp_seconds("id").cast("timestamp_ntz").alias("read_at"), F.uuid().alias("value"))
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "100k")
    try:
        cached = persist_in_parts(lines, lambda rows: rows.withColumn("size", F.length("value")))
        parts = cached.groupBy(F.spark_partition_id()).count().collect()
        cached.unpersist()
    finally:
        spark.conf.set(setting, before)
    assert len(parts) > 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sum(n for _, n in parts) == 200_000 and max(n for _, n in parts) < 10_000
