"""Physical plan properties: pruning, pushdown and no Python in hot paths."""

from __future__ import annotations

from fleetlog.plans import queries as Q
from tests.conftest import tables_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_batch_queries(spark):
    d = tables_dir("sf0.001")
    for name in ["error_summary", "detect_issues_live", "ingest_metrics", "health_score_capped", "top_errors",
                 "user_activity_summary", "resource_alerts", "active_issues", "merge_issues"]:
        plan = _plan(getattr(Q, name)(spark, d))
        for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert node not in plan, (name, node)


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(Q.open_issue_count(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<resolved:boolean>" in plan


def test_detection_rules_share_one_aggregation_exchange(spark):
    plan = _plan(Q.detect_issues_live(spark, tables_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning(host") == 2  # the counts, then their windows


def test_retention_prunes_date_partitions(spark):
    df = Q.apply_retention(spark, tables_dir("sf0.001"))
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(log_date" in plan
    assert df.filter("log_timestamp < '2026-03-02'").count() == 0


def test_window_queries_prune_stored_date_partitions(spark, tmp_root):
    import os

    from fleetlog.operators import analytics, ingest
    from fleetlog.plans import jobs
    from fleetlog.sources import tables

    out = os.path.join(tmp_root, "stored")
    paths = jobs.ingest_logs_job(tables.log_lines(spark, tables_dir("sf0.001")), out)
    stored = spark.read.parquet(paths["log_entries"])
    df = analytics.error_summary(stored, "2026-03-09 00:00:00")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(log_date" in plan
    raw = analytics.error_summary(ingest.ingest_entries(tables.log_lines(spark, tables_dir("sf0.001"))), "2026-03-09 00:00:00")
    assert sorted(df.collect()) == sorted(raw.collect())


def test_command_line_lists_every_query():
    from fleetlog.__main__ import available

    names = set(available())
    assert {"ingest_logs", "error_summary", "stream_issues", "replay_issue_state", "host_silence"} <= names
    assert len(names) >= 70


def test_dedupe_collapses_redeliveries_before_the_shuffle(spark):
    from fleetlog.operators import ingest
    from fleetlog.sources import tables

    plan = _plan(ingest.ingest_entries(tables.log_lines(spark, tables_dir("sf0.001"))))
    limit_at = plan.find("WindowGroupLimit")
    assert "Partial" in plan and limit_at >= 0
    partial = plan.rfind("WindowGroupLimit")
    assert plan.find("Exchange hashpartitioning(file_path", limit_at) < partial


def test_detection_reads_the_deliveries_once(spark):
    from fleetlog.operators import detect, ingest
    from fleetlog.sources import tables

    # Earlier tests may have cached equal plans; inspect a fresh one.
    spark.catalog.clearCache()
    df = detect.daily_detections(ingest.ingest_entries(tables.log_lines(spark, tables_dir("sf0.001"))))
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert plan.count("FileScan parquet") == 1


def test_removal_of_repeats_shuffles_no_line_text(spark):
    plan = _plan(Q.hourly_level_counts(spark, tables_dir("sf0.001")))
    mapped = plan[plan.index("Exchange hashpartitioning(file_path"):].splitlines()
    project = next(line for line in mapped if "Project [" in line)
    columns = project[project.index("["):].split(" AS reject_reason")[0].split(", ")
    assert "log_level" in project and not any(c.startswith(("value#", "message#")) for c in columns)


def test_file_inventory_groups_no_lines_before_the_shuffle(spark):
    """Lines are dealt out by position before any step that keeps them in memory."""
    plan = _plan(Q.scan_log_files(spark, tables_dir("sf0.001")))
    below = plan[plan.rindex("Exchange hashpartitioning(file_path"):]
    assert "FileScan" in below and not [node for node in ("Sort", "Aggregate", "Window") if node in below]
