"""Readers for the input tables of a deployment directory.

A tables directory holds one Parquet dataset per table (``<name>.parquet``):
``log_lines``, ``metric_samples``, ``issues``, ``issue_resolutions``,
``alert_thresholds``, ``read_positions``,
``probe_checkins`` and ``deployments``. Reads are lazy; Catalyst prunes
columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LOG_LINES = "log_lines"
METRIC_SAMPLES = "metric_samples"
ISSUES = "issues"
ISSUE_RESOLUTIONS = "issue_resolutions"
ALERT_THRESHOLDS = "alert_thresholds"
READ_POSITIONS = "read_positions"
PROBE_CHECKINS = "probe_checkins"
DEPLOYMENTS = "deployments"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LOG_LINES)


def metric_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, METRIC_SAMPLES)


def issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ISSUES)


def issue_resolutions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ISSUE_RESOLUTIONS)


def alert_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ALERT_THRESHOLDS)


def read_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, READ_POSITIONS)


def probe_checkins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PROBE_CHECKINS)


def deployments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DEPLOYMENTS)
