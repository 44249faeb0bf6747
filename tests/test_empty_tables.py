"""Every query and job yields its columns on tables without rows."""

from __future__ import annotations

import os
import tempfile

import pytest

from fleetlog.__main__ import available
from fleetlog.sources import tables
from tests.conftest import tables_dir

NAMES = [getattr(tables, n) for n in ("LOG_LINES", "METRIC_SAMPLES", "ISSUES", "ISSUE_RESOLUTIONS", "ALERT_THRESHOLDS",
                                      "READ_POSITIONS", "PROBE_CHECKINS", "DEPLOYMENTS")]
#: Reports that have rows whatever the tables hold.
ALWAYS = {"init_tables", "log_statistics", "resource_summary", "health_score_capped", "health_score_linear", "health_report",
          "open_issue_count"}


@pytest.fixture(scope="module")
def empty(spark):
    folder = tempfile.mkdtemp(prefix="fleetlog-empty-")
    for name in NAMES:
        spark.read.parquet(tables.table_path(tables_dir("sf0.001"), name)).limit(0).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", sorted(available()))
def test_empty_tables(spark, empty, name):
    found = available()[name](spark, empty)
    rows = found.collect()
    assert found.columns and (name in ALWAYS or rows == [])
