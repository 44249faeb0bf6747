"""Every query with a reference statement returns the same rows as the
statement does in DuckDB, on the smallest tables and on the odd copy."""

from __future__ import annotations

import pytest

from fleetlog.plans import queries as Q
from fleetlog.plans import streams as S
from fleetlog.plans.reference_sql import ORACLE_SQL
from tests.compare import diff, duck, rows_of_duck, rows_of_spark
from tests.conftest import tables_dir

NON_EMPTY = {"parse_logs", "ingest_logs", "log_rejects", "detect_issues", "fold_issues", "error_summary",
             "slowest_components", "hourly_error_rate", "ingest_metrics", "resource_alerts", "active_issues"}


def _query(name):
    return getattr(Q, name, None) or getattr(S, name)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, data, name):
    d = tables_dir(data)
    cols, want = rows_of_duck(duck(d), ORACLE_SQL[name])
    df = _query(name)(spark, d)
    assert df.columns == cols
    got = rows_of_spark(df)
    only_spark, only_duck = diff(got, want)
    assert not only_spark and not only_duck, (only_spark[:3], only_duck[:3])
    if name in NON_EMPTY:
        assert got, "two empty results always agree"
