"""Builders for small hand-made inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetlog import schemas

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def lines_df(spark: SparkSession, values: list[str], file_path: str = "/var/log/shop/h1/w0/app_20260301.log",
             host: str = "h1", read_at: dt.datetime = T0) -> DataFrame:
    """Deliveries of ``values`` at consecutive byte offsets of one file."""
    rows, offset = [], 0
    for i, v in enumerate(values):
        rows.append((host, file_path, offset, read_at + dt.timedelta(seconds=i), v))
        offset += len(v.encode("utf-8")) + 1
    return spark.createDataFrame(rows, schemas.LOG_LINES)


def entry_lines(n: int, level: str, component: str, message: str, ts: str = "2026-03-01 10:00:00") -> list[str]:
    """``n`` well-formed lines with the writer's padding."""
    return [f"{ts} {level:<5} [{component:<10}] {message}" for _ in range(n)]
