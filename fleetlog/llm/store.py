"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetlog.workspace import run_dir


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and return the table. Later steps
    read it instead of computing ``df`` again, also after lost executors."""
    path = f"{run_dir(df.sparkSession, name)}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
