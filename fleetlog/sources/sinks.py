"""Partitioned Parquet sinks.

Writes use dynamic partition overwrite, so a re-run replaces exactly the
partitions it produces (a retried batch or a recomputed day) and leaves the
others in place; appends never duplicate a replaced partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def write_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace the partitions of ``path`` that ``df`` has rows for.

    The rows are first brought together by partition, so that a small one gets
    one file; adaptive execution splits large ones over several tasks."""
    (
        df.hint("rebalance", *map(F.col, partition_cols)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def read_stored(spark: SparkSession, path: str, schema: StructType, batches: bool = False) -> DataFrame:
    """The table stored at ``path``, which may hold no file yet.

    A partitioned write without rows leaves no file to take a schema from, so
    the schema is declared; a stream without input leaves no folder either.
    ``batches`` adds the ``batch_id`` partitions of tables that streams write.
    """
    if batches:
        schema = StructType([*schema.fields, StructField("batch_id", LongType())])
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def append(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Add rows to ``path``, brought together by partition as above."""
    df.hint("rebalance", *map(F.col, partition_cols)).write.mode("append").partitionBy(*partition_cols).parquet(path)


def path_exists(spark, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def numbered_folders(spark: SparkSession, path: str) -> list[int]:
    """The numbers N of the folders ``batch_id=N`` under ``path``, in order.
    They are read from the folder names, as a folder may have no rows."""
    if not path_exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = [status.getPath().getName() for status in found]
    return sorted(int(n.removeprefix("batch_id=")) for n in names if n.startswith("batch_id="))
