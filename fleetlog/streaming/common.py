"""Shared pieces of the streaming jobs: sources, triggers and the
per-batch position bookkeeping."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlog.schemas import LOG_LINES, METRIC_SAMPLES
from fleetlog.sources.sinks import path_exists, read_stored


def parquet_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing under ``path``, oldest first.

    ``path`` is a directory of files, or a single file, which the file
    source watches through its parent directory and a name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not is_directory(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def earlier_keys(spark: SparkSession, paths: list[str], keys: list[str], batch_id: int) -> DataFrame | None:
    """Keys stored by batches before ``batch_id`` in the given tables.

    The tables are partitioned by ``batch_id``, so the filter prunes
    partitions; a replayed batch never sees its own earlier output.
    """
    key_schema = StructType([f for f in (*LOG_LINES.fields, *METRIC_SAMPLES.fields) if f.name in keys and f.name != "host"])
    if "host" in keys:
        key_schema = key_schema.add("host", "string")

    def read(p):
        return read_stored(spark, p, key_schema, batches=True).filter(F.col("batch_id") < batch_id).select(*keys)

    parts = [read(p) for p in paths if path_exists(spark, p)]
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def drop_seen(batch: DataFrame, seen: DataFrame | None, keys: list[str]) -> DataFrame:
    """Rows of ``batch`` whose keys were not stored before.

    The stored keys are first narrowed to those the batch contains with a
    semi join whose small side is the batch, then removed with an anti join;
    neither join shuffles the stored table by itself being the small side.
    """
    if seen is None:
        return batch
    present = seen.join(batch.select(*keys).distinct(), keys, "left_semi")
    return batch.join(present, keys, "left_anti")


def write_batch(df: DataFrame, path: str, partition_cols: list[str], sort_cols: list[str] | None = None) -> None:
    """Overwrite exactly the partitions this batch produces, optionally
    sorting rows within each output file so Parquet statistics are tight."""
    if sort_cols:
        df = df.sortWithinPartitions(*sort_cols)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def persist_in_parts(lines: DataFrame, parse: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``parse`` makes of ``lines``, cached in parts whose size does not
    grow with the batch. A task reads a cached part whole, whatever columns it needs.

    The lines are dealt out by reading time, as dealing them out without a key
    would sort them. Spark fits cached parts to their size only if told so.
    """
    conf, name = lines.sparkSession.conf, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    before = conf.get(name)
    conf.set(name, "true")
    try:
        return parse(lines.hint("rebalance", F.col("read_at"))).persist()
    finally:
        conf.set(name, before)


def touched_days(df: DataFrame, col: str) -> list:
    """The distinct dates of a batch, for pruning."""
    return [r[0] for r in df.select(col).distinct().collect() if r[0] is not None]
