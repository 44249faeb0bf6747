"""Consecutive row numbers without a single-partition window.

``row_number()`` over a window with no partitioning moves every row into one
task. Here the rows are sorted by a range-partitioned ``orderBy``; each row's
``monotonically_increasing_id`` encodes its partition index (upper bits) and
its position inside the partition (lower 33 bits). A tiny aggregate with one
row per partition gives each partition its offset, which is broadcast back:
its size is bounded by the number of shuffle partitions, not by the data.

The tagged rows are checkpointed (written to the session's checkpoint
directory) before the sizes are counted, so the sizes and the rows come from
the same materialized partitions even if a re-execution, a lost executor or
a cached plan would partition them differently. The ordering columns must
identify rows uniquely for the numbering to be deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.workspace import ensure_checkpoint_dir

_LOW_BITS = 33


def number_rows(df: DataFrame, order: list[Column | str], name: str = "id", start: Column | int = 1) -> DataFrame:
    """Add ``name`` = ``start``, ``start + 1``, ... following ``order``.

    ``start`` may be a literal or a one-value column expression such as the
    result of a scalar subquery.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _LOW_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a global window over it is bounded and cheap.
    offsets = sizes.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before")
    )
    first = F.lit(start) if isinstance(start, int) else start
    numbered = ordered.join(F.broadcast(offsets), part == F.col("_part")).withColumn(
        name, (first + F.col("_before") + local).cast("bigint")
    )
    return numbered.drop("_mid", "_part", "_before")
