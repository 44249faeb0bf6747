"""A fixed-size memory of which keys a table has, to leave out rows of other
tables before they are shuffled for a join."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits that Spark's bitmap functions keep in one row.
_BLOCK = 1 << 15


def only_keys_of(rows: DataFrame, key: str, others: DataFrame, other_key: str, bits: int = 27) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``others``.

    Every key of ``others`` sets one of ``2 ** bits`` bits, which go to all
    tasks (16 MB, whatever the number of keys). No row with a key of ``others``
    is lost. Some others stay, more of them the more keys there are, so an exact
    join must follow.
    """
    def cell(column: str) -> Column:
        return F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(1 << bits)) + 1

    blocks = others.select(cell(other_key).alias("cell")).groupBy(F.bitmap_bucket_number("cell").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits"))
    found = np.zeros((1 << bits) // 8, np.uint8)
    size = _BLOCK // 8
    for row in blocks.toLocalIterator():
        start = (row["block"] - 1) * size
        found[start : start + size] = np.frombuffer(row["bits"], np.uint8)
    shared = rows.sparkSession.sparkContext.broadcast(found)

    @F.pandas_udf("boolean")
    def known(cells: pd.Series) -> pd.Series:
        at = cells.to_numpy() - 1
        return pd.Series(((shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1).astype(bool))

    return rows.filter(F.col(key).isNotNull()).filter(known(cell(key)))


def mark_known(rows: DataFrame, key: Column, others: DataFrame, other_key: Column, bits: int = 27) -> DataFrame:
    """``rows`` with ``_known``: false only where ``others`` have no such key.

    The bits go to all tasks as a table of at most ``2 ** bits`` bits, so rows
    are told apart without a shuffle and without leaving the JVM.
    """
    def cell(column: Column) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(1 << bits)) + 1

    blocks = others.select(cell(other_key).alias("cell")).groupBy(F.bitmap_bucket_number("cell").alias("_block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("_bits"))
    placed = rows.withColumn("_cell", cell(key)).withColumn("_block", F.bitmap_bucket_number("_cell"))
    place = F.bitmap_bit_position("_cell")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    known = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    return placed.join(F.broadcast(blocks), "_block", "left").withColumn("_known", known).drop("_block", "_bits", "_cell")
