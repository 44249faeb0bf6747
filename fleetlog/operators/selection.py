"""Row selection that keeps an expensive projection evaluated once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, cond: Column, cols: list[Column]) -> DataFrame:
    """Rows of ``df`` meeting ``cond``, projected to ``cols``.

    A plain ``filter`` on a column computed by a parse would be pushed below
    the parse (even into the Parquet scan) with the parse inlined into the
    predicate, so every row would be parsed twice. Emitting the kept rows
    through a generator (``inline`` of a one- or zero-element array)
    evaluates the parse once and keeps later filters above it.
    """
    return df.select(F.inline(F.when(cond, F.array(F.struct(*cols)))))
