"""Numeric helpers: exact percentages and rounding rules.

Two rounding rules appear in the reports: decimal arithmetic rounds ties away
from zero (``F.round``), float arithmetic rounds ties to even (``F.bround``).
Percentages are computed in decimal so that ``100 * part / total`` rounds the
exact rational, not a binary approximation of it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: Column, total: Column, decimals: int) -> Column:
    """``100 * part / total`` rounded half away from zero, as a double.

    NULL when ``total`` is 0 or NULL. The division runs on ``decimal(38, 10)``
    operands; the quotient keeps enough scale that HALF_UP rounding at
    ``decimals`` places is exact for any realistic count.
    """
    num = (part.cast("decimal(38,0)") * F.lit(100)).cast("decimal(38,10)")
    den = F.nullif(total, F.lit(0)).cast("decimal(38,0)")
    return F.round(F.try_divide(num, den), decimals).cast("double")


def ratio(part: Column, total: Column) -> Column:
    """``part / total`` as a double, NULL when ``total`` is 0 or NULL."""
    return F.try_divide(part.cast("double"), F.nullif(total, F.lit(0)).cast("double"))




def round_half_even(col: Column, decimals: int = 0) -> Column:
    """Round half to even (SQL ``ROUND`` of a double on most systems)."""
    return F.bround(col, decimals)
