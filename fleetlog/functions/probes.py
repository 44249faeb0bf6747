"""Column expressions that read host probe output.

A probe sample carries the raw text of a ``top``-style CPU line, a ``free``
``Mem:`` line, a ``df`` root file-system line, the process listing's line
count and an ``uptime`` line. These expressions reproduce the field picking
of the probe lines with built-in functions.
Every reading is NULL when it is missing, empty, non-numeric or out of range
for its column type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fields are separated by runs of blanks; leading blanks are ignored.
_BLANKS = " \t\n"
_FIELD_SPLIT = r"[ \t\n]+"

# The idle figure: after the last comma that is followed by optional spaces,
# a number, optional '%' signs and " id" (which "idle" also begins).
IDLE_PATTERN = r"(?s)\A.*, *([0-9.]*)%* id"
LOAD_PATTERN = r"load average:[ \t\n]*([^ \t\n]*)"


def field(line: Column, n: int) -> Column:
    """Field ``n`` (1-based) of a blank-separated line, NULL if absent."""
    parts = F.split(F.btrim(line, F.lit(_BLANKS)), _FIELD_SPLIT)
    return F.try_element_at(parts, F.lit(n))


def _number(text: Column, type_name: str) -> Column:
    """Cast non-empty text; empty text is skipped (a failing cast is slow)."""
    return F.when(F.length(text) > 0, text.try_cast(type_name))


def cpu_usage(cpu_line: Column) -> Column:
    """``100 - idle`` as ``decimal(5,2)``, rounded half away from zero."""
    idle_text = F.regexp_extract(cpu_line, IDLE_PATTERN, 1)
    idle = _number(idle_text, "decimal(38,18)")
    return (F.lit(100).cast("decimal(38,18)") - idle).try_cast("decimal(5,2)")


def memory_total_mb(mem_line: Column) -> Column:
    return _number(field(mem_line, 2), "int")


def memory_used_mb(mem_line: Column) -> Column:
    return _number(field(mem_line, 3), "int")


def memory_usage(total: Column, used: Column) -> Column:
    """``floor(100 * used / total)`` as ``decimal(5,2)``; NULL for a zero total.

    The probe divides at scale 2 before multiplying, which truncates the
    percent to a whole number (45.9 % is stored as 45.00).
    """
    q = F.try_divide(
        (used.cast("decimal(20,0)") * F.lit(100)), F.nullif(total, F.lit(0)).cast("decimal(20,0)")
    )
    return F.floor(q).try_cast("decimal(5,2)")


def _strip_unit(text: Column, unit: str) -> Column:
    return F.regexp_replace(text, unit, "")


def disk_total_gb(df_line: Column) -> Column:
    return _number(_strip_unit(field(df_line, 2), "G"), "int")


def disk_used_gb(df_line: Column) -> Column:
    return _number(_strip_unit(field(df_line, 3), "G"), "int")


def disk_usage(df_line: Column) -> Column:
    """Field 5 with ``%`` removed; read from the probe, not recomputed."""
    return _number(_strip_unit(field(df_line, 5), "%"), "decimal(5,2)")


def load_average(uptime_line: Column) -> Column:
    """First token after ``load average:`` without commas, ``decimal(4,2)``;
    a load of 100 or more does not fit and is NULL."""
    token = F.regexp_replace(F.regexp_extract(uptime_line, LOAD_PATTERN, 1), ",", "")
    return _number(token, "decimal(4,2)")
