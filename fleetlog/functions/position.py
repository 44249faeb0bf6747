"""Offsets of lines in files that are emptied and filled again in place.

The offsets of a file's n-th content begin at ``(n - 1) * 2**48``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BITS = 48


def generation_of(byte_offset: Column) -> Column:
    """Which content of its file a line belongs to, from 1."""
    return F.shiftright(byte_offset, _BITS) + 1


def offset_in_content(byte_offset: Column) -> Column:
    """The line's place in that content."""
    return byte_offset.bitwiseAND(F.lit((1 << _BITS) - 1))
