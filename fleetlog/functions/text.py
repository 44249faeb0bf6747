"""Text helpers: whitespace handling and fixed-point formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace code points of Python's str.isspace(): ASCII controls
# \t \n \v \f \r, the separators \x1c-\x1f, space, NEL, no-break space,
# ogham space mark, en quad through hair space (U+2000-U+200A), line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a Java regular-expression character class.
WS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing whitespace as ``str.strip()`` does.

    ``F.trim`` without a character set only removes ASCII spaces, so tabs,
    ``\\r`` and no-break spaces would survive it. ``btrim`` with an explicit
    set is a plain character scan, much cheaper than a regular expression.
    """
    return F.btrim(col, F.lit(WS_CHARS))


def fixed(col: Column, decimals: int) -> Column:
    """Format a double with ``decimals`` places and no digit grouping.

    Rounds the exact binary value half to even, which is what Python's
    ``f"{x:.1f}"`` does; ``format_number`` with a pattern uses Java's
    ``DecimalFormat`` (HALF_EVEN) without grouping separators.
    """
    pattern = "0" if decimals == 0 else "0." + "0" * decimals
    return F.call_function("format_number", col, F.lit(pattern))


def file_name(path: Column) -> Column:
    """Part of a path after its last ``/``."""
    return F.substring_index(path, "/", -1)


def directory(path: Column) -> Column:
    """Part of a path up to (not including) its last ``/``."""
    return F.regexp_extract(path, r"\A(.*)/", 1)
