"""Column expressions that structure one application log line.

A line reads ``YYYY-MM-DD HH:MM:SS LEVEL [COMPONENT] MESSAGE``. Writers pad
the level to 5 characters and usually the component to 10 *inside* the
brackets, so ``[Database  ]`` is common; the parser keeps or strips that
padding on request.

The expressions are Java regular expressions evaluated by Spark, so parsing
runs in the JVM inside whole-stage code generation with the patterns compiled
once per task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlog.functions.text import WS

# The accepted layout, matched from the start of the stripped line:
# timestamp (ASCII digits), whitespace, level word (Unicode letters, digits,
# underscore), whitespace, a bracketed component of at least one character
# other than ']', whitespace, and a non-empty message: the rest of the line
# up to any '\n'. The pattern covers only the short head of the line; the
# message is taken by position, so a many-kilobyte message is not scanned.
HEAD_FIELDS = (
    r"\A([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})"
    + WS + r"+([\p{L}\p{N}_]+)"
    + WS + r"+\[([^\]]+)\]"
    + WS + r"+"
)
# The head must be followed by at least one message character.
HEAD_PATTERN = HEAD_FIELDS + r"(?=[^\n])"

# First run of ASCII digits directly followed by "ms" ("12.5ms" gives 5).
DURATION_PATTERN = r"([0-9]+)ms"
# Digits after the first "user_id=" or "user_id:" that is followed by digits.
USER_ID_PATTERN = r"user_id[=:]([0-9]+)"
# First three consecutive ASCII digits anywhere in the message ("1313ms"
# gives "131"); a pattern match, not an HTTP status.
CODE_PATTERN = r"[0-9]{3}"

# Reasons a delivered line does not become a log entry, in the order checked.
NO_MATCH = "no_match"
BAD_TIMESTAMP = "bad_timestamp"
RESPONSE_TIME_OVERFLOW = "response_time_overflow"
USER_ID_OVERFLOW = "user_id_overflow"


def head_of(line: Column) -> Column:
    """The matched head of a stripped line, or ``''`` when the line does not
    have the accepted layout."""
    return F.regexp_extract(line, HEAD_PATTERN, 0)


def head_field(head: Column, index: int) -> Column:
    """Field ``index`` of a head: 1 timestamp text, 2 level, 3 bracket text."""
    return F.regexp_extract(head, HEAD_FIELDS, index)


def head_fields(head: Column) -> Column:
    """``[timestamp text, level, bracket text]`` of a matched head.

    One rewrite of the head to ``ts]level]bracket`` and a split on ``]``
    replace three separate extractions; none of the three fields can
    contain ``]``. An unmatched (empty) head gives ``['']``.
    """
    return F.split(F.regexp_replace(head, HEAD_FIELDS, "$1]$2]$3"), "]", 3)


def message_of(line: Column, head: Column) -> Column:
    """The rest of the line after its head, up to any ``'\\n'``."""
    return F.substring_index(F.substr(line, F.length(head) + 1), "\n", 1)


def event_time(ts_text: Column) -> Column:
    """Timestamp text to ``timestamp_ntz``; NULL when the date or time does not
    exist (Feb 30, hour 24, second 60, year 0)."""
    return F.when(
        (ts_text != F.lit("")) & (F.substring(ts_text, 1, 4) != F.lit("0000")),
        ts_text.try_cast("timestamp_ntz"),
    )


def duration_text(message: Column) -> Column:
    """Digits of the first ``<digits>ms`` in the message, ``''`` if none.

    The substring test lets most messages skip the regular expression."""
    return F.when(F.instr(message, "ms") > 0, F.regexp_extract(message, DURATION_PATTERN, 1)).otherwise(F.lit(""))


def user_id_text(message: Column) -> Column:
    """Digits after the first ``user_id=``/``user_id:``, ``''`` if none."""
    return F.when(F.instr(message, "user_id") > 0, F.regexp_extract(message, USER_ID_PATTERN, 1)).otherwise(F.lit(""))


def digits_to_int(digits: Column) -> Column:
    """ASCII digit text to ``int``; NULL when empty or beyond 32 bits.

    The emptiness test comes first because a failing ``try_cast`` is far
    slower than a successful one, and most messages carry no number.
    """
    return F.when(digits != F.lit(""), digits.try_cast("int"))


def error_code_of(message: Column) -> Column:
    """First three consecutive ASCII digits of the message, NULL if none."""
    return F.nullif(F.regexp_extract(message, CODE_PATTERN, 0), F.lit(""))


def reject_reason(matched: Column, ts: Column, duration: Column, response_time: Column,
                  user_text: Column, user_id: Column) -> Column:
    """First failing check of a line, NULL when the line is accepted."""
    return (
        F.when(~matched, F.lit(NO_MATCH))
        .when(ts.isNull(), F.lit(BAD_TIMESTAMP))
        .when((duration != F.lit("")) & response_time.isNull(), F.lit(RESPONSE_TIME_OVERFLOW))
        .when((user_text != F.lit("")) & user_id.isNull(), F.lit(USER_ID_OVERFLOW))
    )
