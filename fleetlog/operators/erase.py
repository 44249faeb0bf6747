"""Erasure of one user's id from stored log lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlog.functions import logline


def _mention(user_id: int) -> str:
    """``user_id=`` or ``user_id:`` and the whole number, whatever its leading zeros."""
    return rf"(user_id[=:])0*{user_id}(?![0-9])"


def mentions(text: Column, user_id: int) -> Column:
    return text.contains("user_id") & text.rlike(_mention(user_id))


def without_user(text: Column, user_id: int) -> Column:
    """``text`` with the digits of every mention replaced by one ``#``."""
    return F.regexp_replace(text, _mention(user_id), "$1#")


def erase_from_entries(entries: DataFrame, user_id: int) -> DataFrame:
    """Entries without the user's id. What was taken from the digits of the id,
    as error codes can be, is read again from the new message."""
    message = F.col("message")
    erased = entries.withColumn("message", F.when(mentions(message, user_id), without_user(message, user_id)).otherwise(message))
    return erased.withColumns({
        "user_id": F.when(~F.col("user_id").eqNullSafe(user_id), F.col("user_id")),
        "response_time": logline.digits_to_int(logline.duration_text(message)),
        "error_code": logline.error_code_of(message),
    })


def erase_from_lines(lines: DataFrame, user_id: int) -> DataFrame:
    """Raw lines without the user's id."""
    return lines.withColumn("value", without_user(F.col("value"), user_id))
