"""Stack traces, put together from their lines and tied to their log entry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.functions.text import strip_ws
from fleetlog.operators.coverage import CHUNK_BITS

CAUSE = "Caused by: "
TRACE_STARTS = ("at ", "... ", CAUSE)


def with_line_before(lines: DataFrame, columns: list[str]) -> DataFrame:
    """``lines`` with ``before``, a struct of ``columns`` of the line directly
    before in the same file, or null.

    Lines are put in order by chunks of a file, and only the last line of each
    chunk is carried to the next, so no task orders a whole large file.
    """
    line = F.struct(*columns)
    chunked = lines.withColumn("_chunk", F.shiftright("byte_offset", CHUNK_BITS))
    within = F.lag(line).over(Window.partitionBy("file_path", "_chunk").orderBy("byte_offset"))
    ends = chunked.groupBy("file_path", "_chunk").agg(F.max_by(line, "byte_offset").alias("_end"))
    carried = F.lag("_end").over(Window.partitionBy("file_path").orderBy("_chunk"))
    return chunked.withColumn("_within", within).join(ends.select("file_path", "_chunk", carried.alias("_carried")), ["file_path", "_chunk"]).select(
        *lines.columns, F.coalesce("_within", "_carried").alias("before"))


def stack_traces(entries: DataFrame, rejects: DataFrame) -> DataFrame:
    """One row per unbroken run of trace lines among the rejected lines of a
    file, with the entry directly before it, if there is one."""
    fields = ["log_timestamp", "log_level", "component", "message"]
    text = strip_ws(F.col("value"))
    starts = [text.startswith(s) for s in TRACE_STARTS]
    bad = rejects.select("file_path", "byte_offset", F.when(starts[0] | starts[1] | starts[2], text).alias("trace"))
    lines = entries.select("file_path", "byte_offset", *fields).unionByName(bad, allowMissingColumns=True)
    traced = with_line_before(lines, ["byte_offset", *fields, "trace"]).filter("trace IS NOT NULL")
    begins = F.when(F.col("before.trace").isNull(), F.col("byte_offset"))
    order = Window.partitionBy("file_path").orderBy("byte_offset")
    runs = traced.withColumn("trace_offset", F.last(begins, ignorenulls=True).over(order))
    line = F.struct("byte_offset", "trace")
    first = F.min_by("before", "byte_offset")
    cause = F.max_by("trace", F.when(F.col("trace").startswith(CAUSE), F.col("byte_offset")))
    found = runs.groupBy("file_path", "trace_offset").agg(
        F.count(F.lit(1)).alias("trace_lines"), F.sort_array(F.collect_list(line)).alias("_lines"), cause.alias("_cause"), first.alias("_entry"))
    entry_offset = F.when(F.col("_entry.log_timestamp").isNotNull(), F.col("_entry.byte_offset"))
    return found.select(
        "file_path", "trace_offset", "trace_lines", F.array_join("_lines.trace", "\n").alias("trace"),
        F.when(F.col("_cause").startswith(CAUSE), F.substr("_cause", F.lit(len(CAUSE) + 1))).alias("root_cause"),
        entry_offset.alias("entry_offset"), *[F.col(f"_entry.{c}").alias(c) for c in fields])
