"""Log ingestion: collector deliveries to typed log entries and rejects.

A collector delivers ``(host, file_path, byte_offset, read_at, value)`` rows.
A restart re-reads the start of a file and some deliveries repeat whole rows,
so a file position can arrive several times. Ingestion keeps each position
once, at its earliest delivery, and splits the lines into accepted entries
and rejected lines with a reason. Lines are parsed before repeats are removed,
so that only the parsed fields a query uses are shuffled, not the raw text.
Identical text at two positions is two entries: nothing is deduplicated on
content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.functions import logline
from fleetlog.functions.text import strip_ws
from fleetlog.functions.text import directory, file_name
from fleetlog.operators.selection import keep_where

DELIVERY_COLUMNS = ["host", "file_path", "byte_offset", "read_at"]
ENTRY_FIELDS = [
    "log_timestamp",
    "log_level",
    "component",
    "message",
    "response_time",
    "error_code",
    "user_id",
]
ENTRY_COLUMNS = DELIVERY_COLUMNS + ENTRY_FIELDS
REJECT_COLUMNS = ["file_path", "byte_offset", "read_at", "value", "reason"]

APP_PREFIX = "app"
APP_SUFFIX = ".log"


def is_app_log(path: Column, prefix: str = APP_PREFIX, suffix: str = APP_SUFFIX) -> Column:
    """True for files named ``<prefix>*<suffix>`` (case-sensitive)."""
    name = file_name(path)
    return name.startswith(prefix) & name.endswith(suffix)


def app_log_lines(lines: DataFrame, prefix: str = APP_PREFIX, suffix: str = APP_SUFFIX) -> DataFrame:
    """Deliveries from application log files only (``.log.1``, ``trace_*`` and
    ``.txt`` files are ignored)."""
    return lines.filter(is_app_log(F.col("file_path"), prefix, suffix))


def first_deliveries(lines: DataFrame) -> DataFrame:
    """One row per ``(file_path, byte_offset)``: its earliest delivery, for raw
    and for parsed lines. Rows of one position and read time are copies.

    Planned as a ranked window with a group limit of one: Spark applies the
    limit on the map side before the shuffle, so a position delivered many
    times costs one row per map task, not one per delivery, and a heavily
    re-delivered file cannot pile up in a single reducer.
    """
    order = Window.partitionBy("file_path", "byte_offset").orderBy("read_at")
    return (
        lines.withColumn("_delivery", F.row_number().over(order))
        .filter(F.col("_delivery") == 1)
        .drop("_delivery")
    )


def parse_deliveries(lines: DataFrame, trim_component: bool = True) -> DataFrame:
    """Add the parsed fields and ``reject_reason`` to every delivery row.

    The parse runs as a chain of projections, each computing one intermediate
    (stripped line, head, message, extracted digit runs) exactly once;
    Catalyst keeps them apart instead of inlining an expensive expression
    into every field that uses it.
    """
    col = F.col
    stripped = lines.select(*DELIVERY_COLUMNS, "value", strip_ws(col("value")).alias("_line"))
    headed = stripped.withColumn("_head", logline.head_of(col("_line")))
    fields = headed.select("*", logline.head_fields(col("_head")).alias("_fields"))
    split = fields.select(
        *DELIVERY_COLUMNS,
        "value",
        (col("_head") != F.lit("")).alias("_matched"),
        F.get(col("_fields"), 0).alias("_ts"),
        F.get(col("_fields"), 1).alias("log_level"),
        F.get(col("_fields"), 2).alias("_bracket"),
        logline.message_of(col("_line"), col("_head")).alias("message"),
    )
    digits = split.select(
        "*",
        logline.duration_text(col("message")).alias("_duration"),
        logline.user_id_text(col("message")).alias("_user"),
    )
    typed = digits.select(
        "*",
        logline.event_time(col("_ts")).alias("log_timestamp"),
        (strip_ws(col("_bracket")) if trim_component else col("_bracket")).alias("component"),
        logline.digits_to_int(col("_duration")).alias("response_time"),
        logline.error_code_of(col("message")).alias("error_code"),
        logline.digits_to_int(col("_user")).alias("user_id"),
    )
    reason = logline.reject_reason(
        col("_matched"), col("log_timestamp"), col("_duration"), col("response_time"),
        col("_user"), col("user_id"),
    )
    return typed.select(*DELIVERY_COLUMNS, "value", *ENTRY_FIELDS, reason.alias("reject_reason"))


def accepted(parsed: DataFrame) -> DataFrame:
    """Accepted rows of :func:`parse_deliveries` in entry layout."""
    return keep_where(parsed, F.col("reject_reason").isNull(), [F.col(c) for c in ENTRY_COLUMNS])


def rejected(parsed: DataFrame) -> DataFrame:
    """Rejected rows of :func:`parse_deliveries`, raw line kept unchanged."""
    cols = [F.col(c) for c in ("file_path", "byte_offset", "read_at", "value")] + [F.col("reject_reason").alias("reason")]
    return keep_where(parsed, F.col("reject_reason").isNotNull(), cols)


def parse_logs(lines: DataFrame, trim_component: bool = True) -> DataFrame:
    """Structure every delivered line, whatever its file, repeats kept.

    One output row per accepted input row. With ``trim_component=False`` the
    component keeps the writer's padding (``'Database  '``) exactly as it
    stands between the brackets.
    """
    return accepted(parse_deliveries(lines, trim_component))


def ingest_parsed(lines: DataFrame, trim_component: bool = True) -> DataFrame:
    """Parsed first deliveries of application log files, accepted and rejected.

    ``value`` stays with rejected lines only; of the others the shuffle
    carries the parsed fields."""
    parsed = parse_deliveries(app_log_lines(lines), trim_component)
    return first_deliveries(parsed.withColumn("value", F.when(F.col("reject_reason").isNotNull(), F.col("value"))))


def _entries_of(parsed: DataFrame) -> DataFrame:
    """Accepted rows of :func:`ingest_parsed`. The filter stays above the
    removal of repeats, so the parse is not repeated for it."""
    return parsed.filter(F.col("reject_reason").isNull()).select(*ENTRY_COLUMNS)


def ingest_entries(lines: DataFrame, trim_component: bool = True) -> DataFrame:
    """Typed log entries: one per accepted application-log file position."""
    return _entries_of(ingest_parsed(lines, trim_component))


def log_rejects(lines: DataFrame) -> DataFrame:
    """Application-log positions whose line is not accepted, with the first
    failing reason: ``no_match``, ``bad_timestamp``, ``response_time_overflow``
    or ``user_id_overflow``."""
    bad = ingest_parsed(lines).filter(F.col("reject_reason").isNotNull())
    return bad.withColumnRenamed("reject_reason", "reason").select(*REJECT_COLUMNS)


def padded_entries(lines: DataFrame) -> DataFrame:
    """Entries as :func:`ingest_entries` with the component's bracket padding kept."""
    return ingest_entries(lines, trim_component=False)


def latest_file_per_directory(lines: DataFrame) -> DataFrame:
    """Deliveries of the newest application log file of each directory only.

    The newest file is the lexicographically greatest name (byte order) among
    matching names in the directory, which is how a tail-the-newest-file
    collector picks its input. The per-directory maximum is a small aggregate
    (one row per directory), joined back on the directory.
    """
    app = app_log_lines(lines).withColumn("_dir", directory(F.col("file_path")))
    # Paths of one directory share the prefix, so the greatest path carries the
    # greatest name; strings compare in UTF-8 byte order.
    newest = app.groupBy("_dir").agg(F.max("file_path").alias("_newest"))
    return (
        app.join(newest, "_dir")
        .filter(F.col("file_path") == F.col("_newest"))
        .drop("_dir", "_newest")
    )


def scan_latest_log_file(lines: DataFrame) -> DataFrame:
    """Entries of the newest application log file per directory."""
    return ingest_entries(latest_file_per_directory(lines))


def unread_deliveries(lines: DataFrame, positions: DataFrame) -> DataFrame:
    """Deliveries at or past each file's saved read position.

    Files without a saved position are unread from the start. The positions
    table has one row per file; the join is on ``file_path``, so a hot file
    does not matter beyond its own position row, and Spark broadcasts the
    positions side when its measured size allows.
    """
    saved = positions.select("file_path", F.col("position").alias("_position"))
    return (
        lines.join(saved, "file_path", "left")
        .filter(F.col("_position").isNull() | (F.col("byte_offset") >= F.col("_position")))
        .select(*lines.columns)
    )


def next_positions(unread: DataFrame, positions: DataFrame) -> DataFrame:
    """Where each file of ``unread`` is to be read from next: ``file_path,
    host, position, saved_at``.

    That is the first line end, counted from the old position, at which no
    delivered line begins. A line that is still on its way is thus read later,
    even if lines behind it have come.
    """
    files = unread.groupBy("file_path").agg(F.max("host").alias("host"), F.max("read_at").alias("saved_at"))
    old = positions.select("file_path", F.col("position").alias("_old"))
    begins = files.join(old, "file_path", "left").select("file_path", F.coalesce("_old", F.lit(0)).cast("bigint").alias("_at"))
    ends = unread.select("file_path", (F.col("byte_offset") + F.octet_length("value") + 1).cast("bigint").alias("_at"))
    starts = unread.select("file_path", F.col("byte_offset").alias("_at"))
    free = begins.union(ends).join(starts, ["file_path", "_at"], "left_anti")
    return free.groupBy("file_path").agg(F.min("_at").alias("position")).join(files, "file_path").select(
        "file_path", "host", "position", "saved_at")


def resume_entries(lines: DataFrame, positions: DataFrame) -> DataFrame:
    """Entries of unread positions only (a restart that resumes from the
    saved read positions)."""
    return ingest_entries(unread_deliveries(app_log_lines(lines), positions))
