"""Batch jobs that write tables.

Each job takes DataFrames and an output directory it owns, writes with
dynamic partition overwrite (so a re-run replaces exactly what it
recomputes), and returns the paths it wrote.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from fleetlog import schemas
from fleetlog.functions.time import day_of
from fleetlog.operators import coverage, erase, ingest, metrics as metric_ops, rollup
from fleetlog.sources.entry_table import EntryTable, is_table_name
from fleetlog.sources.ranges import RangeTable
from fleetlog.sources.sinks import read_stored, write_partitions
from fleetlog.workspace import ensure_checkpoint_dir

#: Outcome of lines that became entries; that of others is the reason.
ACCEPTED = "accepted"


def stamped(entries: DataFrame) -> DataFrame:
    """Entries as they are stored: with their load time and event date."""
    return entries.withColumn("created_at", F.localtimestamp()).withColumn("log_date", day_of(F.col("log_timestamp")))


def ingest_logs_job(lines: DataFrame, out_dir: str) -> dict[str, str]:
    """Parse every application log file once per position; write entries
    partitioned by event date and rejects partitioned by reason.

    One pass writes all parsed lines by outcome and date. The entries are its
    folder of accepted lines, and :func:`read_rejects` reads the others.
    """
    parsed = ingest.ingest_parsed(lines)
    path = os.path.join(out_dir, "parsed_lines")
    outcome = F.coalesce("reject_reason", F.lit(ACCEPTED))
    write_partitions(stamped(parsed.withColumn("outcome", outcome).drop("reject_reason")), path, ["outcome", "log_date"])
    return {"log_entries": os.path.join(path, f"outcome={ACCEPTED}"), "log_rejects": path}


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """The rejected lines that :func:`ingest_logs_job` stored."""
    schema = StructType([*schemas.LOG_ENTRIES.fields, StructField("value", StringType()), StructField("outcome", StringType())])
    rejects = read_stored(spark, path, schema).filter(F.col("outcome") != ACCEPTED)
    return rejects.withColumnRenamed("outcome", "reason").select(*ingest.REJECT_COLUMNS)


def store_lines(lines: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Store the lines of a batch that no earlier batch stored, each at its
    earliest delivery, and return the ranges of bytes stored so far.

    A batch that is run again replaces its own lines and ranges."""
    spark = lines.sparkSession
    ranges = RangeTable(path + "_ranges")
    folder = os.path.join(path, f"batch_id={batch_id}")
    new = ingest.first_deliveries(coverage.not_stored(lines.select(*schemas.LOG_LINES.names), ranges.read(spark, before=batch_id)))
    new.write.mode("overwrite").parquet(folder)
    ranges.add(coverage.line_ranges(read_stored(spark, folder, schemas.LOG_LINES)), batch_id)
    return coverage.join_ranges(ranges.read(spark))


def load_day(lines: DataFrame, run_date: datetime.date, entries_path: str, reports_path: str) -> None:
    """Add the lines read on ``run_date`` to the stored entries and reissue the
    report of every event date that they change.

    Both tables are partitioned by event date and run, and lines in the byte
    ranges that earlier runs stored are left out. A repeated run therefore
    writes the same partitions again and adds nothing.
    """
    spark = lines.sparkSession
    start = F.lit(run_date).cast("timestamp_ntz")
    today = lines.filter((F.col("read_at") >= start) & (F.col("read_at") < F.lit(run_date + datetime.timedelta(days=1)).cast("timestamp_ntz")))
    ranges, run = RangeTable(entries_path + "_ranges"), run_date.toordinal()
    new = coverage.not_stored(ingest.app_log_lines(today), ranges.read(spark, before=run))
    write_partitions(stamped(ingest.ingest_entries(new)).withColumn("run_date", F.lit(run_date)), entries_path, ["log_date", "run_date"])
    ranges.add(coverage.line_ranges(new), run)
    schema = StructType([*schemas.LOG_ENTRIES.fields, StructField("run_date", DateType())])
    stored = read_stored(spark, entries_path, schema).filter(F.col("run_date") <= F.lit(run_date))
    changed = stored.filter(F.col("run_date") == F.lit(run_date)).select("log_date").distinct()
    reports = rollup.report_revisions(stored.join(changed, "log_date", "left_semi"), run_date)
    write_partitions(reports, reports_path, ["report_date", "run_date"])


def stored_entries(spark: SparkSession, entries: str) -> DataFrame:
    """The stored log entries at a path or in a managed table."""
    return EntryTable(spark, entries).read() if is_table_name(entries) else read_stored(spark, entries, schemas.LOG_ENTRIES)


def read_entries(spark: SparkSession, entries: str) -> DataFrame:
    """Stored log entries in entry layout (the date partition column dropped)."""
    return stored_entries(spark, entries).select(*ingest.ENTRY_COLUMNS)


def ingest_metrics_job(samples: DataFrame, out_dir: str) -> dict[str, str]:
    """Normalize distinct samples; write metrics partitioned by sample date and
    rejected samples with their reason."""
    parsed = metric_ops.parse_samples(samples).persist()
    try:
        metrics_path = os.path.join(out_dir, "system_metrics")
        rejects_path = os.path.join(out_dir, "metric_rejects")
        good = metric_ops.valid(parsed)
        stamped = good.withColumn("created_at", F.localtimestamp())
        write_partitions(stamped.withColumn("metric_date", day_of(F.col("metric_timestamp"))), metrics_path, ["metric_date"])
        bad = metric_ops.invalid(parsed)
        write_partitions(bad, rejects_path, ["reason"])
    finally:
        parsed.unpersist()
    return {"system_metrics": metrics_path, "metric_rejects": rejects_path}


def write_detections(detections: DataFrame, path: str, days: DataFrame | None = None) -> str:
    """Append detections by batch day; a re-run batch replaces its own day.

    ``days`` has one column with the days that were searched. Each of them
    gets a row without an issue, so that a day on which no rule fires any more
    replaces its earlier detections too.
    """
    if days is not None:
        searched = days.select(F.col(days.columns[0]).alias("batch_day")).distinct()
        detections = detections.unionByName(searched, allowMissingColumns=True)
    write_partitions(detections, path, ["batch_day"])
    return path


def read_detections(spark: SparkSession, path: str) -> DataFrame:
    """The stored detections, without the marks of days that had none."""
    return read_stored(spark, path, schemas.ISSUE_DETECTIONS).filter(F.col("issue_type").isNotNull())


def write_daily_reports(reports: DataFrame, path: str) -> str:
    """Overwrite only the report dates present in ``reports``, stamped with
    the generation time."""
    write_partitions(reports.withColumn("generated_at", F.localtimestamp()), path, ["report_date"])
    return path


def add_lines(lines: DataFrame, entries: str) -> None:
    """Add the entries of those lines that ``entries`` does not have yet: a
    path, or the name of a managed table (see :class:`EntryTable`).

    Loads are numbered. One that was interrupted gets the same number when it
    is repeated, and replaces what it had written."""
    spark = lines.sparkSession
    table = EntryTable(spark, entries) if is_table_name(entries) else None
    ranges = RangeTable((table.location() if table else entries) + "_ranges")
    load = ranges.next_batch(spark)
    new = coverage.not_stored(ingest.app_log_lines(lines), ranges.read(spark))
    parsed = stamped(ingest.ingest_entries(new))
    if table:
        table.add(parsed, load)
    else:
        write_partitions(parsed.withColumn("batch_id", F.lit(load)), entries, ["log_date", "batch_id"])
    ranges.add(coverage.line_ranges(new), load)


def resume_ingest_job(lines: DataFrame, positions: DataFrame, entries_path: str, positions_path: str) -> None:
    """Ingest lines past the saved read positions, add them to the stored
    entries, and save new positions. A repeated resume adds nothing twice."""
    spark = lines.sparkSession
    add_lines(ingest.unread_deliveries(ingest.app_log_lines(lines), positions), entries_path)
    saved = ingest.next_positions(ingest.unread_deliveries(ingest.app_log_lines(lines), positions), positions)
    kept = positions.join(saved.select("file_path"), "file_path", "left_anti").select(*saved.columns)
    # The old positions may come from the table that is replaced here.
    ensure_checkpoint_dir(spark)
    kept.unionByName(saved).checkpoint().write.mode("overwrite").parquet(positions_path)


def init_tables(spark: SparkSession, out_dir: str) -> dict[str, str]:
    """Create (or reset) the four stored tables empty, with fixed schemas."""
    paths = {}
    for name, (schema, part) in schemas.STORED_TABLES.items():
        path = os.path.join(out_dir, name)
        writer = spark.createDataFrame([], schema).write.mode("overwrite")
        if part:
            writer = writer.partitionBy(part)
        writer.parquet(path)
        paths[name] = path
    return paths


def retention_job(table: EntryTable, as_of, days: int = 7) -> None:
    """Delete the entries of all dates before the cutoff, files included."""
    table.drop_before(table.spark.range(1).select(rollup.retention_cutoff(as_of, days).cast("string")).first()[0])


def erase_user_job(entries: EntryTable, rejects: EntryTable, user_id: int) -> None:
    """Remove a user's id from all stored lines. Dates that mention it are
    written anew, and no file with a mention stays; others are left alone."""
    found = erase.mentions(F.col("message"), user_id) | F.col("user_id").eqNullSafe(user_id)
    entries.change(found, lambda rows: erase.erase_from_entries(rows, user_id))
    rejects.change(erase.mentions(F.col("value"), user_id), lambda rows: erase.erase_from_lines(rows, user_id))
