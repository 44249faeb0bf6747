"""The managed table of log entries: loads, compaction and retention."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from fleetlog.operators import ingest
from fleetlog.plans import jobs
from fleetlog.sources.entry_table import EntryTable
from fleetlog.streaming.logs import LogStream
from tests.helpers import entry_lines, lines_df


@pytest.fixture
def table(spark):
    made = EntryTable(spark, "entries_" + uuid.uuid4().hex)
    yield made
    made.drop()


def entries(spark, load: int, days=(1, 2, 3)):
    lines = [line for day in days for line in entry_lines(2, "INFO", "API", f"load {load}", f"2026-03-0{day} 10:00:0{load}")]
    return jobs.stamped(ingest.ingest_entries(lines_df(spark, lines, f"/var/log/shop/h1/w{load}/app_1.log")))


def stored(table):
    return sorted((str(r["log_date"]), r["message"], r["byte_offset"]) for r in table.read().collect())


def folders(table):
    root = table.location().removeprefix("file:")
    return sorted(p for p, _, names in os.walk(root) if any(n.endswith(".parquet") for n in names))


def test_a_repeated_load_replaces_its_entries(spark, table):
    table.add(entries(spark, 0), 0)
    before = stored(table)
    table.add(entries(spark, 0), 0)
    assert stored(table) == before and len(before) == 6


def test_compaction_leaves_one_sorted_partition_per_date(spark, table):
    for load in (2, 0, 1):
        table.add(entries(spark, load), load)
    before = stored(table)
    assert len(folders(table)) == 9
    assert table.compact() == ["2026-03-01", "2026-03-02", "2026-03-03"]
    assert stored(table) == before and len(folders(table)) == 3
    times = [r[0] for r in spark.read.parquet(folders(table)[0]).select("log_timestamp").collect()]
    assert times == sorted(times)
    assert table.compact() == []
    table.add(entries(spark, 3, days=(2,)), 3)
    assert table.compact() == ["2026-03-02"]
    assert len(stored(table)) == len(before) + 2 and len(folders(table)) == 3


def test_interrupted_compaction_loses_and_doubles_nothing(spark, table, monkeypatch):
    for load in range(3):
        table.add(entries(spark, load), load)
    before = stored(table)

    def stop(*_):
        raise RuntimeError("executors lost")

    monkeypatch.setattr(EntryTable, "_write", stop)
    with pytest.raises(RuntimeError):
        table.compact()
    assert stored(table) == before
    monkeypatch.undo()
    monkeypatch.setattr(EntryTable, "_drop", lambda self, parts: None)  # stopped before the small partitions were dropped
    table.compact()
    assert stored(table) == before and len(folders(table)) == 12
    monkeypatch.undo()
    table.compact()
    assert stored(table) == before and len(folders(table)) == 3


def test_retention_deletes_files(spark, table):
    for load in range(2):
        table.add(entries(spark, load), load)
    jobs.retention_job(table, "2026-03-09 12:00:00", days=7)
    assert {r[0] for r in stored(table)} == {"2026-03-02", "2026-03-03"}
    assert not any("2026-03-01" in f for f in folders(table)) and len(folders(table)) == 4


def test_lines_are_added_once_and_reports_read_the_table(spark, table):
    lines = lines_df(spark, entry_lines(3, "ERROR", "API", "down") + ["not a log line"] + entry_lines(1, "ERROR", "API", "up"))
    jobs.add_lines(lines.filter("byte_offset > 0"), table.name)
    for _ in range(2):
        jobs.add_lines(lines, table.name)
    assert jobs.read_entries(spark, table.name).count() == 4


def test_a_stream_writes_to_a_table_that_is_compacted(spark, table, tmp_path):
    job = LogStream(str(tmp_path), entries_table=table.name)
    lines = lines_df(spark, entry_lines(9, "INFO", "API", "ok"))
    for batch in range(3):
        job(lines.filter(f"byte_offset < {(batch + 1) * 3 * 42}"), batch)
        if batch == 1:
            assert table.compact() == ["2026-03-01"]
            job(lines.filter("byte_offset < 252"), 1)  # the last batch again
    assert job.entries(spark).count() == 9 and len(table.parts()) == 3
    table.compact()
    assert job.entries(spark).count() == 9 and len(table.parts()) == 1


def test_a_change_moves_no_entry_to_another_task(spark, table, monkeypatch):
    table.add(entries(spark, 0), 0)
    plans, write = [], EntryTable._write
    monkeypatch.setattr(EntryTable, "_write", lambda self, rows, first, last: (
        plans.append(rows._jdf.queryExecution().executedPlan().toString()), write(self, rows, first, last)))
    dates = table.change(F.to_date("log_timestamp") == "2026-03-02", lambda rows: rows.withColumn("message", F.lit("changed")))
    assert dates == ["2026-03-02"] and len(plans) == 1 and "Exchange" not in plans[0]
    assert [m for _, m, _ in stored(table)] == ["load 0"] * 2 + ["changed"] * 2 + ["load 0"] * 2
