"""Erasure, the word index and stack traces on made-up lines."""

from __future__ import annotations

import os
import tempfile
import uuid

from fleetlog import schemas
from fleetlog.operators import ingest, traces, word_index
from fleetlog.plans import jobs
from fleetlog.sources.entry_table import EntryTable
from tests.helpers import entry_lines, lines_df


def test_no_stored_file_keeps_an_erased_user(spark):
    messages = ["user_id=0042 and user_id:42ms", "user_id=7 then user_id=42", "user_id=421 took 5ms", "userid=42"]
    lines = [line for i, m in enumerate(messages) for line in entry_lines(1, "INFO", "API", m, f"2026-03-0{i + 1} 10:00:00")]
    rows = lines_df(spark, [*lines, "broken line of user_id=42"])
    name = uuid.uuid4().hex
    entries, rejects = EntryTable(spark, "e_" + name), EntryTable(spark, "r_" + name, schemas.STORED_REJECTS, "read_at")
    try:
        entries.add(jobs.stamped(ingest.ingest_entries(rows)), 0)
        rejects.add(ingest.log_rejects(rows).selectExpr("*", "to_date(read_at) AS log_date"), 0)
        untouched = [f for f in entries.spark.table(entries.name).inputFiles() if "03-03" in f or "03-04" in f]
        for _ in range(2):
            jobs.erase_user_job(entries, rejects, 42)
            found = {r["message"]: (r["user_id"], r["response_time"], r["error_code"]) for r in entries.read().collect()}
            assert found == {"user_id=# and user_id:#ms": (None, None, None), "user_id=7 then user_id=#": (7, None, None),
                             "user_id=421 took 5ms": (421, 5, "421"), "userid=42": (None, None, None)}
            assert [r["value"] for r in rejects.read().collect()] == ["broken line of user_id=#"]
        assert set(untouched) <= set(entries.spark.table(entries.name).inputFiles())
        for table in (entries, rejects):
            stored = spark.read.option("recursiveFileLookup", "true").parquet(table.location())
            text = "message" if "message" in stored.columns else "value"
            assert stored.filter(f"{text} RLIKE 'user_id[=:]0*42([^0-9]|$)'").count() == 0
    finally:
        entries.drop()
        rejects.drop()


def test_a_word_is_looked_up_in_one_folder(spark):
    rows = lines_df(spark, entry_lines(2, "INFO", "API", "Slow: user_id=4242 Müller-Straße 80ms 80ms") + ["SLOW broken"])
    path = os.path.join(tempfile.mkdtemp(prefix="fleetlog-index-"), "index")
    word_index.write_index(word_index.index_words(ingest.ingest_entries(rows), ingest.log_rejects(rows)), path)
    terms = {r["term"]: r["lines"] for r in word_index.read_index(spark, path).collect()}
    assert terms == dict.fromkeys(["user", "id", "4242", "müller", "straße", "80ms"], 2) | {"slow": 3, "broken": 1}
    found = word_index.find_word(spark, path, "Slow")
    assert [(r["lines"], r["first_offset"]) for r in found.collect()] == [(3, 0)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "EqualTo(term,slow)" in plan
