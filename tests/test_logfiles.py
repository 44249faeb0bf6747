"""The growing-file source: complete lines only, resumes at the saved
position, and its rows parse like collector deliveries.

The log files here are written by the test; their lines are made up.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from fleetlog.operators import ingest
from fleetlog.sources.logfiles import register

LINE = "2026-03-01 10:00:{:02d} INFO  [API       ] GET /x 200 in {}ms"


def _append(path, text):
    with open(path, "ab") as f:
        f.write(text.encode("utf-8"))


def test_batch_read_keeps_offsets_and_skips_partial_line(spark):
    register(spark)
    root = tempfile.mkdtemp(prefix="fleetlog-logs-")
    d = os.path.join(root, "host-a", "w0")
    os.makedirs(d)
    path = os.path.join(d, "app_20260301.log")
    lines = [LINE.format(i, 100 + i) for i in range(50)] + ["Ünïcode line ✓"]
    _append(path, "\n".join(lines) + "\npartial no newline")
    _append(os.path.join(d, "trace_1.log"), "ignored\n")
    df = spark.read.format("fleetlog_logfiles").option("path", root).option("partition_bytes", "200").load()
    rows = sorted(df.collect(), key=lambda r: r["byte_offset"])
    assert [r["value"] for r in rows] == lines
    assert {r["host"] for r in rows} == {"host-a"}
    offsets, pos = [], 0
    for line in lines:
        offsets.append(pos)
        pos += len(line.encode("utf-8")) + 1
    assert [r["byte_offset"] for r in rows] == offsets
    assert ingest.parse_logs(df).count() == 50


def test_stream_resumes_at_last_complete_line(spark):
    register(spark)
    root = tempfile.mkdtemp(prefix="fleetlog-tail-")
    d = os.path.join(root, "host-b", "w1")
    os.makedirs(d)
    path = os.path.join(d, "app_20260301.log")
    out, ckpt = os.path.join(root, "_out"), os.path.join(root, "_ckpt")

    def drain():
        stream = spark.readStream.format("fleetlog_logfiles").option("path", d).load()
        q = stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt)
        q.trigger(availableNow=True).start().awaitTermination()
        return sorted((r["byte_offset"], r["value"]) for r in spark.read.parquet(out).collect())

    _append(path, LINE.format(1, 10) + "\n" + LINE.format(2, 20)[:20])
    assert [v for _, v in drain()] == [LINE.format(1, 10)]
    _append(path, LINE.format(2, 20)[20:] + "\n" + LINE.format(3, 30) + "\n")
    got = drain()
    assert [v for _, v in got] == [LINE.format(i, i * 10) for i in (1, 2, 3)]
    assert got[1][0] == len(LINE.format(1, 10).encode()) + 1


def test_directory_stream_ingests_growing_files_across_restarts(spark):
    from fleetlog.streaming.logs import start_directory_stream

    root = tempfile.mkdtemp(prefix="fleetlog-live-")
    logs = os.path.join(root, "logs", "host-c", "w0")
    os.makedirs(logs)
    path = os.path.join(logs, "app_20260301.log")
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    first = [LINE.format(i, 3000 + i) for i in range(5)] + ["not a log line"]
    _append(path, "\n".join(first) + "\n" + LINE.format(9, 9)[:15])
    job, q = start_directory_stream(spark, os.path.join(root, "logs"), out, ckpt, ("progress",),
                                    trigger={"availableNow": True})
    q.awaitTermination()
    assert job.entries(spark).count() == 5
    _append(path, LINE.format(9, 9)[15:] + "\n" + LINE.format(10, 4000) + "\n")
    job, q = start_directory_stream(spark, os.path.join(root, "logs"), out, ckpt, ("progress",),
                                    trigger={"availableNow": True})
    q.awaitTermination()
    got = sorted(r["response_time"] for r in job.entries(spark).collect())
    assert got == [9, 3000, 3001, 3002, 3003, 3004, 4000]
    (p,) = job.progress(spark).collect()
    assert p["end_position"] == os.path.getsize(path) and p["lines_read"] == 8


def test_files_emptied_and_refilled_lose_no_line(spark):
    from fleetlog.functions.position import generation_of, offset_in_content
    from fleetlog.streaming.logs import start_directory_stream

    root = tempfile.mkdtemp(prefix="fleetlog-refilled-")
    logs = os.path.join(root, "logs", "host-d", "w0")
    os.makedirs(logs)
    path = os.path.join(logs, "app.log")
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    # The second content is shorter than the first, the third as long, and the fourth longer.
    contents = [[LINE.format(c, 100 * c + i) for i in range(n)] for c, n in enumerate((5, 2, 2, 9), 1)]
    for lines in contents:
        open(path, "wb").close()
        for part in (lines[:2], lines[2:]):
            _append(path, "".join(line + "\n" for line in part))
            job, q = start_directory_stream(spark, os.path.join(root, "logs"), out, ckpt, (), trigger={"availableNow": True})
            q.awaitTermination()
    at = F.col("byte_offset")
    got = job.entries(spark).select(generation_of(at), offset_in_content(at), "response_time").collect()
    width = len(LINE.format(1, 100)) + 1
    assert sorted(map(tuple, got)) == [(c, i * width, 100 * c + i) for c, n in enumerate((5, 2, 2, 9), 1) for i in range(n)]


def test_only_changed_files_are_opened(monkeypatch):
    from fleetlog.sources import logfiles

    root = tempfile.mkdtemp(prefix="fleetlog-listing-")
    paths = [os.path.join(root, f"app_{i}.log") for i in range(3)]
    for path in paths:
        _append(path, "a line\n")
    opened = []
    look = logfiles._look
    monkeypatch.setattr(logfiles, "_look", lambda path, *rest: opened.append(path) or look(path, *rest))
    options = {"path": root, "state": os.path.join(root, "state.json")}
    logfiles.LogFilesStreamReader(options).latestOffset()
    assert opened == paths
    _append(paths[1], "another\n")
    offset = logfiles.LogFilesStreamReader(options).latestOffset()  # after a restart
    assert opened == [*paths, paths[1]] and offset["files"][paths[1]]["end"] == 15


def test_lines_are_read_in_blocks(monkeypatch):
    from fleetlog.sources import logfiles

    root = tempfile.mkdtemp(prefix="fleetlog-blocks-")
    # One line is deliberately not UTF-8.
    lines = [b"line %d" % i for i in range(40)] + [b"bad \xff byte", b""] + [b"y" * 90] * 3
    with open(os.path.join(root, "app.log"), "wb") as f:
        f.write(b"".join(line + b"\n" for line in lines) + b"half a line")
    monkeypatch.setattr(logfiles, "BLOCK_BYTES", 64)
    for size in ("50", "100000"):
        reader = logfiles.LogFilesReader({"path": root, "partition_bytes": size})
        batches = [batch for part in reader.partitions() for batch in reader.read(part)]
        rows = [row for batch in batches for row in batch.to_pylist()]
        assert [row["value"] for row in rows] == [line.decode("utf-8", "replace") for line in lines]
        assert [row["byte_offset"] for row in rows] == [sum(len(x) + 1 for x in lines[:i]) for i in range(len(lines))]
        assert len(batches) < len(rows) / 2
