"""A Spark data source over application log files that grow in place.

Spark's file source never revisits a file, so lines appended to a file it has
already read are missed. This source tracks, per file, the byte position up
to which complete lines were delivered: each micro-batch reads from that
position to the last newline currently in the file, so a half-written last
line waits for the next batch. Byte ranges are split into partitions and read
on executors; a partition owns the lines that start inside its range.

A file may be emptied and filled again in place. Its start then differs, or it
is shorter, and the new content is read from its first byte. Offsets count on:
those of the n-th content begin at ``(n - 1) * 2**48``, so that positions never
repeat (see :mod:`fleetlog.functions.position`).

Rows have the collector layout ``(host, file_path, byte_offset, read_at,
value)``: ``value`` is the line without its newline, decoded as UTF-8.

The source keeps a listing of all files with size and time of change, and opens
only files that changed. The option ``state`` names a JSON file in which the
listing survives a restart; without it a restarted stream still reads on, but
notices only files that became shorter while it was down.

Usage::

    from fleetlog.sources.logfiles import register
    register(spark)
    lines = (spark.readStream.format("fleetlog_logfiles")
             .option("path", "/var/log/shop").option("pattern", "app*.log").load())

The same source reads a directory once with ``spark.read``. The module has
no package imports and is shipped to executors by value.
"""

from __future__ import annotations

import datetime as _dt
import fnmatch
import hashlib
import json
import os
import re
import sys
from bisect import bisect_left
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

SCHEMA = "host string, file_path string, byte_offset bigint, read_at timestamp_ntz, value string"
# By default the host is the directory two levels above the file:
# <root>/<host>/<worker>/<file>.
DEFAULT_HOST_PATTERN = r".*/([^/]+)/[^/]+/[^/]+$"
DEFAULT_PARTITION_BYTES = 64 << 20
#: About as many bytes of lines are handed to Spark at once.
BLOCK_BYTES = 1 << 20


#: Bytes from one content of a file to the next in the offsets of its lines.
CONTENT_BYTES = 1 << 48
#: Lengths at which the start of a file is compared with what it was.
_MARKS = (64, 256, 1024, 4096)


class FileRange(InputPartition):
    def __init__(self, path: str, start: int, end: int, file_start: int, generation: int = 1, mark: str | None = None):
        self.path, self.start, self.end, self.file_start = path, start, end, file_start
        self.generation, self.mark = generation, mark


def _files(root: str, pattern: str) -> list[str]:
    out = []
    for dirpath, _, names in os.walk(root):
        out.extend(os.path.join(dirpath, n) for n in names if fnmatch.fnmatchcase(n, pattern))
    return sorted(out)


def _complete_end(path: str, start: int) -> int:
    """Offset just past the last newline at or after ``start``; ``start`` if none."""
    size = os.path.getsize(path)
    if size <= start:
        return start
    block = 1 << 16
    pos = size
    with open(path, "rb") as f:
        while pos > start:
            lo = max(start, pos - block)
            f.seek(lo)
            chunk = f.read(pos - lo)
            i = chunk.rfind(b"\n")
            if i >= 0:
                return lo + i + 1
            pos = lo
    return start


def _marks(path: str, end: int) -> list[str]:
    """Digests of a file's first line and of its first 64, 256, ... bytes, as
    far as it has complete lines."""
    if not end:
        return []
    with open(path, "rb") as f:
        line, start = f.readline(_MARKS[-1]), b""
        f.seek(0)
        start = f.read(_MARKS[-1])
    parts = [line, *(start[:n] for n in _MARKS if n <= end)]
    return [hashlib.blake2b(part, digest_size=8).hexdigest() for part in parts]


def _look(path: str, size: int, changed: int, old: dict | None) -> dict:
    """The state of a changed file: where its complete lines end, and whether
    it has a new content."""
    end = _complete_end(path, 0)
    marks = _marks(path, end)
    generation = old["generation"] if old else 1
    if old and old["end"] and (end < old["end"] or any(a != b for a, b in zip(old["marks"], marks, strict=False))):
        generation += 1
    return {"size": size, "changed": changed, "end": end, "generation": generation, "marks": marks}


def _split(path: str, start: int, end: int, size: int, generation: int = 1, mark: str | None = None) -> list[FileRange]:
    return [FileRange(path, s, min(s + size, end), start, generation, mark) for s in range(start, end, size)]


def _text(lines: list[bytes]) -> pa.Array:
    """Lines without their newlines; bytes that are not UTF-8 are replaced."""
    values = [line[:-1] for line in lines]
    try:
        return pa.array(values, pa.binary()).cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([value.decode("utf-8", errors="replace") for value in values], pa.string())


def _read_range(part: FileRange, host_re: str):
    """Record batches of the lines whose first byte lies in ``[part.start, part.end)``."""
    m = re.match(host_re, part.path)
    host = m.group(1) if m else ""
    read_at = _dt.datetime.now()
    if part.mark and part.mark not in _marks(part.path, 1)[:1]:
        return  # emptied since it was listed: the lines are gone, and the next listing has the new content
    base = (part.generation - 1) * CONTENT_BYTES
    with open(part.path, "rb") as f:
        pos = part.start
        f.seek(pos)
        if pos > part.file_start:
            # Not at a line start we own: skip the rest of the line that began
            # before this range, unless the previous byte ends a line.
            f.seek(pos - 1)
            if f.read(1) != b"\n":
                pos += len(f.readline())
        complete = True
        while complete and pos < part.end:
            lines = f.readlines(BLOCK_BYTES)
            complete = bool(lines) and lines[-1].endswith(b"\n")
            if not complete:
                lines = lines[:-1]
            starts = list(accumulate(map(len, lines), initial=base + pos))
            n = bisect_left(starts, base + part.end, hi=len(lines))
            if n:
                yield pa.record_batch({
                    "host": pa.repeat(host, n), "file_path": pa.repeat(part.path, n), "byte_offset": pa.array(starts[:n], pa.int64()),
                    "read_at": pa.repeat(pa.scalar(read_at, pa.timestamp("us")), n), "value": _text(lines[:n]),
                })
            pos = starts[n] - base


class _Options:
    def __init__(self, options: dict):
        self.root = options.get("path")
        if not self.root:
            raise ValueError("option 'path' (the log directory) is required")
        self.pattern = options.get("pattern", "app*.log")
        self.host_re = options.get("host_pattern", DEFAULT_HOST_PATTERN)
        self.part_bytes = int(options.get("partition_bytes", DEFAULT_PARTITION_BYTES))
        self.state = options.get("state")


class LogFilesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.o = _Options(options)

    def partitions(self):
        parts = []
        for path in _files(self.o.root, self.o.pattern):
            parts.extend(_split(path, 0, _complete_end(path, 0), self.o.part_bytes))
        return parts or [FileRange("", 0, 0, 0)]

    def read(self, partition):
        if partition.path:
            yield from _read_range(partition, self.o.host_re)


class LogFilesStreamReader(DataSourceStreamReader):
    """Offsets are ``{"files": {path: state}}``, see :func:`_look`: bytes before
    ``end`` of the file's present content were delivered as complete lines."""

    def __init__(self, options: dict):
        self.o = _Options(options)
        self.known: dict[str, dict] = {}
        if self.o.state and os.path.exists(self.o.state):
            with open(self.o.state, encoding="utf-8") as f:
                self.known = json.load(f)

    def initialOffset(self) -> dict:
        return {"files": {}}

    def latestOffset(self) -> dict:
        changed = False
        for path in _files(self.o.root, self.o.pattern):
            stat, old = os.stat(path), self.known.get(path)
            if not old or (old["size"], old["changed"]) != (stat.st_size, stat.st_mtime_ns):
                self.known[path] = _look(path, stat.st_size, stat.st_mtime_ns, old)
                changed = True
        if changed and self.o.state:  # replaced in one step, so that a reader never finds half a listing
            with open(self.o.state + ".new", "w", encoding="utf-8") as f:
                json.dump(self.known, f)
            os.replace(self.o.state + ".new", self.o.state)
        return {"files": dict(self.known)}

    def partitions(self, start: dict, end: dict):
        before = start.get("files", {})
        parts = []
        for path, state in sorted(end.get("files", {}).items()):
            old = before.get(path, {"end": 0, "generation": state["generation"]})
            begin = old["end"] if old["generation"] == state["generation"] and old["end"] <= state["end"] else 0
            if state["end"] > begin:
                parts.extend(_split(path, begin, state["end"], self.o.part_bytes, state["generation"], state["marks"][0]))
        return parts

    def read(self, partition):
        yield from _read_range(partition, self.o.host_re)

    def commit(self, end: dict) -> None:
        pass


class LogFilesDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "fleetlog_logfiles"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema):
        return LogFilesReader(self.options)

    def streamReader(self, schema):
        return LogFilesStreamReader(self.options)


def register(spark) -> None:
    """Make ``format("fleetlog_logfiles")`` available in ``spark``."""
    spark.dataSource.register(LogFilesDataSource)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
