"""WARC archives of web pages, written with an index and read through it.

Writing gives every record its own gzip member and an index row with its file,
offset, length, URL and digest. Reading takes any selection of index rows,
sorts it by position and fetches neighbouring records with one range read.
Pages with equal payloads store the payload once; the others are ``revisit``
records that refer to it.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.llm.store import store
from fleetlog.workspace import run_dir

INDEX = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
         "file string, offset long, length long")
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
_INDEX_ARROW = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("file", pa.string()), ("offset", pa.int64()),
    ("length", pa.int64())])
_RECORDS_ARROW = pa.schema([*[_INDEX_ARROW.field(i) for i in range(6)], ("payload", pa.binary())])

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record, uncompressed. With ``refers_to`` it is a revisit without
    payload. A null URL leaves out the target header."""
    block = _HTTP if refers_to is not None else _HTTP + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="%/:=&?~#+!$,;'@()*[]|{}^`<>\\\""))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_REVISIT}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers (names in lower case) and payload of one uncompressed record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    headers = {k.lower(): v for k, v in fields.items()}
    block = rest[: int(headers["content-length"])]
    return headers, block.partition(b"\r\n\r\n")[2]


def write_archives(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html",
                   least_revisit: int = 0, file_bytes: int = 1 << 30) -> DataFrame:
    """Write one record per row of ``pages`` and return the stored index.

    Of the pages with equal payloads of at least ``least_revisit`` bytes, that
    with the largest id is the response and the others revisit it; rows that
    repeat that id are responses too. A null html is an empty payload; a page
    with a null id is a response. Each task writes its own files of about
    ``file_bytes`` under the session's checkpoint folder. The index names only
    files of tasks that succeeded.
    """
    folder = f"{run_dir(pages.sparkSession, 'archives')}"
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html), F.lit(""))
    named = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), payload.alias("html"))
    named = named.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    shared = (
        named.filter(F.octet_length("html") >= least_revisit).groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("copies")).filter("copies > 1").drop("copies"))
    refers_to = F.when(F.col("original") != F.col("page_id"), F.col("original"))
    rows = named.join(shared, "digest", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, count, out, offset, name = TaskContext.get(), 0, None, 0, ""
        try:
            for batch in batches:
                index = []
                for key, link, text, original in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                    if out is None or offset >= file_bytes:
                        if out is not None:
                            out.close()
                        name = f"{folder}/pages-{task.partitionId():05}-{task.taskAttemptId()}-{count:05}.warc.gz"
                        store_fs, path = _open(name)
                        store_fs.create_dir(path.rpartition("/")[0], recursive=True)
                        out, offset, count = store_fs.open_output_stream(path, compression=None), 0, count + 1
                    body = text.encode()
                    digest = payload_digest(body)
                    member = zlib.compress(warc_record(key, link, body, digest, original, date), 6, 31)
                    out.write(member)
                    index.append((key, link, "response" if original is None else "revisit", original, len(body), digest,
                                  name, offset, len(member)))
                    offset += len(member)
                yield _batch(index, _INDEX_ARROW)
        finally:
            if out is not None:
                out.close()

    return store(rows.mapInArrow(write, INDEX), "archive_index")


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def read_archives(index: DataFrame, gap: int = 1 << 16, span: int = 1 << 23) -> DataFrame:
    """The records that the rows of ``index`` point to, with ``payload`` and
    the digest computed from it.

    Rows are sorted by file and offset. Records less than ``gap`` bytes apart
    are fetched with one read of up to ``span`` bytes. A revisit has a null
    payload, and the length and digest of the payload it refers to. A damaged
    record raises an error.
    """
    order = [F.col("file"), F.col("offset")]
    rows = index.select(*_INDEX_ARROW.names).repartitionByRange(*order).sortWithinPartitions(*order)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, source = None, None
        for batch in batches:
            entries, i = batch.to_pylist(), 0
            while i < len(entries):
                first = entries[i]
                end, j = first["offset"] + first["length"], i + 1
                while (j < len(entries) and entries[j]["file"] == first["file"] and entries[j]["offset"] <= end + gap
                       and entries[j]["offset"] + entries[j]["length"] <= first["offset"] + span):
                    end, j = max(end, entries[j]["offset"] + entries[j]["length"]), j + 1
                if first["file"] != opened:
                    if source is not None:
                        source.close()
                    store_fs, path = _open(first["file"])
                    opened, source = first["file"], store_fs.open_input_file(path)
                data = source.read_at(end - first["offset"], first["offset"])
                yield _batch([_record(e, data, e["offset"] - first["offset"]) for e in entries[i:j]], _RECORDS_ARROW)
                i = j
        if source is not None:
            source.close()

    return rows.mapInArrow(read, RECORDS)


def _record(entry: dict, data: bytes, at: int) -> tuple:
    headers, payload = parse_record(zlib.decompress(data[at : at + entry["length"]], 31))
    kind, digest = headers["warc-type"], headers["warc-payload-digest"].removeprefix("sha1:")
    refers_to = headers.get("warc-refers-to")
    if kind == "response" and payload_digest(payload) != digest:
        raise ValueError(f"damaged record at {entry['offset']} of {entry['file']}")
    return (entry["page_id"], entry["url"], kind, int(refers_to[10:-1]) if refers_to else None,
            len(payload) if kind == "response" else entry["payload_bytes"], digest, payload if kind == "response" else None)
