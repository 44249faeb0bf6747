"""Repeated byte strings across documents, by suffix arrays.

Candidate stretches of text are dealt out by their anchors (see
:mod:`fleetlog.llm.repeats`), so that equal strings meet in one task. There an
enhanced suffix array is scanned with a stack for its tree of common-prefix
intervals. An interval whose occurrences follow different bytes is a maximal
repeat and comes out with all its occurrences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlog.llm import repeats
from fleetlog.llm.bitmaps import mark_known
from fleetlog.llm.store import store
from fleetlog.llm.words import mix, ranges, text_bytes

_GRAM = 24
#: Bytes of stretches whose suffixes are sorted together.
_TOGETHER = 1 << 19
_COLUMNS = ["key", "doc_id", "version", "start", "n", "payload"]
_REPEATS = pa.schema([("repeat", pa.int64()), ("length", pa.int32()), ("first_doc", pa.int64()), ("doc_id", pa.int64()),
                      ("version", pa.int64()), ("start", pa.int32())])


def _units(column: pa.Array):
    raw, offsets = text_bytes(column)
    return (lambda lo, hi: raw[lo:hi].astype(np.uint64)), offsets


def _stretches(size: int):
    def payload(windows: repeats.Windows, _, at: np.ndarray, counts: np.ndarray) -> pa.Array:
        lengths = counts + size - 1
        data = windows.values[ranges(windows.at[at], lengths)].astype(np.uint8)
        offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
        return pa.BinaryArray.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(data)])

    return payload


def intervals(common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The common-prefix intervals of a suffix array: first and last index and
    length of the shared prefix. ``common[i]`` is what the suffixes ``i - 1``
    and ``i`` share; 0 parts unrelated ones."""
    found: list[tuple[int, int, int]] = []
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*common.tolist(), 0]):
        left = i - 1
        while stack and stack[-1][1] > length:
            left, shared = stack.pop()
            found.append((left, i - 1, shared))
        if length and (not stack or stack[-1][1] < length):
            stack.append((left, length))
    lo, hi, shared = np.array(found, np.int64).reshape(-1, 3).T
    return lo, hi, shared


def maximal_repeats(data: np.ndarray, offsets: np.ndarray, rows: np.ndarray, size: int):
    """Maximal repeats of at least ``size`` bytes in distinct stretches.

    ``rows`` says how many occurrences each stretch has. Returns the starts of
    all members in ``data``, and per repeat the range of its members and its
    length. A stretch's start counts as following a byte of its own, so a
    longer repeat comes in overlapping pieces.
    """
    counts = np.diff(offsets) - size + 1
    at = ranges(offsets[:-1], counts)
    end = np.repeat(offsets[1:], counts)
    before = np.where(at == np.repeat(offsets[:-1], counts), 256 + at, data[at - 1])
    most = -(-int(np.diff(offsets).max()) // 8) * 8
    padded = np.concatenate((data, np.zeros(most + 8, np.uint8)))
    eight = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
    heads = [eight[at + i].astype(np.uint64) >> np.uint64(8 * max(0, i + 8 - size)) for i in range(0, size, 8)]
    order = np.lexsort(heads[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for head in heads:
        ranked = head[order]
        new[1:] |= ranked[1:] != ranked[:-1]
    starts = np.flatnonzero(new)
    ranked = before[order]
    varied = np.minimum.reduceat(ranked, starts) != np.maximum.reduceat(ranked, starts)
    sizes = np.diff(np.append(starts, len(order)))
    varied |= (sizes == 1) & (ranked[starts] >= 256)
    # Below a prefix that always follows the same byte, no repeat is maximal.
    chosen = order[ranges(starts[varied], sizes[varied])]
    group = np.repeat(np.arange(int(varied.sum())), sizes[varied])
    at, end, before = at[chosen], end[chosen], before[chosen]
    places = np.arange(size, most)
    tails = np.lib.stride_tricks.sliding_window_view(padded, most - size)[at + size].astype(np.int16)
    tails[places >= (end - at)[:, None]] = -1
    order = np.lexsort((*tails.T[::-1], group))
    at, end, before, group, tails = at[order], end[order], before[order], group[order], tails[order]
    common = np.zeros(len(at), np.int64)
    differ = (tails[1:] != tails[:-1]) | (tails[1:] < 0)
    common[1:] = np.where(group[1:] == group[:-1], size + np.where(differ.any(axis=1), differ.argmax(axis=1), most - size), 0)
    lo, hi, length = intervals(common)
    changes = np.concatenate(([0], np.cumsum(before[1:] != before[:-1])))
    diverse = changes[hi] > changes[lo]
    whole = np.flatnonzero((before >= 256) & (rows[np.searchsorted(offsets, at, "right") - 1] > 1))
    return (at, np.concatenate((lo[diverse], whole)), np.concatenate((hi[diverse], whole)) + 1,
            np.concatenate((length[diverse], (end - at)[whole])))


def _occurrences(table: pa.Table, size: int) -> pa.RecordBatch:
    """All occurrences of the maximal repeats in the stretches of some keys."""
    codes = table.column("payload").combine_chunks().dictionary_encode()
    distinct, code = codes.dictionary, codes.indices.to_numpy()
    offsets = np.frombuffer(distinct.buffers()[1], np.int32)[: len(distinct) + 1].astype(np.int64)
    data = np.frombuffer(distinct.buffers()[2], np.uint8)[: offsets[-1]]
    by_code = np.argsort(code, kind="stable")
    per_code = np.bincount(code, minlength=len(distinct))
    first_row = np.concatenate(([0], np.cumsum(per_code)))
    at, lo, hi, length = maximal_repeats(data, offsets, per_code, size)
    ids, versions, starts = (table.column(c).to_numpy() for c in ("doc_id", "version", "start"))
    member = ranges(lo, hi - lo)
    stretch = np.searchsorted(offsets, at[member], "right") - 1
    row = by_code[ranges(first_row[stretch], per_code[stretch])]
    place = np.repeat(at[member] - offsets[stretch], per_code[stretch])
    group = np.repeat(np.repeat(np.arange(len(lo)), hi - lo), per_code[stretch])
    new = np.flatnonzero(np.diff(group, prepend=-1))
    least = np.minimum.reduceat(ids[row], new) if len(row) else ids[:0]
    name = mix(table.column("key").to_numpy()[row[new]].view(np.uint64) + (place[new] * 4096 + length).astype(np.uint64)).view(np.int64)
    return pa.RecordBatch.from_arrays([
        pa.array(name[group]), pa.array(length[group].astype(np.int32)), pa.array(least[group]), pa.array(ids[row]),
        pa.array(versions[row]), pa.array((starts[row] + place).astype(np.int32))], schema=_REPEATS)


def _search(docs: DataFrame, doc_id: str, text: str, size: int, bits: int,
            finish: Callable[[pa.RecordBatch], pa.RecordBatch], kind: str) -> DataFrame:
    """What ``finish`` makes of the repeats that tasks find."""
    sketch = docs.sparkSession.sparkContext.broadcast(repeats.repeated_anchors(docs, text, _units, size, _GRAM, bits))
    found = repeats.candidates(docs, doc_id, text, _units, size, _GRAM, sketch, _stretches(size), "binary")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            table = pa.Table.from_batches([batch])
            known = table.filter(pc.is_null(table.column("payload")))
            if len(known):
                nothing = pa.nulls(len(known), pa.int64())
                length = pc.add(known.column("n"), pa.scalar(size - 1, pa.int32())).combine_chunks()
                yield pa.RecordBatch.from_arrays(
                    [nothing, length, nothing, *(known.column(c).combine_chunks() for c in ("doc_id", "version", "start"))], schema=_REPEATS)
            waiting.append(table.filter(pc.is_valid(table.column("payload"))))
            held += waiting[-1].nbytes
            if held >= _TOGETHER:
                whole = pa.concat_tables(waiting)
                keys = whole.column("key").to_numpy()
                cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last key may go on
                if cut:
                    yield _occurrences(whole.slice(0, cut), size)
                waiting = [whole.slice(cut)]
                held = 0
        rest = pa.concat_tables(waiting) if waiting else ()
        if len(rest):
            yield _occurrences(rest, size)

    dealt = found.repartition("key").sortWithinPartitions("key")
    return dealt.mapInArrow(lambda batches: map(finish, search(batches)), kind)


def find_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 50, bits: int = 28) -> DataFrame:
    """The maximal repeats of ``size`` bytes or more with their occurrences:
    ``repeat, length, first_doc, doc_id, version, start``.

    ``first_doc`` is the smallest id that holds the repeat, ``version`` a hash
    of the text and ``start`` a byte position. Of the documents read together
    by a task, only those with the smallest id bring a string into the common
    search; the others come out at once, with null for ``repeat`` and
    ``first_doc``. Rows with a null id, and null or short texts, have none.
    """
    kind = "repeat long, length int, first_doc long, doc_id long, version long, start int"
    return _search(docs, doc_id, text, size, bits, lambda found: found, kind)


def _later_windows(batch: pa.RecordBatch, size: int) -> pa.RecordBatch:
    """The runs of windows, merged where they overlap, that a smaller id holds
    too: ``doc_id, version, start, n``."""
    first = pc.fill_null(batch.column("first_doc"), np.iinfo(np.int64).min).to_numpy()
    later = first < batch.column("doc_id").to_numpy()
    ids, versions, starts, n = (batch.column(c).to_numpy()[later] for c in ("doc_id", "version", "start", "length"))
    n = n - (size - 1)
    names = ["doc_id", "version", "start", "n"]
    if not len(ids):
        return pa.RecordBatch.from_arrays([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int32(), pa.int32())], names=names)
    order = np.lexsort((starts, versions, ids))
    ids, versions, starts, n = ids[order], versions[order], starts[order].astype(np.int64), n[order]
    owner = np.cumsum((np.diff(ids, prepend=ids[:1]) != 0) | (np.diff(versions, prepend=versions[:1]) != 0)) << 32
    ends = np.maximum.accumulate(owner + starts + n)
    new = np.flatnonzero(np.concatenate(([True], (owner + starts)[1:] > ends[:-1])))
    last = np.append(new[1:], len(ids)) - 1
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[new]), pa.array(versions[new]), pa.array(starts[new].astype(np.int32)),
         pa.array((ends[last] - owner[last] - starts[new]).astype(np.int32))], names=names)


def _later_copies(docs: DataFrame, doc_id: str, text: str, size: int) -> DataFrame:
    """Rows whose whole text a smaller id has too, as one run of windows:
    ``doc_id, version, start, n``. Texts are told apart by hash and length."""
    rows = docs.filter(F.col(doc_id).isNotNull() & (F.octet_length(text) >= size)).select(
        F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("version"), (F.octet_length(text) - (size - 1)).alias("n"))
    shared = rows.groupBy("version", "n").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).filter("least < most")
    return rows.join(shared, ["version", "n"]).filter("doc_id > least").select("doc_id", "version", F.lit(0).alias("start"), "n")


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 50, bits: int = 28) -> DataFrame:
    """``docs`` with ``kept_bytes``, ``n_bytes``, ``n_removed`` and
    ``n_spans``, which replace columns of the same names.

    Removed is every byte of the UTF-8 text in a string of ``size`` bytes that
    also starts in a document with a smaller id, judged on the texts as they
    come; ``n_spans`` counts the runs of removed bytes. A null text has no
    bytes. Rows that share an id do not remove each other's bytes, and rows
    with a null id keep theirs and remove none.
    """
    names = ["kept_bytes", "n_bytes", "n_removed", "n_spans"]
    docs = docs.drop(*names, "_starts", "_known")
    own = docs.columns
    own_key = F.xxhash64(F.col(doc_id).cast("long"), F.xxhash64(text))
    run_key = F.xxhash64("doc_id", "version")
    # A later copy of a whole text goes as such, and has no string that its
    # first holder lacks. The search is left with texts that differ.
    copies = store(_later_copies(docs, doc_id, text, size), "text_copies")
    gone = copies.select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"))
    texts = mark_known(docs.select(doc_id, text), own_key, copies, run_key)
    maybe = texts.filter("_known")
    different = texts.filter("not _known").unionByName(
        maybe.join(gone, (maybe[doc_id] == gone["_id"]) & (F.xxhash64(maybe[text]) == gone["_version"]), "left_anti"))
    later = store(_search(different, doc_id, text, size, bits, lambda found: _later_windows(found, size),
                          "doc_id long, version long, start int, n int"), "repeated_strings").unionByName(copies)
    # Only texts that lose something have to meet their removals.
    marked = mark_known(docs, own_key, later, run_key)
    joined = repeats.gather(marked.filter("_known"), later, doc_id, text).unionByName(
        marked.filter("not _known").withColumn("_starts", F.lit(None).cast("array<bigint>")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo in range(0, whole.num_rows, 500):
                batch = whole.slice(lo, 500)
                raw, offsets = text_bytes(batch.column(text))
                gone = repeats.covered(batch.column("_starts"), offsets, size)
                begins = gone.copy()
                inner = np.setdiff1d(np.arange(1, len(gone)), offsets) if len(gone) else offsets[:0]
                begins[inner] &= ~gone[inner - 1]
                left, spans = (np.concatenate(([0], np.cumsum(x))) for x in (~gone, begins))
                kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), batch.num_rows, [
                    None, pa.py_buffer(left[offsets]), pa.py_buffer(raw[~gone])]).cast(pa.binary())
                n = np.diff(offsets)
                columns = [kept, pa.array(n), pa.array(n - np.diff(left[offsets])), pa.array(np.diff(spans[offsets]))]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in own), *columns], names=[*own, *names])

    added = [T.StructField(n, T.BinaryType() if n == "kept_bytes" else T.LongType()) for n in names]
    return joined.mapInArrow(cut, T.StructType([*docs.schema.fields, *added]))
