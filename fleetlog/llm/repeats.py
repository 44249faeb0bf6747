"""Windows that documents share, found without comparing documents.

Texts are sequences of units (words or bytes). Every window of ``size`` units
has an anchor, the run of ``gram`` units in it with the least hash, so equal
windows have equal anchors and neighbouring windows mostly share one. The anchors that
occur twice are marked in a table of bits that all tasks get. Only windows whose
anchor may be marked are compared, and none is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.llm.words import ranges, window_hashes

#: Units searched at once; bounds the memory of a task.
CHUNK = 1 << 20
#: Cells of one block of the sketch, as a power of two.
_BLOCK = 16
#: Bits that tell the anchors of a cell apart.
_TAG = 16

#: Unit hashes of a column of texts, as a function of a unit range, and the
#: texts' offsets in units.
Units = Callable[[pa.Array], tuple[Callable[[int, int], np.ndarray], np.ndarray]]


@dataclass
class Windows:
    """All windows of a chunk of texts: anchor, text number and position."""

    values: np.ndarray
    at: np.ndarray
    anchor: np.ndarray
    text: np.ndarray
    position: np.ndarray
    first_unit: int

    def runs(self, chosen: np.ndarray, same_anchor: bool, most: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """Starts in ``chosen`` (sorted window numbers) and lengths of its runs
        of neighbouring windows of one text. If asked, a run has one anchor and
        at most ``most`` windows, as text that repeats a few units would else
        make one endless run."""
        if not len(chosen):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        new = np.ones(len(chosen), bool)
        new[1:] = (np.diff(chosen) != 1) | (np.diff(self.text[chosen]) != 0)
        if same_anchor:
            new[1:] |= self.anchor[chosen[1:]] != self.anchor[chosen[:-1]]
            place = np.arange(len(new))
            new |= (place - np.maximum.accumulate(np.where(new, place, 0))) % most == 0
        starts = np.flatnonzero(new)
        return starts, np.diff(np.append(starts, len(chosen)))


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive values."""
    span = 1
    while span * 2 <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - size + span], values[size - span :]) if size > span else values


def windows_of(column: pa.Array, units: Units, size: int, gram: int) -> Iterator[Windows]:
    """The windows of all texts in chunks. A text longer than a chunk is cut
    into pieces that overlap by one window less one unit."""
    read, first = units(column)
    t = 0
    while t < len(column):
        u = max(int(np.searchsorted(first, first[t] + CHUNK, "right")) - 1, t + 1)
        for lo in range(int(first[t]), max(int(first[u]) - size + 1, int(first[t]) + 1), CHUNK if u > t + 1 else CHUNK - size + 1):
            hi = min(lo + CHUNK, int(first[u]))
            if hi - lo >= size:
                values = read(lo, hi)
                anchors = _least(window_hashes(values, gram), size - gram + 1)
                offsets = np.clip(first[t : u + 1], lo, hi) - lo
                counts = np.maximum(np.diff(offsets) - size + 1, 0)
                at = ranges(offsets[:-1], counts)
                text = np.repeat(np.arange(t, u), counts)
                yield Windows(values, at, anchors[at], text, at + lo - first[text], lo)
        t = u


def repeated_anchors(docs: DataFrame, text: str, units: Units, size: int, gram: int, bits: int) -> np.ndarray:
    """The sketch: one bit for each of ``2 ** bits`` cells, set if an anchor of
    the cell occurs in two documents.

    Each task lists the anchors of its documents, and the lists are merged block
    by block. Anchors are told apart by more bits than cells are, so those of a
    single document fill no cells, however many there are. The result has a fixed
    size. Where repeated anchors fill much of it, it lets more windows through,
    which costs time but changes no result.
    """
    schema = pa.schema([("block", pa.int32()), ("cells", pa.binary())])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for w in windows_of(batch.column(0), units, size, gram):
                starts, _ = w.runs(np.arange(len(w.at)), True)
                order = starts[np.lexsort((w.anchor[starts], w.text[starts]))]
                own = np.ones(len(order), bool)
                own[1:] = (np.diff(w.text[order]) != 0) | (w.anchor[order[1:]] != w.anchor[order[:-1]])
                found.append(w.anchor[order[own]] & np.uint64((1 << (bits + _TAG)) - 1))
            anchors = np.sort(np.concatenate(found)) if found else np.zeros(0, np.uint64)
            needed = np.ones(len(anchors), bool)
            needed[2:] = anchors[2:] != anchors[:-2]  # two of a kind say enough
            anchors = anchors[needed]
            blocks, edges = np.unique(anchors >> np.uint64(_BLOCK + _TAG), return_index=True)
            inner = anchors.astype(np.uint32)  # the place in the block and the tag
            parts = [inner[a:b].tobytes() for a, b in pairwise([*edges, len(anchors)])]
            yield pa.RecordBatch.from_arrays([pa.array(blocks.astype(np.int32)), pa.array(parts, pa.binary())], schema=schema)

    def merged(block: pa.Table) -> pa.Table:
        inner = np.sort(np.frombuffer(b"".join(block.column("cells").to_pylist()), np.uint32))
        twice = np.zeros(1 << _BLOCK, bool)
        twice[inner[1:][inner[1:] == inner[:-1]] >> np.uint32(_TAG)] = True
        row = np.packbits(twice, bitorder="little").tobytes()
        return pa.table([block.column("block")[:1], pa.array([row], pa.binary())], schema=schema)

    kind = "block int, cells binary"
    sketch = np.zeros((1 << (bits - _BLOCK), 1 << (_BLOCK - 3)), np.uint8)
    for row in docs.select(text).mapInArrow(listed, kind).groupBy("block").applyInArrow(merged, kind).toLocalIterator():
        sketch[row["block"]] = np.frombuffer(row["cells"], np.uint8)
    return sketch.reshape(-1)


def maybe_repeated(sketch: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Window numbers whose anchors may occur in two documents."""
    # Least hashes have small high bits, so cells come from lower ones.
    cells = (anchors >> np.uint64(_TAG)) & np.uint64(len(sketch) * 8 - 1)
    return np.flatnonzero((sketch[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1)


def split_known(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which windows also occur under a smaller id among those given."""
    if not len(hashes):
        return np.zeros(0, bool)
    order = np.argsort(hashes)
    ranked = hashes[order]
    starts = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
    least = np.minimum.reduceat(ids[order], starts)
    known = np.empty(len(order), bool)
    known[order] = ids[order] > np.repeat(least, np.diff(np.append(starts, len(order))))
    return known


def candidates(docs: DataFrame, doc_id: str, text: str, units: Units, size: int, gram: int, sketch: Broadcast,
               payload: Callable[[Windows, np.ndarray, np.ndarray, np.ndarray], pa.Array], kind: str) -> DataFrame:
    """Runs of windows that may be repeated: ``key, doc_id, version, start,
    n, payload``.

    Within a chunk of documents, windows that a smaller id there holds too are
    known to be repeats. They come without payload and with a key of their
    own. All others come with what :func:`payload` makes of them and their
    anchor as key, so that a passage of many documents leaves each chunk once.
    ``version`` is a hash of the text, which keeps rows apart that share an id.
    """
    named = docs.filter(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = (batch.column(i).to_numpy() for i in range(2))
            for w in windows_of(batch.column(2), units, size, gram):
                maybe = maybe_repeated(sketch.value, w.anchor)
                hashes = window_hashes(w.values, size)[w.at[maybe]]
                known = split_known(hashes, ids[w.text[maybe]])
                for chosen, asks in ((maybe[known], False), (maybe[~known], True)):
                    starts, counts = w.runs(chosen, asks)
                    at = chosen[starts]
                    rows = w.text[at]
                    made = payload(w, hashes[~known], at, counts) if asks else None
                    yield pa.RecordBatch.from_arrays([
                        pa.array(w.anchor[at].view(np.int64) if asks else versions[rows] ^ w.position[at]),
                        pa.array(ids[rows]), pa.array(versions[rows]), pa.array(w.position[at].astype(np.int32)),
                        pa.array(counts.astype(np.int32)), made if asks else pa.nulls(len(at), _ARROW[kind]),
                    ], names=["key", "doc_id", "version", "start", "n", "payload"])

    return named.mapInArrow(find, f"key long, doc_id long, version long, start int, n int, payload {kind}")


_ARROW = {"array<long>": pa.list_(pa.int64()), "binary": pa.binary()}


def gather(docs: DataFrame, found: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``docs`` with ``_starts``, the runs of repeated windows of each row as
    ``start * 2**32 + n``; null where there are none."""
    runs = found.groupBy("doc_id", "version").agg(
        F.collect_list(F.shiftleft(F.col("start").cast("long"), 32) + F.col("n")).alias("_starts"))
    runs = runs.select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), "_starts")
    return docs.join(runs, (docs[doc_id] == runs["_id"]) & (F.xxhash64(docs[text]) == runs["_version"]), "left").drop("_id", "_version")


def covered(runs: pa.Array, first: np.ndarray, size: int) -> np.ndarray:
    """For all units of all texts, whether a repeated window covers them."""
    counts = np.diff(runs.offsets.to_numpy())
    packed = runs.flatten().to_numpy()
    counts = np.where(runs.is_valid().to_numpy(zero_copy_only=False), counts, 0)
    starts = np.repeat(first[:-1], counts) + (packed >> 32)
    steps = np.bincount(starts, minlength=first[-1] + 1) - np.bincount(
        starts + (packed & 0xFFFFFFFF) + size - 1, minlength=first[-1] + 1)
    return np.cumsum(steps)[:-1] > 0


def smallest_holder(key: Column | str, window: str) -> Column:
    """The smallest document id that holds the window of a row."""
    return F.min("doc_id").over(Window.partitionBy(key, window))
