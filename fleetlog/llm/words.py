"""Word tables of text batches, computed in numpy.

A word is a maximal run of bytes other than space, tab, newline, vertical
tab, form feed and carriage return. The functions take an Arrow string
column and return flat arrays over all its words, so that a task handles a
batch of documents with a few vectorised passes and no per-word Python.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Bytes (or words) hashed in one pass; bounds the temporary arrays.
_SPAN = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POW = _powers(_BASE, _SPAN + 1)
_INV = _powers(pow(_BASE, -1, 1 << 64), _SPAN + 1)
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the ``n + 1`` offsets between them;
    a null text counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def lower_ascii(raw: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case and all others unchanged."""
    return _LOWER[raw]


def word_spans(raw: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and per text the index of its first
    word (``n + 1`` values). ``between`` says for each byte value whether it
    parts words."""
    solid = ~between[raw]
    edge = np.ones(len(raw) + 1, bool)
    edge[1:-1] = ~(solid[1:] & solid[:-1])
    edge[offsets] = True
    starts = np.flatnonzero(solid & edge[:-1])
    ends = np.flatnonzero(solid & edge[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _slices(starts: np.ndarray, ends: np.ndarray):
    """Consecutive words whose bytes fit one hashing pass."""
    lo = 0
    while lo < len(starts):
        hi = max(lo + 1, int(np.searchsorted(ends, starts[lo] + _SPAN, "right")))
        yield lo, hi
        lo = hi


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word; equal words have equal hashes in every
    process."""
    out = np.empty(len(starts), np.uint64)
    for lo, hi in _slices(starts, ends):
        base = starts[lo]
        part = raw[base : ends[hi - 1]]
        if len(part) > _SPAN:  # one very long word
            out[lo] = int.from_bytes(hashlib.blake2b(part.tobytes(), digest_size=8).digest(), "little")
            continue
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE[part] * _POW[: len(part)], out=total[1:])
        a, b = starts[lo:hi] - base, ends[lo:hi] - base
        out[lo:hi] = (total[b] - total[a]) * _INV[a]
    return mix(out)


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every window of ``size`` consecutive values."""
    n = len(values) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.empty(n, np.uint64)
    step = _SPAN - size
    for lo in range(0, n, step):
        hi = min(n, lo + step)
        part = values[lo : hi + size - 1]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _POW[: len(part)], out=total[1:])
        out[lo:hi] = (total[size:] - total[: hi - lo]) * _INV[: hi - lo]
    return mix(out)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The integers ``starts[i] .. starts[i] + counts[i] - 1`` of every i in
    one array."""
    total = int(counts.sum())
    if not total:
        return np.zeros(0, np.int64)
    shift = np.repeat(starts - np.concatenate(([0], np.cumsum(counts)[:-1])), counts)
    return np.arange(total) + shift


def windows_of_texts(values: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all windows that lie within one text, with the text's index
    and the window's position in it."""
    hashes = window_hashes(values, size)
    counts = np.maximum(np.diff(first) - size + 1, 0)
    at = ranges(first[:-1], counts)
    text = np.repeat(np.arange(len(counts)), counts)
    return hashes[at], text, at - first[text]
