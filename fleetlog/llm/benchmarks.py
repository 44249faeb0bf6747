"""Benchmark items inside documents.

An item is much shorter than a document, so their whole sets never look alike.
Items are therefore partitioned by size, and for each size documents are cut
into windows of about that size. MinHashes of windows and items find
candidates, also when the item's parts lie in different windows, and the share
of the item's shingles that the whole document has decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.llm.jaccard import bounded_parts, shingle_sets
from fleetlog.llm.store import store
from fleetlog.llm.words import lower_ascii, mix, text_bytes, windows_of_texts, word_hashes, word_spans

#: One equal MinHash of 64 makes a candidate. A document that has 75 percent of
#: an item, in windows with as many shingles of other items as the item has, is
#: missed once in 10**12.
HASHES = 64
_FACTORS = mix(np.arange(1001, 1001 + HASHES, dtype=np.uint64)) | np.uint64(1)


def _keys(hashes: np.ndarray, starts: np.ndarray, level: np.ndarray | int) -> np.ndarray:
    """The MinHashes of each group, one row per group, told apart by function
    and size level."""
    least = np.stack([np.minimum.reduceat(hashes * f, starts) for f in _FACTORS], axis=1)
    salt = mix(np.asarray(level, np.uint64).reshape(-1, 1) * np.uint64(HASHES) + np.arange(HASHES, dtype=np.uint64))
    return mix(least ^ salt)


def _levels(counts: np.ndarray) -> np.ndarray:
    return np.floor(np.log2(counts)).astype(np.int64)


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(counts))).astype(np.int32), pa.array(values.view(np.int64)))


def _sign_items(items: DataFrame, item_id: str, text: str, size: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in bounded_parts(whole, 1):
                column = batch.column(1)
                hashes, offsets = shingle_sets(column, size)
                _, _, first = word_spans(*text_bytes(column))
                full = np.flatnonzero(np.diff(offsets))
                level = _levels(np.maximum(np.diff(first)[full] - size + 1, 1))
                keys = _keys(hashes, offsets[full], level) if len(full) else np.zeros(0, np.uint64)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(full)), pa.array(level), _lists(hashes, np.diff(offsets)[full]),
                    _lists(keys.reshape(-1), np.full(len(full), HASHES))], names=["item_id", "level", "shingles", "keys"])

    rows = items.select(F.col(item_id).cast("long").alias("item_id"), F.col(text).alias("text"))
    return rows.mapInArrow(sign, "item_id long, level long, shingles array<long>, keys array<long>")


def find_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
               item_text: str = "text", size: int = 5, least_share: float = 0.75, bits: int = 27) -> DataFrame:
    """Pairs ``doc_id, item_id, share`` of documents that have at least
    ``least_share`` of an item's distinct shingles of ``size`` words, A-Z in
    lower case.

    Items with fewer words are one shingle, which only an equal document has.
    Null and blank texts match nothing, and neither do null ids. Of repeated
    rows and ids each pair comes once, with the largest share. Tasks get a bit
    set of ``2 ** bits`` cells with the items' shingles, whatever the number
    of items; document shingles outside it cannot count and are skipped.
    """
    signed = store(_sign_items(items, item_id, item_text, size).filter("item_id is not null"), "benchmark_signatures")
    mask = (1 << bits) - 1
    cells = np.zeros(1 << bits, bool)
    for row in signed.select(F.explode("shingles").alias("s")).select(F.col("s").bitwiseAND(F.lit(mask)).alias("cell")).distinct().toLocalIterator():
        cells[row["cell"]] = True
    listed = docs.sparkSession.sparkContext.broadcast(np.packbits(cells, bitorder="little"))
    levels = {r["level"]: int(least_share * r["n"]) for r in signed.groupBy("level").agg(F.min(F.size("shingles")).alias("n")).collect()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = listed.value
        for whole in batches:
            for batch in bounded_parts(whole, 1):
                raw, offsets = text_bytes(batch.column(1))
                raw = lower_ascii(raw)
                starts, ends, first = word_spans(raw, offsets)
                words = word_hashes(raw, starts, ends)
                hashes, owner, position = windows_of_texts(words, first, size)
                few = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < size))
                if len(few):  # short texts are one shingle
                    sets, edges = shingle_sets(batch.column(1).take(pa.array(few)), size)
                    hashes, owner = np.concatenate((hashes, sets)), np.concatenate((owner, np.repeat(few, np.diff(edges))))
                    position = np.concatenate((position, np.zeros(len(sets), np.int64)))
                cell = hashes & np.uint64(mask)
                hit = np.flatnonzero((bitmap[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1)
                hashes, owner, position = hashes[hit], owner[hit], position[hit]
                keys, owners = [], []
                held = np.bincount(owner, minlength=batch.num_rows)[owner]
                for level, least in levels.items() if len(hit) else ():
                    enough = np.flatnonzero(held >= least)  # other documents have too few for any item of the level
                    if len(enough):
                        window = position[enough] // (2 << level)  # more than the longest item of the level
                        order = np.lexsort((window, owner[enough]))
                        window, enough = window[order], enough[order]
                        begin = np.flatnonzero(np.concatenate(([True], (np.diff(owner[enough]) != 0) | (np.diff(window) != 0))))
                        keys.append(_keys(hashes[enough], begin, level).reshape(-1))
                        owners.append(np.repeat(owner[enough][begin], HASHES))
                if keys:
                    found = np.unique(np.stack((np.concatenate(owners).astype(np.uint64), np.concatenate(keys)), axis=1), axis=0)
                    rows, counts = np.unique(found[:, 0].astype(np.int64), return_counts=True)
                    own = np.isin(owner, rows)
                    order = np.argsort(owner[own], kind="stable")
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array(rows)), _lists(hashes[own][order], np.unique(owner[own], return_counts=True)[1]),
                        _lists(np.ascontiguousarray(found[:, 1]), counts)], names=["doc_id", "hits", "keys"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).filter("doc_id is not null")
    found = rows.mapInArrow(scan, "doc_id long, hits array<long>, keys array<long>").withColumn("row", F.xxhash64("hits"))
    found = store(found, "benchmark_candidates")
    wanted = signed.select("item_id", F.explode("keys").alias("key"))
    pairs = found.select("doc_id", "row", F.explode("keys").alias("key")).join(wanted, "key").select("doc_id", "row", "item_id").distinct()
    sets = signed.select("item_id", "shingles")
    share = F.size(F.array_intersect("shingles", "hits")) / F.size("shingles")
    return (
        pairs.join(sets, "item_id").join(found.select("doc_id", "row", "hits").distinct(), ["doc_id", "row"])
        .withColumn("share", share).filter(F.col("share") >= least_share)
        .groupBy("doc_id", "item_id").agg(F.max("share").alias("share")))


def drop_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that hold no item; those without an id stay."""
    found = find_items(docs, items, doc_id, text).select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(found, docs[doc_id] == found["_id"], "left_anti")
