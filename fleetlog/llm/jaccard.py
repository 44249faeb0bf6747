"""Exact similarity join of documents on word shingles.

Unrelated documents are all at distance 1 of each other, where the triangle
inequality says nothing. So documents first meet in cells of equal MinHash
bands, and a cell goes to the group of its smallest document. Within a group
the join works in metric space: pivots that cover the group within the link
distance make Voronoi regions, and only documents in the triangle-inequality
window at the border of two regions are compared.

A group too large for one task is dealt into parts. A few of its documents,
the hubs, go to every part, so that near copies in different parts link over
them. Then only documents outside the group's main component still have
unknown links to other parts, and these documents visit all parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.llm.bitmaps import only_keys_of
from fleetlog.llm.components import smallest_reachable
from fleetlog.llm.store import store
from fleetlog.llm.words import lower_ascii, mix, ranges, text_bytes, window_hashes, word_hashes, word_spans

#: Two documents of similarity 0.75 share none of 40 bands of 3 MinHashes with
#: a probability of 3e-10.
BANDS, ROWS = 40, 3
_FACTORS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
_SOME = 1 << 19
#: Shingles of a group that one task compares; larger groups are dealt into parts.
PART = 1 << 18


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted, in one array, and the
    texts' offsets. A text with fewer words has one shingle of all of them, a
    text without words none."""
    raw, offsets = text_bytes(column)
    raw = lower_ascii(raw)
    starts, ends, first = word_spans(raw, offsets)
    words = word_hashes(raw, starts, ends)
    n = np.diff(first)
    counts = np.maximum(n - size + 1, 0)
    hashes = window_hashes(words, size)[ranges(first[:-1], counts)]
    text = np.repeat(np.arange(len(n)), counts)
    for length in range(1, size):
        few = np.flatnonzero(n == length)
        if len(few):
            hashes = np.append(hashes, mix(window_hashes(words, length)[first[few]] + np.uint64(length)))
            text = np.append(text, few)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    own = np.ones(len(text), bool)
    own[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[own], np.searchsorted(text[own], np.arange(len(n) + 1))


def bounded_parts(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices of bounded text, of at least one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy())
    lo = 0
    while lo < batch.num_rows:
        hi = max(lo + 1, int(np.searchsorted(ends, (ends[lo - 1] if lo else 0) + 8 * _SOME, "right")))
        yield batch.slice(lo, hi - lo)
        lo = hi


def _signatures(docs: DataFrame, doc_id: str, text: str, size: int) -> DataFrame:
    """Per row the size of its set, two hashes that name the set, and its bands."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in bounded_parts(whole, 1):
                hashes, offsets = shingle_sets(batch.column(1), size)
                full = np.flatnonzero(np.diff(offsets))
                starts = offsets[full]
                names, bands = np.zeros((2, batch.num_rows), np.uint64), np.zeros((len(full), BANDS), np.uint64)
                if len(full):
                    for i in range(2):
                        names[i, full] = np.add.reduceat(mix(hashes + np.uint64(i + 1)), starts)
                    for i, factor in enumerate(_FACTORS):
                        bands[:, i // ROWS] = mix(bands[:, i // ROWS] + np.minimum.reduceat(hashes * factor, starts))
                    bands += np.arange(BANDS, dtype=np.uint64)
                counts = np.zeros(batch.num_rows + 1, np.int32)
                counts[full + 1] = BANDS
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array(np.diff(offsets)), *(pa.array(n.view(np.int64)) for n in names),
                    pa.ListArray.from_arrays(np.cumsum(counts, dtype=np.int32), pa.array(bands.reshape(-1).view(np.int64))),
                ], names=["doc_id", "n_shingles", "name", "name2", "bands"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(sign, "doc_id long, n_shingles long, name long, name2 long, bands array<long>")


def link_group(elements: np.ndarray, offsets: np.ndarray, percent: int) -> list[int]:
    """The number of the first linked set, directly or over others, for each
    of the sets of one group."""
    n, sizes = len(offsets) - 1, np.diff(offsets)
    _, dense = np.unique(elements, return_inverse=True)
    mark = np.zeros(int(dense.max()) + 1, np.int32)
    parent = list(range(n))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    def unite(i: int, others: np.ndarray) -> None:
        for j in others.tolist():
            a, b = root(i), root(j)
            parent[max(a, b)] = min(a, b)

    def compare(i: int, others: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Distances of set ``i``, and which sets it links to."""
        own = dense[offsets[i] : offsets[i + 1]]
        mark[own] = 1
        if others is None:
            common, size = np.add.reduceat(mark[dense], offsets[:-1]), sizes
        else:
            size = sizes[others]
            common = np.add.reduceat(mark[dense[ranges(offsets[others], size)]], np.concatenate(([0], np.cumsum(size)[:-1])))
        mark[own] = 0
        union = size + sizes[i] - common
        return 1 - common / union, 100 * common >= percent * union

    radius = 1 - percent / 100 + 1e-9
    pivots, distances, region, nearest = [], [], np.full(n, -1), np.full(n, 2.0)
    while len(left := np.flatnonzero(region < 0)):
        pivot = int(left[0])
        distance, linked = compare(pivot)
        unite(pivot, np.flatnonzero(linked))
        closer = linked & (distance < nearest)
        region[closer], nearest[closer] = len(pivots), distance[closer]
        pivots.append(pivot)
        distances.append(distance.astype(np.float32))
    reach = [float(nearest[region == k].max(initial=0)) + radius + 1e-6 for k in range(len(pivots))]
    for a in range(len(pivots)):
        for b in range(a):
            if distances[a][pivots[b]] > reach[a] + reach[b] - radius or root(pivots[a]) == root(pivots[b]):
                continue
            border = np.flatnonzero((region == a) & (distances[b] <= reach[b]))
            beyond = np.flatnonzero((region == b) & (distances[a] <= reach[a]))
            for i in border.tolist() if len(beyond) else ():
                linked = compare(i, beyond)[1]
                if linked.any():
                    unite(i, beyond[linked][:1])  # all of a region are linked already
                    break
    return [root(i) for i in range(n)]


def _group_links(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a, b`` within the groups of ``members(pivot, doc_id, text)``."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def linked(table: pa.Table) -> pa.RecordBatch:
        ids = table.column("doc_id").to_numpy()
        pivots = table.column("pivot").to_numpy()
        hashes, offsets = shingle_sets(table.column("text").combine_chunks(), size)
        edges = np.flatnonzero(np.diff(pivots, prepend=pivots[0] - 1, append=pivots[-1] + 1))
        pairs = []
        for lo, hi in zip(edges.tolist(), edges[1:].tolist(), strict=False):
            if hi - lo > 1:
                first = link_group(hashes[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo], percent)
                pairs += [(ids[lo + i], ids[lo + k]) for i, k in enumerate(first) if i != k]
        a, b = zip(*pairs, strict=True) if pairs else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], schema=schema)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for whole in batches:
            for batch in bounded_parts(whole, 2):
                waiting.append(pa.Table.from_batches([batch]))
                held += batch.nbytes
                if held >= 4 * _SOME:
                    table = pa.concat_tables(waiting)
                    pivots = table.column("pivot").to_numpy()
                    cut = int(np.searchsorted(pivots, pivots[-1]))  # the last group may go on
                    if cut:
                        yield linked(table.slice(0, cut))
                    waiting, held = [table.slice(cut)], 0
        if waiting:
            yield linked(pa.concat_tables(waiting))

    return members.repartition("pivot").sortWithinPartitions("pivot").mapInArrow(join, "a long, b long")


def _deal(members: DataFrame) -> DataFrame:
    """``members(pivot, _id, parts, own)`` with the ``part`` of each, and the
    hubs of a group in parts, an eighth of a part, once for every part."""
    hub = (F.col("parts") > 1) & ((F.col("_id") == F.col("pivot")) | (F.pmod(F.xxhash64("_id", F.lit(1)), 8 * F.col("parts")) == 0))
    places = F.when(hub, F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(F.array("own"))
    return members.select("pivot", "_id", F.explode(places).alias("part"))


def _visits(members: DataFrame, found: DataFrame) -> DataFrame:
    """``key, _id, label, visits``: all members of groups in parts, each in its
    own part, and those outside the main component of their group as visitors
    of every other part. ``label`` is the smallest document known to be linked."""
    labelled = members.join(found, members["_id"] == found["node"], "left").select(
        "pivot", "_id", "parts", "own", F.coalesce("root", "_id").alias("label"))
    main = labelled.groupBy("pivot", "label").agg(F.count(F.lit(1)).alias("n")).groupBy("pivot").agg(
        F.max_by("label", "n").alias("main"), F.count(F.lit(1)).alias("labels")).filter("labels > 1")
    known = labelled.join(F.broadcast(main), "pivot")
    all_parts = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    places = F.when(F.col("label") != F.col("main"), all_parts).otherwise(F.array("own"))
    return known.withColumn("part", F.explode(places)).select(
        F.xxhash64("pivot", "part").alias("key"), "_id", "label", (F.col("part") != F.col("own")).alias("visits"))


def _visitor_links(rows: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a, b`` between the labels of visitors and of residents in
    ``rows(key, visits, doc_id, label, text)``. A task holds the residents of
    one part; visitors pass by in batches."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, residents, index = None, [], None
        for whole in batches:
            for batch in bounded_parts(whole, 3):
                keys, visits, labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
                hashes, offsets = shingle_sets(batch.column(3), size)
                edges = np.flatnonzero(np.concatenate(([True], (np.diff(keys) != 0) | (visits[1:] != visits[:-1]), [True])))
                pairs = []
                for lo, hi in zip(edges.tolist(), edges[1:].tolist(), strict=False):
                    if keys[lo] != key:
                        key, residents, index = keys[lo], [], None
                    if not visits[lo]:
                        residents.append((hashes[offsets[lo] : offsets[hi]], np.diff(offsets[lo : hi + 1]), labels[lo:hi]))
                        continue
                    if not residents:
                        continue
                    if index is None:
                        elements, sizes, names = (np.concatenate(x) for x in zip(*residents, strict=True))
                        order = np.argsort(elements)
                        index = elements[order], np.repeat(np.arange(len(sizes)), sizes)[order], sizes, names
                    elements, owners, sizes, names = index
                    for i in range(lo, hi):
                        own = hashes[offsets[i] : offsets[i + 1]]
                        first = np.searchsorted(elements, own)
                        common = np.bincount(owners[ranges(first, np.searchsorted(elements, own, "right") - first)], minlength=len(sizes))
                        linked = (common > 0) & (100 * common >= percent * (sizes + len(own) - common))
                        pairs += [(labels[i], b) for b in np.unique(names[linked]).tolist() if b != labels[i]]
                a, b = zip(*pairs, strict=True) if pairs else ((), ())
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], schema=schema)

    dealt = rows.select("key", "visits", "label", "text").repartition("key").sortWithinPartitions("key", "visits")
    return dealt.mapInArrow(join, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 75) -> DataFrame:
    """Per row ``doc_id, n_shingles, component_id``.

    Two documents link when their sets of shingles of ``size`` words (A-Z in
    lower case) have ``percent`` percent of their union in common.
    ``component_id`` is the smallest id that links reach, the document's own
    included. Null and blank texts have empty sets and no links. Rows that
    share an id count as one document with the links of all its texts. A null
    id has a null component and links nothing.
    """
    signed = store(_signatures(docs, doc_id, text, size), "shingle_signatures")
    names = ["name", "name2", "n_shingles"]
    known = signed.filter("doc_id is not null and n_shingles > 0")
    originals = known.groupBy(*names).agg(F.min("doc_id").alias("original"))
    copies = known.drop("bands").join(originals, names).filter("doc_id != original").select(
        F.col("doc_id").alias("a"), F.col("original").alias("b"))
    cells = known.join(originals, names, "left").filter("doc_id = original").select("doc_id", F.explode("bands").alias("band")).distinct()
    pivots = cells.groupBy("band").agg(F.min("doc_id").alias("pivot"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    sizes = known.groupBy("doc_id").agg(F.sum("n_shingles").alias("n_shingles"))
    members = cells.join(pivots, "band").select("pivot", "doc_id").distinct().join(sizes, "doc_id")
    members = store(members.select("pivot", F.col("doc_id").alias("_id"), "n_shingles"), "shingle_groups")
    large = store(members.groupBy("pivot").agg(F.ceil(F.sum("n_shingles") / PART).alias("parts")).filter("parts > 1"), "large_groups")
    members = members.join(F.broadcast(large), "pivot", "left").select("pivot", "_id", F.coalesce("parts", F.lit(1)).alias("parts"))
    members = members.withColumn("own", F.pmod(F.xxhash64("_id"), F.col("parts")))
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    texts = only_keys_of(texts, "doc_id", members, "_id")  # most documents are in no group
    dealt = _deal(members).select(F.xxhash64("pivot", "part").alias("pivot"), "_id")
    groups = dealt.join(texts, dealt["_id"] == texts["doc_id"]).select("pivot", "doc_id", "text")
    found = smallest_reachable(copies.union(_group_links(groups, size, percent)))
    if not large.isEmpty():
        visits = _visits(members.filter("parts > 1"), found)
        more = _visitor_links(visits.join(texts, visits["_id"] == texts["doc_id"]), size, percent)
        found = smallest_reachable(found.toDF("a", "b").union(more))
    return signed.join(found, signed["doc_id"] == found["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near duplicates of smaller ids. Of rows that
    share an id, all stay or go; documents without an id stay."""
    found = near_duplicates(docs, doc_id, text)
    gone = found.filter("component_id < doc_id").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(gone, docs[doc_id] == gone["_id"], "left_anti")
