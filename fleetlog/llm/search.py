"""Ranked search for documents by words.

Tasks hold the documents of their part as impact lists: for each search term
its documents by falling impact. The best position algorithm reads the lists of
an item from the top and looks every document it meets up in all other lists.
Each list's best position is the end of its unbroken run of places seen either
way. A document not met yet stands behind all best positions, so the search
ends when the impacts there add up to less than the last score wanted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.llm.jaccard import bounded_parts
from fleetlog.llm.words import lower_ascii, ranges, text_bytes, word_hashes, word_spans

#: Search terms sent to the tasks at once; more items are searched in blocks.
TERMS = 1 << 18
#: Places that hold lists in memory at once.
PLACES = 1 << 22
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


@dataclass
class Items:
    """Search terms of a block of items, and per item the places of its terms
    in ``terms`` with their numbers of occurrences."""

    ids: list
    terms: np.ndarray
    wanted: list[tuple[np.ndarray, np.ndarray]]


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of the texts, and per text the index of its first."""
    raw, offsets = text_bytes(column)
    raw = lower_ascii(raw)
    starts, ends, first = word_spans(raw, offsets, _BETWEEN)
    return word_hashes(raw, starts, ends), first


def _item_blocks(items: DataFrame, item_id: str, text: str) -> Iterator[Items]:
    """The items with terms, in blocks of about ``TERMS`` terms."""
    def block(rows: list[tuple]) -> Items:
        terms = np.unique(np.concatenate([hashes for _, hashes, _ in rows]))
        return Items([name for name, _, _ in rows], terms, [(np.searchsorted(terms, hashes), counts) for _, hashes, counts in rows])

    rows, held = [], 0
    for row in items.groupBy(F.col(item_id).alias("item")).agg(F.min(text).alias("text")).toLocalIterator():
        hashes, counts = np.unique(_terms(pa.array([row["text"]], pa.string()))[0], return_counts=True)
        if len(hashes):
            if rows and held + len(hashes) > TERMS:
                yield block(rows)
                rows, held = [], 0
            rows.append((row["item"], hashes, counts))
            held += len(hashes)
    if rows:
        yield block(rows)


def _occurrences(column: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms per text, and for each search term in a text: the text, the place
    of the term in ``terms`` and how often it occurs."""
    hashes, first = _terms(column)
    place = np.searchsorted(terms, hashes)
    place[place == len(terms)] = 0
    hit = np.flatnonzero(terms[place] == hashes)
    text = np.searchsorted(first, hit, "right") - 1
    keys, counts = np.unique(text * len(terms) + place[hit], return_counts=True)
    return np.diff(first), keys // len(terms), keys % len(terms), counts


class ImpactLists:
    """Impact lists of some documents: for each term its documents, by falling
    impact, and a way to look a document up."""

    def __init__(self, document: np.ndarray, term: np.ndarray, impact: np.ndarray, n_documents: int, n_terms: int):
        order = np.lexsort((document, -impact, term))
        self.n_documents = n_documents
        self.document, self.impact = document[order], impact[order]
        self.edges = np.searchsorted(term[order], np.arange(n_terms + 1))
        keys = term[order] * n_documents + self.document
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]

    def look_up(self, terms: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of ``documents`` in the lists of ``terms``, one row per term,
        and whether they are there."""
        keys = terms[:, None] * self.n_documents + documents
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.by_key[found], self.keys[found] == keys

    def best(self, terms: np.ndarray, counts: np.ndarray, k: int, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores above 0 that can be among the ``k`` best.
        ``least`` is a score that ``k`` other documents reach; what is below
        it need not be found."""
        starts, sizes = self.edges[terms], self.edges[terms + 1] - self.edges[terms]
        terms, counts, starts, sizes = (x[sizes > 0] for x in (terms, counts, starts, sizes))
        if not len(terms):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        shift = np.cumsum(sizes) - sizes  # of each list among the places of all lists of the item
        seen = np.zeros(int(sizes.sum()), bool)
        met = np.zeros(self.n_documents, bool)
        documents, scores = [], []
        depth, step = 0, 16
        while depth < sizes.max():
            rows = np.clip(sizes - depth, 0, step)
            new = np.unique(self.document[ranges(starts + depth, rows)])
            new = new[~met[new]]
            met[new] = True
            place, there = self.look_up(terms, new)
            scores.append((np.where(there, self.impact[place], 0) * counts[:, None]).sum(axis=0))
            documents.append(new)
            seen[(place - starts[:, None] + shift[:, None])[there]] = True
            unseen = np.append(np.flatnonzero(~seen), len(seen))
            gap = unseen[np.searchsorted(unseen, shift)] - shift  # the first place of each list not seen
            rest = np.where(gap < sizes, self.impact[starts + np.minimum(gap, sizes - 1)], 0) @ counts
            reached = np.concatenate(scores)
            if len(reached) >= k:
                least = max(least, int(np.partition(reached, len(reached) - k)[len(reached) - k]))
            if rest == 0 or rest < least:  # equal scores may still count, by their ids
                break
            depth, step = depth + step, step * 2
        found, reached = np.concatenate(documents), np.concatenate(scores)
        good = (reached >= least) & (reached > 0)
        return found[good], reached[good]


def _statistics(docs: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and per search term the
    documents that hold it."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, held, n, total = shared.value, np.zeros(len(shared.value), np.int64), 0, 0
        for whole in batches:
            for batch in bounded_parts(whole, 1):
                sizes, _, place, _ = _occurrences(batch.column(1), terms)
                n, total = n + int((sizes > 0).sum()), total + int(sizes.sum())
                held += np.bincount(place, minlength=len(terms))
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, (-2, -1))), pa.array(np.append(held[some], (n, total)))], names=["place", "n"])

    counts = {r["place"]: r["n"] for r in docs.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toLocalIterator()}
    shared.unpersist()
    return counts.pop(-2, 0), counts.pop(-1, 0), np.array([counts.get(i, 0) for i in range(len(terms))], np.int64)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """For each item its ``k`` best documents with a score above 0, or all if
    there are fewer: ``item_id, rank, doc_id, score``, ties by lesser id.

    Terms are runs of digits, ASCII letters (A-Z in lower case) and characters
    beyond ASCII. A term that ``df`` of the ``N`` documents with terms hold
    weighs ``floor(1000 * ln((2 N + 2) / (2 df + 1)))``. Its weight is
    multiplied by its occurrences in the document, which count less and less,
    and less in long documents, and by those in the item. Scores are whole.

    Null texts have no terms. Of items with one id the least text counts;
    repeated documents are ranked each. Documents without an id count in the
    statistics but are not ranked. Other columns are ignored. Terms are told
    apart by 64-bit hashes.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    item_type = items.schema[item_id].dataType.simpleString()
    found = items.sparkSession.createDataFrame([], f"item_id {item_type}, doc_id long, score long")
    for block in _item_blocks(items, item_id, item_text):
        found = found.union(_search(rows, block, k, item_type))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _search(docs: DataFrame, items: Items, k: int, item_type: str) -> DataFrame:
    """The best documents of each part of ``docs`` for a block of items."""
    n, total, held = _statistics(docs, items.terms)
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((items, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items.ids)

        def lists_of(parts: list[tuple]) -> None:
            ids = np.concatenate([p[0] for p in parts])
            shift = np.cumsum([0] + [len(p[0]) for p in parts])
            document = np.concatenate([p[1] + s for p, s in zip(parts, shift, strict=False)])
            term, impact = (np.concatenate([p[i] for p in parts]) for i in (2, 3))
            if not len(term):
                return
            lists = ImpactLists(document, term, impact, len(ids), len(items.terms))
            for i, (terms, counts) in enumerate(items.wanted):
                names, scores = best[i]
                found, reached = lists.best(terms, counts, k, int(scores[-1]) if len(scores) == k else 0)
                names, scores = np.concatenate((names, ids[found])), np.concatenate((scores, reached))
                order = np.lexsort((names, -scores))[:k]
                best[i] = names[order], scores[order]

        parts, places = [], 0
        for whole in batches:
            for batch in bounded_parts(whole, 1):
                sizes, document, term, times = _occurrences(batch.column(1), items.terms)
                length = 25 + 75 * sizes * n // total if total else sizes
                impact = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length[document]))
                parts.append((batch.column(0).to_numpy(), document, term, impact))
                places += len(term)
                if places > PLACES:
                    lists_of(parts)
                    parts, places = [], 0
        if parts:
            lists_of(parts)
        rows = [(items.ids[i], name, score) for i, pair in enumerate(best) for name, score in zip(*(x.tolist() for x in pair), strict=True)]
        names, documents, scores = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64() if item_type == "bigint" else None),
                                          pa.array(documents, pa.int64()), pa.array(scores, pa.int64())], names=["item_id", "doc_id", "score"])

    return docs.filter("doc_id IS NOT NULL").mapInArrow(search, f"item_id {item_type}, doc_id long, score long")
