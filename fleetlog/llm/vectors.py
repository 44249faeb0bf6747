"""Exact search for the nearest vectors by inner product.

Queries and candidates are packed into tiles. Every tile of queries meets every
tile of candidates in a matrix product, of which each query keeps its best
scores. The lists of all tiles of a task merge there, and one shuffle merges
the lists of the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Numbers of a tile (4 MB). A matrix product of two tiles is made in parts of
#: as many scores.
TILE = 1 << 19
#: Queries, and numbers in their vectors, that one task holds at once.
QUERIES, NUMBERS = 1 << 16, 1 << 22
#: Lists that may meet in the last merge: so many of one query, or more if
#: those of all queries stay under the second number.
LISTS, ALL_LISTS = 32, 1 << 22

_TILE = "size long, ids binary, vectors binary"


def scaled(vector: str | Column, factor: int = 64) -> Column:
    """The components times ``factor``, rounded down to whole numbers; null
    for those that are infinite or undefined."""
    return F.transform(vector, lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * factor).cast("double")))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``id, vector`` as tiles of vectors of one length."""
    for batch in batches:
        ids, column = batch.column(0).to_numpy(), batch.column(1)
        sizes = np.diff(column.offsets.to_numpy())
        flat, starts = column.flatten().to_numpy(), np.concatenate(([0], np.cumsum(sizes)))
        for size in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == size)
            step = max(1, TILE // max(size, 1))
            for part in (rows[k : k + step] for k in range(0, len(rows), step)):
                values = flat[starts[part][:, None] + np.arange(size)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([size]), pa.array([ids[part].tobytes()]), pa.array([values.tobytes()])], names=["size", "ids", "vectors"])


def _scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products. Those that doubles may not hold exactly are
    computed with Python integers and held to the range of a long."""
    scores = queries @ rows.T
    most = np.outer(np.abs(queries).max(axis=1, initial=0), np.abs(rows).max(axis=1, initial=0)) if scores.size else scores
    unsafe = most * queries.shape[1] >= 2.0**53
    if unsafe.any():
        scores = np.where(unsafe, 0, scores).astype(np.int64)
        for i, j in np.argwhere(unsafe).tolist():
            exact = sum(int(a) * int(b) for a, b in zip(queries[i], rows[j], strict=True))
            scores[i, j] = min(max(exact, -(2**63)), 2**63 - 1)
    return scores


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of a row, ties by lesser id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        places = np.flatnonzero(scores >= least)
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def nearest(queries: DataFrame, rows: DataFrame, k: int = 20, row_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """For each query its ``k`` rows of highest inner product, or all if there
    are fewer: ``query_id, rank, <row_id>, score``, ties by lesser id.

    Both tables have a ``row_id`` and a ``vector`` of whole numbers as doubles.
    Vectors that are null or hold null, infinite or undefined numbers take no
    part, and neither do null ids. A query is not compared with rows of its own
    id, nor with vectors of another length. Of queries with one id the least
    vector counts; repeated rows are candidates each. Other columns are ignored.

    Tasks hold the lists of ``QUERIES`` queries and see all candidates of their
    part pass by. Nothing is broadcast, and only lists are shuffled.
    """
    def usable(df: DataFrame) -> DataFrame:
        sound = df.select(F.col(row_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        return sound.filter(F.col("id").isNotNull() & F.coalesce(finite, F.lit(False)))

    asked = usable(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    held = usable(queries).agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.size("vector")), F.lit(0)).alias("numbers")).first()
    parts = 1 + max(held["n"] // QUERIES, held["numbers"] // NUMBERS)
    asked = asked.repartition(parts).mapInArrow(_pack, _TILE)
    offered = usable(rows).coalesce(max(LISTS, ALL_LISTS // max(held["n"], 1))).mapInArrow(_pack, _TILE)
    # A block product: each task pairs the tiles of one part of the queries with those of one part of the rows.
    pairs = offered.crossJoin(asked.select(*(F.col(c).alias(f"q_{c}") for c in asked.columns)).hint("shuffle_replicate_nl"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for size, ids, vectors, q_size, names, wanted in zip(*batch.columns, strict=True):
                if size != q_size:
                    continue
                ids, names = (np.frombuffer(x.as_buffer(), np.int64) for x in (ids, names))
                vectors, wanted = (np.frombuffer(x.as_buffer()).reshape(n, size.as_py()) for x, n in ((vectors, len(ids)), (wanted, len(names))))
                step = max(1, TILE // len(ids))
                for lo in range(0, len(names), step):
                    scores = _scores(wanted[lo : lo + step], vectors)
                    for name, row in zip(names[lo : lo + step].tolist(), scores, strict=True):
                        known = lists.get(name)
                        places = np.flatnonzero(row >= known[1][-1]) if known and len(known[0]) == k else np.arange(len(row))
                        places = places[ids[places] != name]
                        if len(places):
                            found, reached = ids[places], row[places]
                            if known:
                                found, reached = np.concatenate((known[0], found)), np.concatenate((known[1], reached))
                            best = _best(reached, found, k)
                            lists[name] = found[best], reached[best]
        counts = np.array([len(found) for found, _ in lists.values()], np.int64)
        if len(counts):
            found, reached = (np.concatenate(x) for x in zip(*lists.values(), strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.array(list(lists)), counts)), pa.array(found), pa.array(reached.astype(np.int64))],
                names=["query_id", row_id, "score"])

    found = pairs.mapInArrow(search, f"query_id long, `{row_id}` long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), row_id))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", row_id, "score")
