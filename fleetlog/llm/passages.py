"""Removal of word passages that an earlier document already has.

A sketch of fixed size first says which windows of 50 words may occur in more
than one document. A second pass groups just those exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlog.llm import repeats
from fleetlog.llm.words import text_bytes, word_hashes, word_spans

_GRAM = 16


def _units(column: pa.Array):
    starts, ends, first = word_spans(*(data := text_bytes(column)))
    hashes = word_hashes(data[0], starts, ends)
    return (lambda lo, hi: hashes[lo:hi]), first


def _hashes(windows: repeats.Windows, hashes: np.ndarray, at: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(hashes.view(np.int64)))


def remove_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 50, bits: int = 27) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_words`` and ``n_removed``, which
    replace columns of the same names.

    Removed is every word in a window of ``size`` words that also starts in a
    document with a smaller id, judged on the texts as they come. The kept
    words are joined by one space. Null and empty texts have no words. Rows
    that share an id do not remove each other's words, and rows with a null id
    keep theirs and remove none. Windows are told apart by 64-bit hashes.
    ``bits`` sizes the sketch; about four cells for every 20 words that
    documents share keep it selective.
    """
    docs = docs.drop("kept_text", "n_words", "n_removed", "_starts")
    spark = docs.sparkSession
    sketch = spark.sparkContext.broadcast(repeats.repeated_anchors(docs, text, _units, size, _GRAM, bits))
    found = repeats.candidates(docs, doc_id, text, _units, size, _GRAM, sketch, _hashes, "array<long>").repartition("key")
    windows = found.select("key", "doc_id", "version", "start", "n", F.posexplode_outer("payload").alias("i", "window"))
    least = windows.withColumn("least", repeats.smallest_holder("key", "window"))
    repeated = least.filter(F.col("window").isNull() | (F.col("least") < F.col("doc_id"))).select(
        "doc_id", "version", (F.col("start") + F.coalesce("i", F.lit(0))).alias("start"),
        F.when(F.col("window").isNull(), F.col("n")).otherwise(1).alias("n"))
    joined = repeats.gather(docs, repeated, doc_id, text)
    own = docs.columns
    added = [T.StructField("kept_text", T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo in range(0, whole.num_rows, 1000):
                batch = whole.slice(lo, 1000)
                raw, offsets = text_bytes(batch.column(text))
                starts, ends, first = word_spans(raw, offsets)
                gone = repeats.covered(batch.column("_starts"), first, size)
                kept = []
                for i in range(batch.num_rows):
                    words = raw[offsets[i] : offsets[i + 1]].tobytes().split()
                    mask = gone[first[i] : first[i + 1]]
                    kept.append(b" ".join([w for w, g in zip(words, mask.tolist(), strict=True) if not g] if mask.any() else words))
                total = np.concatenate(([0], np.cumsum(gone)))
                columns = [batch.column(c) for c in own] + [
                    pa.array(kept, pa.binary()).cast(pa.string()), pa.array(np.diff(first)), pa.array(total[first[1:]] - total[first[:-1]])]
                yield pa.RecordBatch.from_arrays(columns, names=[*own, "kept_text", "n_words", "n_removed"])

    return joined.mapInArrow(cut, T.StructType([*docs.schema.fields, *added]))
