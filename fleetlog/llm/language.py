"""Language of whole texts by a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of a text's UTF-8
bytes. Each filter's largest response goes into a softmax over the languages,
and a text's windows are averaged. Training runs in numpy on the driver, on a
sample whose size is a parameter; prediction runs in Spark tasks over every
window of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlog.llm.words import text_bytes

UNKNOWN = "und"
WIDTHS = (2, 3, 4)
FILTERS = 8
LENGTH = 256


@dataclass
class Network:
    """``filters[k][j, b]`` is what byte ``b`` at place ``j`` adds to the
    responses of the filters of width ``WIDTHS[k]``."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """For each width the responses of its filters at every place."""
        at = windows.astype(np.intp)
        for width, table in zip(WIDTHS, self.filters, strict=True):
            n = windows.shape[1] - width + 1
            total = table[0].take(at[:, :n], axis=0)
            for j in range(1, width):
                total += table[j].take(at[:, j : n + j], axis=0)
            yield total

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Scores before the softmax, in batches that bound the memory."""
        scores = np.zeros((len(windows), len(self.languages)), np.float32)
        for lo in range(0, len(windows), 32):
            best = [r.max(axis=1) for r in self.responses(windows[lo : lo + 32])]
            scores[lo : lo + 32] = np.concatenate(best, axis=1) @ self.weights + self.bias
        return scores


def softmax(logits: np.ndarray) -> np.ndarray:
    shifted = np.exp(logits - logits.max(axis=1, keepdims=True))
    return shifted / shifted.sum(axis=1, keepdims=True)


def cut_windows(raw: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows of ``length`` bytes, the last one of each
    padded with zeros, and the number of windows of each text."""
    counts = -(-np.diff(offsets) // length)
    first = np.concatenate(([0], np.cumsum(counts)))
    windows = np.zeros(int(first[-1]) * length, np.uint8)
    windows[np.arange(len(raw)) + np.repeat(first[:-1] * length - offsets[:-1], np.diff(offsets))] = raw
    return windows.reshape(-1, length), counts


def train(texts: list[str], languages: list[str], steps: int = 500, batch: int = 96, rate: float = 0.01, seed: int = 1) -> Network:
    """Fit a network to labelled texts with Adam, languages equally often."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    raw, offsets = text_bytes(pa.array(texts, pa.string()))
    windows, counts = cut_windows(raw, offsets)
    labels = np.repeat([names.index(x) for x in languages], counts)
    groups = [np.flatnonzero(labels == k) for k in range(len(names))]
    groups = [(k, g) for k, g in enumerate(groups) if len(g)]
    shapes = [*((w, 256, FILTERS) for w in WIDTHS), (FILTERS * len(WIDTHS), len(names)), (len(names),)]
    values = [rng.normal(0, 0.1, s).astype(np.float32) for s in shapes]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    net = Network(names, values[:-2], values[-2], values[-1])
    for step in range(1, steps + 1 if len(groups) > 1 else 1):
        chosen = rng.integers(len(groups), size=batch)
        rows = np.array([rng.choice(groups[c][1]) for c in chosen])
        x, truth = windows[rows], np.array([groups[c][0] for c in chosen])
        totals = list(net.responses(x))
        places = [t.argmax(axis=1) for t in totals]
        best = np.concatenate([t.max(axis=1) for t in totals], axis=1)
        error = softmax(best @ net.weights + net.bias)
        error[np.arange(batch), truth] -= 1
        error /= batch
        back = error @ net.weights.T
        gradients = []
        for k, (width, place) in enumerate(zip(WIDTHS, places, strict=True)):
            gradient = np.zeros(shapes[k], np.float32)
            for j in range(width):
                np.add.at(gradient[j], (x[np.arange(batch)[:, None], place + j], np.arange(FILTERS)), back[:, k * FILTERS : (k + 1) * FILTERS])
            gradients.append(gradient)
        for v, m, s, g in zip(values, means, squares, [*gradients, best.T @ error, error.sum(axis=0)], strict=True):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return net


def learn(labelled: DataFrame, text: str = "text", language: str = "lang", per_language: int = 500, most_bytes: int = 4096) -> Network | None:
    """Train on ``per_language`` texts of each language, drawn by a hash of the
    text, with a stretch of up to ``most_bytes`` characters from each. Rows
    with a null language or without text do not count; without any there is
    no network.

    The number of a language's texts tells how small a hash must be to be
    drawn, so only about twice as many texts as needed are shuffled. There is
    one such number for each language, of which the network has a row too."""
    texts = labelled.select(F.col(text).alias("text"), F.col(language).alias("lang")).filter("lang is not null and length(text) > 0")
    draw = F.xxhash64("text")
    start = 1 + F.pmod(draw, F.greatest(F.length("text") - most_bytes + 1, F.lit(1)))
    order = Window.partitionBy("lang").orderBy("draw", "text")
    counts = texts.groupBy("lang").agg(F.count(F.lit(1)).alias("all"))
    sample = (
        texts.join(F.broadcast(counts), "lang").filter(F.pmod(F.hash("text"), F.col("all")) < 2 * per_language)
        .select("lang", draw.alias("draw"), F.col("text").substr(start.cast("int"), F.lit(most_bytes)).alias("text"))
        .withColumn("n", F.row_number().over(order)).filter(F.col("n") <= per_language).orderBy("lang", "n").collect())
    return train([r["text"] for r in sample], [r["lang"] for r in sample]) if sample else None


def identify(docs: DataFrame, network: Network | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the softmax of the mean over
    all windows of the text. Texts that are null or have no letter are
    :data:`UNKNOWN` with score 0, and so is every text without a network.
    Columns of these names are replaced."""
    model = docs.sparkSession.sparkContext.broadcast(network)
    kept = [f for f in docs.schema.fields if f.name not in ("lang_pred", "score")]
    schema = T.StructType([*kept, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def predict(texts: pa.Array) -> tuple[list[str], list[float]]:
        net = model.value
        known = [net is not None and t is not None and any(map(str.isalpha, t)) for t in texts.to_pylist()]
        names, scores = [UNKNOWN] * len(known), [0.0] * len(known)
        at = np.flatnonzero(known)
        if len(at):
            windows, counts = cut_windows(*text_bytes(texts.take(pa.array(at))))
            means = np.add.reduceat(net.logits(windows), np.concatenate(([0], np.cumsum(counts)[:-1]))) / counts[:, None]
            shares = softmax(means.astype(np.float64))
            for i, share in zip(at.tolist(), shares, strict=True):
                names[i], scores[i] = net.languages[int(share.argmax())], float(share.max())
        return names, scores

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo in range(0, whole.num_rows, 500):
                batch = whole.slice(lo, 500)
                names, scores = predict(batch.column(text))
                columns = [batch.column(f.name) for f in kept] + [pa.array(names, pa.string()), pa.array(scores, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.mapInArrow(run, schema)
