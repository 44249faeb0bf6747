"""Vector search against all inner products."""

from __future__ import annotations

import math

import numpy as np

from fleetlog.llm import vectors


def direct(queries, rows, k):
    out = set()
    for name, q in queries:
        scores = sorted((-sum(int(a) * int(b) for a, b in zip(q, v, strict=True)), i) for i, v in rows if i != name and len(v) == len(q))
        out |= {(name, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


def found(spark, queries, rows, k=20):
    a, b = (spark.createDataFrame(x, "vec_id long, vector array<double>").selectExpr("*", "1 AS score", "2 AS size") for x in (queries, rows))
    out = [tuple(r) for r in vectors.nearest(a, b, k).collect()]
    assert len(out) == len(set(out))
    return set(out)


def some_vectors(n, size=8, seed=0):
    return [(i, v) for i, v in enumerate(np.random.default_rng(seed).integers(-9, 9, (n, size)).astype(float).tolist())]


def test_same_as_all_products(spark, monkeypatch):
    rows = some_vectors(700)
    rows += [(i, rows[3][1]) for i in range(700, 760)]  # ties
    expected = direct(rows[::20], rows, 20)
    assert found(spark, rows[::20], rows) == expected
    monkeypatch.setattr(vectors, "TILE", 64)
    monkeypatch.setattr(vectors, "QUERIES", 10)  # several parts
    assert found(spark, rows[::20], rows) == expected


def test_vectors_that_take_no_part(spark):
    good = some_vectors(5, 3)
    bad = [(10, None), (11, [1.0, None, 2.0]), (12, [math.nan, 1.0, 1.0]), (13, [1.0, math.inf, 1.0]), (None, [1.0, 1.0, 1.0])]
    other = [(20, [1.0, 2.0]), (21, [3.0, 4.0]), (22, []), (23, [])]
    everything = good + bad + other
    assert found(spark, everything, everything) == direct(good + other, good + other, 20)


def test_large_numbers_and_repeats(spark):
    rows = [(1, [2.0**40, 1.0]), (2, [2.0**20, 3.0]), (3, [2.0**20, 4.0]), (4, [2.0**62, 0.0])]
    pairs = found(spark, [rows[0], rows[0], (1, [2.0**41, 0.0])], rows)
    assert pairs == {(1, 1, 4, 2**63 - 1), (1, 2, 3, 2**60 + 4), (1, 3, 2, 2**60 + 3)}


def test_scaling_rounds_down_and_drops_what_is_not_finite(spark):
    row = spark.sql("SELECT array(0.02F, -0.02F, float('NaN'), float('inf'), null) AS v").select(vectors.scaled("v").alias("v")).first()
    assert row["v"] == [1.0, -2.0, None, None, None]


def test_empty_tables(spark):
    assert found(spark, [], some_vectors(3)) == found(spark, some_vectors(3), []) == set()
