"""Ranked search against a direct score of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from fleetlog.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def direct(docs, items, k):
    bags = [(i, Counter(terms(t))) for i, t in docs]
    n, total = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    held = Counter(t for _, b in bags for t in b)
    out = set()
    for item, text in items:
        scores = []
        for name, bag in bags:
            m = 100 - 75 + 75 * bag.total() * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in terms(text))
            if score > 0 and name is not None:
                scores.append((-score, name))
        out |= {(item, rank, name, -score) for rank, (score, name) in enumerate(sorted(scores)[:k], 1)}
    return out


def found(spark, docs, items, k=10):
    a = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "doc_id AS score", "'x' AS item_id")
    b = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 AS doc_id")
    rows = [tuple(r) for r in search.rank_documents(a, b, k).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def some_texts(rng, n):
    words = [f"w{i}" for i in range(60)] + ["Élan", "ELAN", "x_y", "ß1", "日本"]
    weights = [1 / (i + 1) for i in range(len(words))]
    return [" ".join(rng.choices(words, weights, k=rng.randrange(1, 60))) for _ in range(n)]


def test_same_as_direct_scores(spark, monkeypatch):
    rng = random.Random(3)
    texts = some_texts(rng, 400)
    docs = list(enumerate([*texts, *texts[:40], texts[0], texts[0], None, "", "--- \t", "w1 " * 30_000]))
    rng.shuffle(docs)
    items = list(enumerate([*some_texts(rng, 12), None, "", "unknown words", "w1 w1 W1 w2", "w59"]))
    expected = direct(docs, items, 10)
    assert found(spark, docs, items) == expected
    monkeypatch.setattr(search, "TERMS", 20)  # several blocks of items
    assert found(spark, docs, items) == expected


def test_lists_stop_early_and_keep_ties():
    rng = np.random.default_rng(1)
    for _ in range(60):
        n = int(rng.integers(1, 300))
        document, term = (x.reshape(-1) for x in np.meshgrid(np.arange(n), np.arange(5)))
        some = rng.random(len(term)) < 0.5
        document, term = document[some], term[some]
        impact = rng.integers(0, 6, len(term)) ** 3
        lists = search.ImpactLists(document, term, impact, n, 5)
        counts = np.array([1, 2, 1])
        table = np.zeros((5, n), np.int64)
        table[term, document] = impact
        scores = table[[0, 2, 3]].T @ counts
        names, reached = lists.best(np.array([0, 2, 3]), counts, 4)
        expected = sorted((-s, i) for i, s in enumerate(scores.tolist()) if s)[:4]
        assert sorted((-s, i) for i, s in zip(names.tolist(), reached.tolist(), strict=True))[:4] == expected


def test_few_documents_are_looked_up_for_a_rare_match(monkeypatch):
    n = 10_000
    impact = np.concatenate((np.full(n, 1), [1000] * 3))
    lists = search.ImpactLists(np.concatenate((np.arange(n), [5, 6, 7])), np.concatenate((np.zeros(n, int), [1] * 3)), impact, n, 2)
    looked_up = []
    plain = search.ImpactLists.look_up
    monkeypatch.setattr(search.ImpactLists, "look_up", lambda self, t, d: looked_up.append(len(d)) or plain(self, t, d))
    names, _ = lists.best(np.array([0, 1]), np.array([1, 1]), 3)
    assert sorted(names.tolist()) == [5, 6, 7] and sum(looked_up) < 50


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a")]) == set()
    assert found(spark, [(1, "a"), (2, None)], []) == set()
    assert found(spark, [(None, "a b"), (1, "b"), (2, "c")], [(None, "b"), (None, "a")]) == direct([(None, "a b"), (1, "b"), (2, "c")], [(None, "a")], 10)
