"""Passage removal against a direct search, on made-up documents."""

from __future__ import annotations

import random
import re

import pytest

from fleetlog.llm import passages, repeats


def directly(docs: list[tuple], size: int) -> dict:
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in docs]
    holder: dict[tuple, int] = {}
    for i, words in split:
        for k in range(len(words) - size + 1):
            key = tuple(words[k : k + size])
            holder[key] = min(i, holder.get(key, i)) if i is not None else holder.get(key, 1 << 60)
    out = []
    for i, words in split:
        gone = {k + j for k in range(len(words) - size + 1) if i is not None and holder[tuple(words[k : k + size])] < i for j in range(size)}
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out, key=str)


def made_docs() -> list[tuple]:
    rng = random.Random(5)
    word = lambda: rng.choice(("a", "b", "é", "漢", "x\x1c", "Zz")) + str(rng.randint(0, 400))
    shared = [[word() for _ in range(n)] for n in (49, 50, 51, 80, 200)]
    docs = []
    for i in range(120):
        parts = [[word() for _ in range(rng.randint(0, 60))] for _ in range(4)] + rng.sample(shared, rng.randint(0, 2))
        rng.shuffle(parts)
        docs.append((i * 3 % 121, rng.choice((" ", "\n", " \t ")).join(w for p in parts for w in p)))
    docs += [(500 + i, docs[7][1]) for i in range(5)] + [(600, None), (601, ""), (602, " \n"), (None, docs[7][1]), (None, None)]
    return docs + [(700, "same " * 300), (701, "same " * 120), docs[3], (docs[3][0], docs[4][1])]


@pytest.mark.parametrize(("chunk", "bits"), [(repeats.CHUNK, 27), (300, 18)])
def test_equals_a_direct_search(spark, monkeypatch, chunk, bits):
    monkeypatch.setattr(repeats, "CHUNK", chunk)
    docs = made_docs()
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    found = passages.remove_passages(frame, bits=bits).collect()
    assert sorted(((r["doc_id"], r["n_words"], r["n_removed"], r["kept_text"]) for r in found), key=str) == directly(docs, 50)


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b", 9)], "doc_id long, text string, n_words int")
    assert passages.remove_passages(docs.limit(0)).count() == 0
    assert passages.remove_passages(docs).first().asDict() == {"doc_id": 1, "text": "a b", "kept_text": "a b", "n_words": 2, "n_removed": 0}
