"""Removal of repeated byte strings against a direct search, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from fleetlog.llm import repeats, suffixes


def directly(docs: list[tuple], size: int) -> list:
    raw = [(i, (t or "").encode()) for i, t in docs]
    holder: dict[bytes, int] = {}
    for i, b in raw:
        for k in range(len(b) - size + 1 if i is not None else 0):
            holder[b[k : k + size]] = min(i, holder.get(b[k : k + size], i))
    out = []
    for i, b in raw:
        gone = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - size + 1 if i is not None else 0):
            if holder[b[k : k + size]] < i:
                gone[k : k + size] = True
        spans = int(np.sum(gone[:-1] & ~np.concatenate(([False], gone[:-2])))) if len(b) else 0
        out.append((i, len(b), int(gone.sum()), spans, bytes(np.frombuffer(b, np.uint8)[~gone[:-1]])))
    return sorted(out, key=str)


def made_docs() -> list[tuple]:
    rng = random.Random(3)
    letters = lambda n: "".join(rng.choices("abcdefgh é漢 ", k=n))
    shared = [letters(n) for n in (40, 46, 50, 70, 300)]
    docs = [(i * 7 % 101, "".join(rng.sample([letters(rng.randint(0, 90)) for _ in range(3)] + rng.sample(shared, rng.randint(0, 3)), 3)))
            for i in range(100)]
    docs += [(200 + i, docs[5][1] + letters(3)) for i in range(5)] + [(300, None), (301, ""), (None, docs[5][1])]
    return docs + [(400, "ab" * 200), (401, "ba" * 90), (402, "a" * 333), (403, "a" * 70), docs[4], (docs[4][0], docs[6][1])]


@pytest.mark.parametrize(("chunk", "bits"), [(repeats.CHUNK, 28), (250, 18)])
def test_equals_a_direct_search(spark, monkeypatch, chunk, bits):
    monkeypatch.setattr(repeats, "CHUNK", chunk)
    docs = made_docs()
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    found = suffixes.remove_repeats(frame, bits=bits).collect()
    assert sorted(((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept_bytes"])) for r in found), key=str) == directly(docs, 50)


def test_a_repeat_comes_with_all_its_occurrences(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK", 80)  # each document on its own
    text = "0123456789" * 2 + "abcdefghijklmnopqrstuvwxyzABCDEFGHIJ"
    frame = spark.createDataFrame([(i, f"<{i}{text}{i}>") for i in range(4)], "doc_id long, text string")
    groups: dict[int, set] = {}
    for r in suffixes.find_repeats(frame).collect():
        assert r["first_doc"] == 0 and r["length"] >= 50
        groups.setdefault(r["repeat"], set()).add((r["doc_id"], r["start"]))
    assert groups and all(len(g) == 4 for g in groups.values())


def test_empty_table(spark):
    docs = spark.createDataFrame([(1, "x", 2)], "doc_id long, text string, n_spans int")
    assert suffixes.remove_repeats(docs.limit(0)).count() == 0
    assert suffixes.remove_repeats(docs).first()["n_spans"] == 0


def test_later_copies_of_a_text_stay_out_of_the_search(spark, monkeypatch):
    text = "".join(random.Random(5).choices("abcdefgh", k=400))
    searched = []
    search = suffixes._search
    monkeypatch.setattr(suffixes, "_search", lambda docs, *rest: searched.extend(docs.collect()) or search(docs, *rest))
    docs = [(i, text) for i in range(20)] + [(3, text), (0, text), (None, text), (30, "x" + text), (31, "short"), (32, "short")]
    found = suffixes.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string").repartition(4), bits=18).collect()
    assert sorted(((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept_bytes"])) for r in found), key=str) == directly(docs, 50)
    assert sorted(str(r["doc_id"]) for r in searched) == ["0", "0", "30", "31", "32", "None"]


def test_strings_of_one_document_do_not_fill_the_sketch(spark):
    letters = random.Random(8)
    texts = ["".join(letters.choices("abcdefghijklmnop", k=2000)) for _ in range(200)]
    marked = lambda rows: int(np.unpackbits(repeats.repeated_anchors(
        spark.createDataFrame(rows, "text string").repartition(3), "text", suffixes._units, 50, 24, 18)).sum())
    assert marked([(t,) for t in texts]) == 0
    assert 0 < marked([(t,) for t in [*texts, texts[0]]]) < 400
