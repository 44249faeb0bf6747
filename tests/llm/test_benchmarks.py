"""Benchmark items in documents against exact containment, on made-up texts."""

from __future__ import annotations

import random

from fleetlog.llm import benchmarks


def shingles(text: str | None) -> set:
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_equals_exact_containment(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(900)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice((3, 5, 6, 15, 16, 20, 40, 57, 130))))) for i in range(60)]
    items += [(100, None), (101, ""), (102, items[0][1]), (102, items[0][1]), (103, "same " * 30)]
    docs = []
    for i in range(200):
        inner = rng.choice(items)[1] or ""
        parts = inner.upper().split()
        if rng.random() < 0.5 and len(parts) > 12:
            parts[rng.randrange(len(parts))] = "changed"  # still contained, or just not
        before, after = (rng.choices(words, k=rng.choice((0, 3, 200, 5000))) for _ in range(2))
        docs.append((i, "\n".join([*before, *parts, *after])))
    docs += [(300, None), (301, ""), (302, items[4][1]), (302, items[4][1]), (None, items[4][1]), (303, "same " * 9)]
    found = benchmarks.find_items(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = {(i, j) for i, d in docs for j, t in items
                if i is not None and shingles(t) and len(shingles(t) & shingles(d)) >= 0.75 * len(shingles(t))}
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == sorted(expected)


def test_finds_items_in_scattered_parts(spark):
    item = [f"q{i}" for i in range(40)]
    gap = [f"g{i}" for i in range(200)]
    docs = [(1, gap + item[:20] + gap + item[20:] + gap), (2, item[28:] + gap + item[14:28] + gap + item[:14]), (3, gap + item[:20] + gap)]
    found = benchmarks.find_items(
        spark.createDataFrame([(i, " ".join(d)) for i, d in docs], "doc_id long, text string"),
        spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert sorted((r["doc_id"], round(r["share"] * 36)) for r in found) == [(1, 32), (2, 28)]


def test_clean_documents_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g", 5), (2, "x " * 9, 6), (None, "a b c d e f g", 7)], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(1, "a b c d e f g")], "item_id long, text string")
    kept = benchmarks.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and sorted(r["item_id"] for r in kept.collect()) == [6, 7]
    assert benchmarks.drop_contaminated(docs, items.limit(0)).count() == 3
    assert benchmarks.find_items(docs.limit(0), items).count() == 0
