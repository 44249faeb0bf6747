"""Near duplicates against a comparison of all pairs, on made-up documents."""

from __future__ import annotations

import random
import re

from fleetlog.llm import jaccard
from fleetlog.llm.components import smallest_reachable


def directly(docs: list[tuple]) -> dict:
    sets = []
    for i, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append((i, {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()))
    least = {i: i for i, _ in docs}
    changed = True
    links = [(i, j) for i, a in sets for j, b in sets if i is not None and j is not None and a and 100 * len(a & b) >= 75 * len(a | b)]
    while changed:
        changed = False
        for i, j in links:
            if least[i] != least[j]:
                least[i] = least[j] = min(least[i], least[j])
                changed = True
    return sorted(((i, len(s), least[i]) for i, s in sets), key=str)


def made_docs() -> list[tuple]:
    rng = random.Random(11)
    words = [f"W{i}é" for i in range(500)]
    docs = []
    for family in range(12):
        base = rng.choices(words, k=rng.choice((3, 5, 6, 40, 150)))
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 30))):  # near the border of similarity
                copy[rng.randrange(len(copy))] = rng.choice(words)
            docs.append(((len(docs) * 37) % 1009, " ".join(copy)))
    docs += [(2000 + i, docs[40][1].upper().replace("É", "é")) for i in range(5)]
    docs += [(3000, None), (3001, ""), (3002, " \n "), (3003, "a b"), (3004, "A\tB"), (3005, "b a"), (None, docs[0][1])]
    return docs + [docs[9], (docs[9][0], docs[60][1]), (docs[9][0], None)]


def test_equals_all_pairs(spark):
    docs = made_docs()
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    found = jaccard.near_duplicates(frame).collect()
    assert sorted((tuple(r) for r in found), key=str) == directly(docs)


def test_large_groups_are_dealt_into_bounded_parts(spark, monkeypatch):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    docs = []
    for i in range(400):  # near copies, some of them linked to few others or none
        copy = list(base)
        for _ in range(rng.choice((1, 1, 2, 4, 6))):
            copy[rng.randrange(len(copy))] = f"x{rng.randrange(40)}"
        docs.append((i, " ".join(copy)))
    monkeypatch.setattr(jaccard, "PART", 4000)
    held, links = [], jaccard._group_links

    def watched(members, *rest):
        held.extend(r["count"] for r in members.groupBy("pivot").count().collect())
        return links(members, *rest)

    monkeypatch.setattr(jaccard, "_group_links", watched)
    found = jaccard.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string").repartition(3)).collect()
    assert sorted((tuple(r) for r in found), key=str) == directly(docs)
    assert max(held) < 100


def test_one_of_each_group_stays(spark):
    docs = spark.createDataFrame([(3, "a b c d e f", 1), (2, "A b c d e f", 2), (2, "A b c d e f", 2), (9, None, 3)], "doc_id long, text string, root int")
    kept = jaccard.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [2, 2, 9]
    assert jaccard.near_duplicates(docs.limit(0)).count() == 0


def test_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(200)] + [(5, 5), (2000, 1999)]
    roots = {r["node"]: r["root"] for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**{i: 0 for i in range(1, 301)}, **{1000 + i: 1000 for i in range(1, 200)}, 2000: 1999}
