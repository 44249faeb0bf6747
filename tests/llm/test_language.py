"""Held-out accuracy of the language network, and odd texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from fleetlog.llm import language

# Made-up languages: words from the syllables of three word lists.
SYLLABLES = {"aa": "the ing er on at th re".split(), "bb": "der ung ein sch ich ü keit".split(), "cc": "le ou eau é qu ment ai".split()}


def made_text(lang: str, seed: int) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(5, 120)))


@pytest.fixture(scope="module")
def network():
    pairs = [(made_text(x, i), x) for x in SYLLABLES for i in range(60)]
    return language.train([t for t, _ in pairs], [x for _, x in pairs], steps=150)


def test_held_out_accuracy(spark, network):
    rows = [(i, made_text(x, 1000 + i), x) for x in SYLLABLES for i in range(100)]
    found = language.identify(spark.createDataFrame(rows, "doc_id long, text string, lang string"), network).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in found)


def test_odd_texts_and_clashing_columns(spark, network):
    rows = [(1, None), (2, ""), (3, "123 ... ! ² ½ Ⅷ ٣"), (4, "é"), (5, made_text("cc", 1) * 3000), (5, made_text("cc", 1) * 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' score")
    found = [(r["doc_id"], r["lang_pred"], r["score"]) for r in language.identify(docs, network).orderBy("doc_id").collect()]
    assert found[:3] == [(i, "und", 0.0) for i in (1, 2, 3)]
    assert found[3][1] != "und" and [x[1] for x in found[4:]] == ["cc", "cc"]
    assert language.identify(docs.limit(0), network).count() == 0


def test_learning_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b", None), (2, None, "aa")], "doc_id long, text string, lang string")
    assert language.learn(docs) is None
    assert {r["lang_pred"] for r in language.identify(docs, None).collect()} == {"und"}


def test_the_sample_has_the_size_asked_for(spark, monkeypatch):
    drawn = []
    monkeypatch.setattr(language, "train", lambda texts, languages: drawn.extend(languages))
    rows = [(made_text("aa", i), "aa") for i in range(4000)] + [(made_text("bb", i), "bb") for i in range(30)]
    language.learn(spark.createDataFrame(rows, "text string, lang string"), per_language=100)
    assert drawn.count("aa") == 100 and drawn.count("bb") == 30


def test_network_output_is_what_its_weights_say(network):
    """Scores against a sum over every filter and place, one by one."""
    text = np.frombuffer(made_text("bb", 5).encode()[:64].ljust(64), np.uint8)
    best = [max(sum(table[j, text[at + j], f] for j in range(width)) for at in range(64 - width + 1))
            for width, table in zip(language.WIDTHS, network.filters, strict=True) for f in range(language.FILTERS)]
    assert np.allclose(network.logits(text.reshape(1, -1))[0], np.array(best) @ network.weights + network.bias, atol=1e-4)
