"""Token ids and decoded texts against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer as Library

from fleetlog.llm import bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made-up texts, among them odd ones.
TEXTS = [
    None, "", "  \n", "Hello, world! It's the 2nd test; we'll see...", "Straße İstanbul ΣΑΣ Σ", "été naïve Å", "漢字かな交じり 한국어",
    "<|endoftext|>a<|startoftext|><|endoftext|> b<|EndOfText|>", "a b c\x1cd\x85e\x00f", "🙂🙂 👩‍👩‍👧 ́ x", "a" * 5000, "ab" * 3001 + "!" * 999,
    "don't can'T 'S I'M you're 12345 ½ ٣", "x<|endoftext|", "﻿bom ​ zero",
]


@pytest.fixture(scope="module")
def library():
    return Library.from_file(FILE)


@pytest.fixture(scope="module")
def tokenizer():
    with open(FILE, encoding="utf-8") as f:
        return bpe.Tokenizer(f.read())


def same(tokenizer, library, texts):
    for text, ids in zip(texts, tokenizer.encode(texts), strict=True):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert ids.tolist() == expected, text
        assert tokenizer.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_odd_texts(tokenizer, library):
    same(tokenizer, library, TEXTS)


def test_random_words(tokenizer, library):
    rng = random.Random(1)
    parts = [t.removesuffix("</w>") for t in list(tokenizer.vocab)[512:20000] if t.isascii()]
    words = ["".join(rng.choices(parts, k=rng.randint(1, 5))) for _ in range(20000)]
    words += ["".join(rng.choices("aeinst", k=rng.randint(1, 14))) for _ in range(20000)]
    same(tokenizer, library, [" ".join(words[i : i + 100]) for i in range(0, len(words), 100)])


def test_long_texts_are_cut_between_words_only(tokenizer, library, monkeypatch):
    monkeypatch.setattr(bpe, "_PIECE", 7)
    monkeypatch.setattr(bpe, "_MOST_WORDS", 5)
    same(tokenizer, library, TEXTS)


def test_the_check_finds_every_wrong_guess_and_few_others(tokenizer):
    words = ["".join(random.Random(i).choices("aeinstrlo", k=8)) for i in range(3000)]
    guessed, merged = [tokenizer.guess(w) for w in words], [tokenizer.merge(w) for w in words]
    flat, offsets = tokenizer.encode_words(words)
    assert [flat[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == merged
    assert any(a != b for a, b in zip(guessed, merged))


def test_frames(spark, library):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    tokens = bpe.encode(docs, FILE)
    decoded = {r["doc_id"]: r for r in bpe.decode(tokens, FILE).collect()}
    prints = {r["doc_id"]: r for r in bpe.fingerprint(docs, FILE).collect()}
    for i, text in enumerate(TEXTS):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert decoded[i]["token_ids"] == expected and decoded[i]["text"] == text
        assert decoded[i]["decoded"] == library.decode(expected, skip_special_tokens=False)
        assert prints[i]["n_tokens"] == len(expected)
        assert prints[i]["decoded_sha256"] == hashlib.sha256(decoded[i]["decoded"].encode()).hexdigest()
    assert bpe.encode(docs.limit(0), FILE).count() == 0
    assert bpe.encode(tokens.withColumn("x", tokens.doc_id), FILE).columns == ["doc_id", "text", "x", "token_ids"]
