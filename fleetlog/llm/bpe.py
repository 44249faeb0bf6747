"""Byte-pair encoding of whole texts, and decoding.

The ids equal those of the tokenizers library for vocabularies with an
end-of-word suffix. Each distinct word is encoded once per task, by a guess
and a check: greedy longest matches propose its tokens, and one vectorised
pass tests whether merging would ever join two neighbours across their
boundary. Only words that fail are merged pair by pair.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from fleetlog.llm.words import ranges

_LAST = 1 << 40
_NEVER = np.int64(_LAST)
#: Letters up to which a word is merged by plain scans, beyond with a heap.
_SHORT = 100
#: Distinct words remembered by a task before it starts afresh.
_MOST_WORDS = 1_000_000
#: Words of consecutive texts whose new ones are encoded in one pass.
_TOGETHER = 100_000
#: Characters of a text that are split into words at once.
_PIECE = 1 << 20


def _byte_letters() -> str:
    """The character that stands for each byte in the vocabulary: itself if
    printable, else one from 256 upwards."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return "".join(chr(b if b in shown else next(spare)) for b in range(256))


def _room(values: np.ndarray, size: int) -> np.ndarray:
    """The array, at least doubled if it is shorter than ``size``."""
    if size <= len(values):
        return values
    return np.concatenate((values, np.zeros(max(size, 2 * len(values)) - len(values), values.dtype)))


class _Numbers(dict):
    """Numbers new keys in the order in which they come."""

    def __missing__(self, key: str) -> int:
        self[key] = n = len(self)
        return n


class Tokenizer:
    """A vocabulary from the text of a tokenizers JSON file.

    Supported are BPE models with an end-of-word suffix over byte letters,
    normalised by NFC, white space to one space and lower case.
    """

    def __init__(self, source: str):
        spec = json.loads(source)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        steps = [s["type"] for s in spec["normalizer"]["normalizers"]]
        if steps != ["NFC", "Replace", "Lowercase"] or not model["end_of_word_suffix"] or spec["decoder"]:
            raise ValueError("this kind of tokenizer is not supported")
        self.end, self.vocab = model["end_of_word_suffix"], model["vocab"]
        self.words = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")).findall
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self.letters = dict(enumerate(_byte_letters()))
        self.strings = [""] * (1 + max([*self.vocab.values(), *self.special.values()]))
        for token, i in [*self.vocab.items(), *self.special.items()]:
            self.strings[i] = token
        self._read_merges([m.split(" ") if isinstance(m, str) else m for m in model["merges"]])
        self.longest: dict[str, int] = {}
        for token in self.vocab:
            body = token.removesuffix(self.end)
            self.longest[body[:3]] = max(self.longest.get(body[:3], 2), len(body))
        self._forget()

    def _read_merges(self, merges: list[list[str]]) -> None:
        n, vocab = len(self.strings), self.vocab
        self.left, self.right, self.rank = np.full(n, -1), np.full(n, -1), np.full(n, -1)
        sides = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        a, b, made = sides.T
        self.left[made], self.right[made], self.rank[made] = a, b, np.arange(len(made))
        if len(np.unique(made)) < len(made) or (np.maximum(self.rank[a], self.rank[b]) >= self.rank[made]).any():
            raise ValueError("merges must build each token once, from earlier tokens")
        keys = a * n + b
        order = np.argsort(keys)
        self.keys, self.key_rank = keys[order], order
        self.pair_rank = dict(zip(keys.tolist(), range(len(keys)), strict=True))
        self.made = made.tolist()
        self.sound = np.ones(n, bool)  # the tokens that their own text is encoded to
        self.sound[made] = self._stay_apart(a, b, inner=True)
        for i in made.tolist():
            self.sound[i] &= self.sound[self.left[i]] & self.sound[self.right[i]]

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """When each pair merges, or never."""
        keys = a * len(self.strings) + b
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.key_rank[at], _NEVER)

    def _stay_apart(self, a: np.ndarray, b: np.ndarray, inner: bool = False) -> np.ndarray:
        """Whether merging the text of each pair leaves its boundary alone.

        Runs time backwards: of the two parts at the boundary, the one made
        last is taken apart, and at each moment the two parts must not have
        been due to merge before either was merged into its parent. ``inner``
        leaves out the merge of the whole pair.
        """
        apart = np.ones(len(a), bool)
        which, x, y = np.arange(len(a)), a, b
        x_until = np.full(len(a), _NEVER)
        y_until = x_until.copy()
        while len(which):
            if not inner:
                due = self._ranks(x, y)
                joins = (due < x_until) & (due <= y_until)
                apart[which[joins]] = False
            else:
                joins, inner = np.zeros(len(which), bool), False
            go = ~joins & ((self.rank[x] >= 0) | (self.rank[y] >= 0))
            which, x, y, x_until, y_until = which[go], x[go], y[go], x_until[go], y_until[go]
            first = self.rank[x] > self.rank[y]
            x_until, y_until = np.where(first, self.rank[x], x_until), np.where(first, y_until, self.rank[y])
            x, y = np.where(first, self.right[x], x), np.where(first, y, self.left[y])
        return apart

    def _forget(self) -> None:
        self.known = _Numbers(self.special)
        for i, token in enumerate(self.special):
            self.known[token] = i
        self.flat = np.array(list(self.special.values()), np.int64)
        self.starts, self.count = np.arange(len(self.flat) + 1), len(self.flat)

    def guess(self, word: str) -> list[int]:
        """Greedy longest matches over a word in byte letters."""
        vocab, out, i, n = self.vocab, [], 0, len(word)
        while i < n:
            most = self.longest.get(word[i : i + 3], 2)
            if most >= n - i and (token := vocab.get(word[i:] + self.end)) is not None:
                out.append(token)
                break
            for j in range(min(i + most, n - 1), i, -1):
                if (token := vocab.get(word[i:j])) is not None:
                    out.append(token)
                    i = j
                    break
            else:
                out.append(vocab[word[i:] + self.end])
                break
        return out

    def merge(self, word: str) -> list[int]:
        """Exact merging, the lowest rank first and from left to right."""
        ids = [self.vocab[c] for c in word[:-1]] + [self.vocab[word[-1] + self.end]]
        n, size, ranks = len(ids), len(self.strings), self.pair_rank
        if n <= _SHORT:
            due = [ranks.get(a * size + b, _LAST) for a, b in pairwise(ids)]
            while due and (least := min(due)) < _LAST:
                i = due.index(least)
                ids[i : i + 2] = [self.made[least]]
                del due[i]
                if i:
                    due[i - 1] = ranks.get(ids[i - 1] * size + ids[i], _LAST)
                if i < len(due):
                    due[i] = ranks.get(ids[i] * size + ids[i + 1], _LAST)
            return ids
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        due = [(r, i, a, b) for i, (a, b) in enumerate(pairwise(ids)) if (r := ranks.get(a * size + b)) is not None]
        heapq.heapify(due)
        while due:
            _, i, a, b = heapq.heappop(due)
            j = after[i]
            if j < 0 or ids[i] != a or ids[j] != b:
                continue
            ids[i], ids[j] = self.made[ranks[a * size + b]], -1
            after[i] = k = after[j]
            if k >= 0:
                before[k] = i
            for p, q in ((before[i], i), (i, k)):
                if p >= 0 and q >= 0 and (r := ranks.get(ids[p] * size + ids[q])) is not None:
                    heapq.heappush(due, (r, p, ids[p], ids[q]))
        return [i for i in ids if i >= 0]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words in one array, and the words' offsets."""
        spelled = [w.encode().decode("latin-1").translate(self.letters) for w in words]
        guesses = [self.guess(w) for w in spelled]
        counts = np.fromiter(map(len, guesses), np.int64, len(guesses))
        offsets = np.concatenate(([0], np.cumsum(counts)))
        flat = np.fromiter((t for g in guesses for t in g), np.int64, offsets[-1])
        wrong = ~self.sound[flat]
        inside = np.ones(len(flat), bool)
        inside[offsets[1:] - 1] = False  # the last token of a word has no neighbour
        at = np.flatnonzero(inside)
        wrong[at] |= ~self._stay_apart(flat[at], flat[at + 1])
        failed = np.unique(np.searchsorted(offsets, np.flatnonzero(wrong), "right") - 1)
        if len(failed):
            for i in failed.tolist():
                guesses[i] = self.merge(spelled[i])
            counts = np.fromiter(map(len, guesses), np.int64, len(guesses))
            offsets = np.concatenate(([0], np.cumsum(counts)))
            flat = np.fromiter((t for g in guesses for t in g), np.int64, offsets[-1])
        return flat, offsets

    def _pieces(self, text: str) -> Iterator[str]:
        """The text in parts that end before a space, where no token goes on."""
        at = 0
        while len(text) - at > _PIECE and (end := text.find(" ", at + _PIECE)) >= 0:
            yield text[at:end]
            at = end
        yield text[at:]

    def _word_numbers(self, text: str) -> np.ndarray:
        found = []
        for piece in self._pieces(text):
            for i, part in enumerate(self.split_special(piece)):
                # Lower case goes letter by letter: a final capital sigma is an ordinary one.
                words = [part] if i % 2 else self.words(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
                found.append(np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)))
        return np.concatenate(found)

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text; a null text has none."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(self._word_numbers(text or ""))
            size += len(waiting[-1])
            if size >= _TOGETHER:
                yield from self._tokens(waiting)
                waiting, size = [], 0
        yield from self._tokens(waiting)

    def _tokens(self, texts: list[np.ndarray]) -> Iterator[np.ndarray]:
        """The ids of texts given as word numbers. Encodes the words that came
        up since the last call."""
        if new := len(self.known) - self.count:
            flat, offsets = self.encode_words([*islice(reversed(self.known), new)][::-1])
            start, end = self.starts[self.count], self.starts[self.count] + len(flat)
            self.starts = _room(self.starts, len(self.known) + 1)
            self.flat = _room(self.flat, end)
            self.starts[self.count + 1 : len(self.known) + 1] = start + offsets[1:]
            self.flat[start:end] = flat
            self.count = len(self.known)
        for numbers in texts:
            starts = self.starts[numbers]
            yield self.flat[ranges(starts, self.starts[numbers + 1] - starts)]
        if self.count > _MOST_WORDS:
            self._forget()

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' strings joined by spaces, as the library decodes a
        vocabulary without a decoder."""
        return " ".join(map(self.strings.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _tokenizer(source: str) -> Tokenizer:
    return Tokenizer(source)


def _map(docs: DataFrame, tokenizer_file: str, read: str, added: list[tuple[str, T.DataType]], row) -> DataFrame:
    """``docs`` with added columns; ``row`` makes their values for each value
    of the column ``read``."""
    with open(tokenizer_file, encoding="utf-8") as f:
        source = docs.sparkSession.sparkContext.broadcast(f.read())
    names = [name for name, _ in added]
    docs = docs.drop(*(n for n in names if n != read))
    kept = [f for f in docs.schema.fields if f.name not in names]
    schema = T.StructType([*kept, *(T.StructField(n, t) for n, t in added)])
    kinds = [_ARROW[t.simpleString()] for _, t in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(source.value)
        for whole in batches:
            for lo in range(0, whole.num_rows, 500):
                batch = whole.slice(lo, 500)
                made = list(zip(*row(tokenizer, batch.column(read)), strict=True)) or [()] * len(names)
                columns = [batch.column(f.name) for f in kept] + [pa.array(m, k) for m, k in zip(made, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.mapInArrow(run, schema)


_ARROW = {"array<int>": pa.list_(pa.int32()), "string": pa.string(), "bigint": pa.int64()}


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of every whole text, an empty array for a
    null or empty one. A column named like ``ids`` is replaced."""
    def row(tokenizer: Tokenizer, column: pa.Array):
        return ((x.astype(np.int32),) for x in tokenizer.encode(column.to_pylist()))

    return _map(docs, tokenizer_file, text, [(ids, T.ArrayType(T.IntegerType()))], row)


def decode(tokens: DataFrame, tokenizer_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``tokens`` with the decoded text of every id array; null counts as empty."""
    def row(tokenizer: Tokenizer, column: pa.Array):
        return ((tokenizer.decode(np.array(x or [], np.int64)),) for x in column.to_pylist())

    return _map(tokens, tokenizer_file, ids, [(text, T.StringType())], row)


def fingerprint(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` and the SHA-256 of the ids (as little-endian
    32-bit integers) and of the decoded text, without moving either out of the
    task."""
    def row(tokenizer: Tokenizer, column: pa.Array):
        for x in tokenizer.encode(column.to_pylist()):
            decoded = tokenizer.decode(x).encode()
            yield len(x), hashlib.sha256(x.astype("<u4").tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest()

    added = [("n_tokens", T.LongType()), ("ids_sha256", T.StringType()), ("decoded_sha256", T.StringType())]
    return _map(docs, tokenizer_file, text, added, row)
