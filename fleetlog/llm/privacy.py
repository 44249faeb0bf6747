"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Plain identifiers are found as they stand. Disguised ones are found in a
normalised copy of the text, in which look-alike letters, foreign digits,
spelled digits and written-out signs ("at", "dot", "plus") are replaced. The
copy remembers where each character came from, so that every span names
positions of the original text.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match can only begin where a run of digits begins, which keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Letters of other scripts that look like Latin ones.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "һ": "h", "ԁ": "d",
    "к": "k", "м": "m", "н": "h", "т": "t", "ѵ": "v", "ԝ": "w", "ԛ": "q", "ӏ": "l", "г": "r", "п": "n", "и": "u", "ь": "b",
    "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P", "С": "C", "Т": "T", "Х": "X", "Ѕ": "S", "І": "I", "Ј": "J",
    "У": "Y", "Ү": "Y", "Ԝ": "W", "Ӏ": "I",
    "α": "a", "ε": "e", "η": "n", "ο": "o", "ρ": "p", "ν": "v", "ι": "i", "κ": "k", "τ": "t", "υ": "u", "χ": "x", "γ": "y", "ω": "w", "σ": "o",
    "Α": "A", "Β": "B", "Ε": "E", "Ζ": "Z", "Η": "H", "Ι": "I", "Κ": "K", "Μ": "M", "Ν": "N", "Ο": "O", "Ρ": "P", "Τ": "T", "Υ": "Y", "Χ": "X",
}
#: Characters without width: soft hyphen, zero-width spaces and joiners, byte order mark.
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
_DIGITS = "".join(c for c in map(chr, range(128, 1 << 17)) if unicodedata.category(c) == "Nd")
DIGIT_WORDS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")
_WORD = "|".join(DIGIT_WORDS)
#: Endings after which any spelled-out words ("jane at example dot com") count as an address.
ENDINGS = ("com", "net", "org", "edu", "gov", "info", "biz", "io", "de", "fr", "es", "uk")
#: Before a "dot" with another ending, these words speak of a spot or a number, not of a domain.
_NO_DOMAIN = rf"(?:the|an?|th(?:is|at)|each|every|any|some|another|my|your|his|her|its|our|their|polka|{_WORD})[ ]dot\b"
_LABELS = r"[a-z0-9-]{1,63}(?:[ ]dot[ ][a-z0-9-]{1,63})*[ ]dot[ ]"
_SPELLED_DOMAIN = rf"(?:{_LABELS}(?:{'|'.join(ENDINGS)})\b|(?!{_NO_DOMAIN}){_LABELS}[a-z]{{2,63}}\b)"
_SITE = r"[a-z0-9-]{1,63}(?:\.[a-z0-9-]{1,63})*\.(?-i:[a-z]{2,63})\b"
_LAST_WORD = re.compile(r"[A-Za-z0-9._%+-]+\Z")
#: Words that come before "at" and a web site in plain prose.
_PROSE = re.compile(
    r"(?:.*(?:ed|ing|[ai]ble|ly|tion|ment)|i|me|you|he|him|she|her|it|we|us|they|them|this|that|these|those|is|are|was|were|be|been|am|"
    r"and|or|but|not|also|only|just|now|here|there|out|up|in|on|off|back|over|all|more|less|most|least|best|first|last|free|live|new|"
    r"look|looks|see|visit|find|found|get|go|read|buy|bought|shop|order|book|sign|join|start|stay|work|works|worked|learn|check|"
    r"download|downloads|watch|play|register|apply|donate|subscribe|comment|vote|meet|arrive|arrives|aim|stop|stops|"
    r"online|site|website|web|page|pages|homepage|blog|store|news|article|articles|story|post|posts|details|info|data|docs|code|"
    r"source|sources|version|text|list|guide|forum|tickets|photos|pictures|videos|video|work|home|team|people|staff|sale|"
    r"editor|writer|engineer|manager|director|researcher|reporter|today|tomorrow|anytime|again|else|later|long|much|one|time)",
    re.IGNORECASE)
#: Happenings before "at" and a spelled-out site ("the meeting at bank dot com"), but for such as are mailboxes too.
_HAPPENING = re.compile(r"(?!(?:book|bill|market|ship|account|advertis|host|recruit)ing$|accommodation$|reservation$).*(?:ed|ing|tion|ment)", re.IGNORECASE)
_DISGUISE = re.compile(
    rf"(?P<at>[ ]{{0,2}}[(\[{{<][ ]?at[ ]?[)\]}}>][ ]{{0,2}}|(?<=[a-z0-9])[ ]at[ ](?={_SPELLED_DOMAIN}))"
    rf"|(?P<site>(?<=[a-z0-9])[ ]at[ ](?={_SITE}))"
    rf"|(?P<dot>[ ]{{0,2}}[(\[{{<][ ]?dot[ ]?[)\]}}>][ ]{{0,2}}|(?<=[a-z0-9])[ ]dot[ ](?=[a-z0-9]))"
    rf"|(?P<plus>\bplus[ ](?=[0-9]|(?:{_WORD})\b))|(?P<digit>\b(?:{_WORD})\b)"
    # Most characters are Latin, and one look at that range spares them the long list.
    rf"|(?P<letter>(?=[^\x00-\xAC\xAE-\u024F])[Α-ωЀ-ԯ！-～\U0001D400-\U0001D7FF{_DIGITS}{INVISIBLE}])",
    re.IGNORECASE)

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """The identifiers that stand in the text as they are, by kind, then by
    start. Of one kind they do not overlap. An IP address has four parts up to
    255, a card number 13 to 19 digits with a right check digit, a phone
    number a plus sign and 9 to 15 digits."""
    found: list[Span] = []
    end = 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            end = m.end()
            found.append(("email", start, end))
    for m in _IP.finditer(text):
        if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def _plain(letter: str) -> str:
    """The ASCII character that a letter or digit stands for, nothing for one
    without width, or else the letter itself."""
    if letter in INVISIBLE:
        return ""
    found = LOOKALIKES.get(letter) or unicodedata.normalize("NFKC", letter)
    if not found.isascii() and (digit := unicodedata.digit(letter, None)) is not None:
        found = str(digit)
    return found if len(found) == 1 and found.isascii() else letter


def _names_mailbox(before: str, prose: re.Pattern) -> bool:
    """Whether the last word before "at" and a site can be a mailbox."""
    word = _LAST_WORD.search(before)
    return word is not None and not prose.fullmatch(word[0])


def normalise(text: str) -> tuple[str, list[int], list[int], list[int]] | None:
    """The text without disguises, or null if it has none.

    The copy is made of parts. For each part come its start in the copy, and
    its start and length in the source; a replaced part has one character in
    the copy, or none, and every other part is as long as in the source.
    """
    parts, starts, sources, lengths = [], [], [], []
    size = at = 0

    def add(piece: str, source: int, length: int) -> None:
        nonlocal size
        if piece:
            parts.append(piece)
            starts.append(size)
            sources.append(source)
            lengths.append(length)
            size += len(piece)

    for m in _DISGUISE.finditer(text):
        kind, unit = m.lastgroup, m[0]
        prose = _PROSE if kind == "site" else _HAPPENING if unit.lower() == " at " else None
        if prose and not _names_mailbox(text[max(0, m.start() - 64) : m.start()], prose):
            continue
        new = {"at": "@", "site": "@", "dot": ".", "plus": "+"}.get(kind) or (
            str(DIGIT_WORDS.index(unit.lower())) if kind == "digit" else _plain(unit))
        if new != unit:
            add(text[at : m.start()], at, m.start() - at)
            add(new, m.start(), len(unit))
            at = m.end()
    if not at:
        return None
    add(text[at:], at, len(text) - at)
    return "".join(parts), starts, sources, lengths


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """The identifiers that show only in the normalised text, as spans of the
    source. Those inside a plain one of their kind are left out."""
    copy = normalise(text)
    if copy is None:
        return []
    normal, starts, sources, lengths = copy
    known: dict[str, list[tuple[int, int]]] = {k: [] for k in KINDS}
    for kind, a, b in plain:
        known[kind].append((a, b))

    def source(i: int) -> tuple[int, int]:
        """Where the character ``i`` of the copy came from."""
        k = bisect_right(starts, i) - 1
        size = (starts[k + 1] if k + 1 < len(starts) else len(normal)) - starts[k]
        if size == 1:
            return sources[k], sources[k] + lengths[k]
        return sources[k] + i - starts[k], sources[k] + i - starts[k] + 1

    found = []
    for kind, a, b in plain_spans(normal):
        start, end = source(a)[0], source(b - 1)[1]
        at = bisect_right(known[kind], (start, len(text) + 1)) - 1
        if at < 0 or known[kind][at][1] < end:
            found.append((kind, start, end))
    return found


def find_spans(text: str | None) -> tuple[list[Span], list[Span]]:
    """Plain and disguised identifiers of a text; none in a null one."""
    plain = plain_spans(text or "")
    return plain, disguised_spans(text or "", plain)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1], s[2]))


def listed(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def redacted(text: str | None) -> str | None:
    """The text with every identifier replaced by its kind in brackets.
    Overlapping ones become one replacement with the kind of the first."""
    if not text:
        return text
    out, at = [], 0
    for kind, a, b in sorted((s for found in find_spans(text) for s in found), key=lambda s: (s[1], -s[2])):
        if a >= at:
            out += [text[at:a], f"[{kind.upper()}]"]
        at = max(at, b)
    return "".join([*out, text[at:]])


def _map(docs: DataFrame, text: str, schema: T.StructType, row) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo in range(0, whole.num_rows, 1000):
                yield row(whole.slice(lo, 1000))

    return docs.mapInArrow(run, schema)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the number of plain identifiers of each kind
    (``n_email, n_ip, n_card, n_phone``), ``base_sha256``, the SHA-256 of
    their list, and ``spans``, the list of all identifiers with the disguised
    ones. Positions count code points. Columns of these names are replaced,
    unless one of them is the text."""
    names = [*(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
    docs = docs.drop(*(n for n in names if n != text))
    kept = [f for f in docs.schema.fields if f.name not in names]
    added = [T.StructField(n, T.LongType() if n[:2] == "n_" else T.StringType()) for n in names]

    def row(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns: list[list] = [[] for _ in names]
        for value in batch.column(text).to_pylist():
            plain, more = find_spans(value)
            kinds = [s[0] for s in plain]
            values = [*map(kinds.count, KINDS), hashlib.sha256(listed(plain).encode()).hexdigest(), listed(in_order(plain + more))]
            for column, v in zip(columns, values, strict=True):
                column.append(v)
        made = [pa.array(c, pa.int64() if n[:2] == "n_" else pa.string()) for n, c in zip(names, columns, strict=True)]
        return pa.RecordBatch.from_arrays([batch.column(f.name) for f in kept] + made, names=[f.name for f in kept] + names)

    return _map(docs, text, T.StructType([*kept, *added]), row)


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with :func:`redacted` texts and all other columns as they are."""
    place, schema = docs.columns.index(text), docs.schema

    def row(batch: pa.RecordBatch) -> pa.RecordBatch:
        clean = pa.array([redacted(t) for t in batch.column(place).to_pylist()], pa.string())
        return pa.RecordBatch.from_arrays(
            [clean if i == place else c for i, c in enumerate(batch.columns)], names=batch.schema.names)

    return _map(docs, text, schema, row)
