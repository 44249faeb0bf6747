"""Repair of damaged conversations.

A sound conversation is an optional system turn and then user and assistant
turns in alternation, the assistant last; an empty one is sound too. Damaged
ones are mended by the cheapest edits:

====== =============================================== ====
letter edit                                            cost
====== =============================================== ====
K      keep a turn                                     0
R      give a turn the role of user or assistant       2
D      delete a turn; blank and repeated ones must go  3
I      insert an empty turn of user or assistant       2
====== =============================================== ====

A turn that breaks off costs 1 more unless it is deleted. The edits form a
lattice of turns by last role. Dijkstra searches from both ends meet in it, all
cheapest crossings are finished, and the one whose letters sort first is taken.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLES = {"u": "user", "a": "assistant"}
#: The role that follows each last role ("" before the first turn).
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
#: Turns searched at once. Longer conversations are cut into pieces, which
#: keeps the labels of the search short.
PIECE = 64
_SPACE = " \t\n\x0b\x0c\r"

_SUMMARY = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _edits(shape: str, at: int, last: str, closing: bool) -> Iterator[tuple[str, int, tuple[int, str]]]:
    """The edits possible before turn ``at``: letter, cost, and where they lead."""
    due = FOLLOWS[last]
    if at < len(shape) or closing:
        yield "I", 2, (at, due)
    if at < len(shape):
        yield "D", 3, (at + 1, last)
        if shape[at] != "-":
            role, broken = shape[at].lower(), int(shape[at].isupper())
            if role == due or (role == "s" and not last):
                yield "K", broken, (at + 1, role)
            if role != due:
                yield "R", 2 + broken, (at + 1, due)


@lru_cache(maxsize=1 << 15)
def cheapest(shape: str, last: str, goals: tuple[str, ...], closing: bool) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits of ``shape`` that lead from the
    role ``last`` to one of ``goals``, or None. ``closing`` allows insertions
    after the last turn.

    Labels are (cost, letters). Letters of equal cost to one node never begin
    with one another, so the least label stays the least when it is extended.
    """
    onward, back = defaultdict(list), defaultdict(list)
    for node in [(at, role) for at in range(len(shape) + 1) for role in FOLLOWS]:
        for letter, cost, target in _edits(shape, *node, closing):
            onward[node].append((letter, cost, target))
            back[target].append((letter, cost, node))
    labels = {(0, last): (0, "")}, {(len(shape), role): (0, "") for role in goals}
    # Free edits lead to the next turn, so nodes of equal cost are taken in the order of the search.
    heaps = [[(cost, sign * at, letters, role) for (at, role), (cost, letters) in known.items()]
             for sign, known in zip((1, -1), labels, strict=True)]
    for heap in heaps:
        heap.sort()
    best = 0 if labels[0].keys() & labels[1].keys() else float("inf")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, at, letters, role = heappop(heaps[side])
        if labels[side][abs(at), role] != (cost, letters):
            continue  # a lesser label was found since
        for letter, more, node in (back if side else onward)[abs(at), role]:
            label = cost + more, letter + letters if side else letters + letter
            if node not in labels[side] or label < labels[side][node]:
                labels[side][node] = label
                heappush(heaps[side], (label[0], -node[0] if side else node[0], label[1], node[1]))
                if node in labels[1 - side]:
                    best = min(best, label[0] + labels[1 - side][node][0])
    crossings = [(cost + labels[1][node][0], letters + labels[1][node][1])
                 for node, (cost, letters) in labels[0].items() if node in labels[1]]
    return min(crossings, default=None)


def plan_edits(shape: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a whole conversation.

    ``shape`` has one character per turn: ``-`` if it must be deleted, else the
    initial of its role (``o`` for other roles), as a capital if it breaks off.
    """
    pieces = [shape[k : k + PIECE] for k in range(0, len(shape), PIECE)] or [""]
    rest, choices = {("", "a"): 0}, []
    for k in range(len(pieces) - 1, -1, -1):
        found = {last: {goals: edits for goals in rest if (edits := cheapest(pieces[k], last, goals, k == len(pieces) - 1))}
                 for last in (FOLLOWS if k else [""])}
        choices.append({last: min((cost + rest[goals], letters, goals) for goals, (cost, letters) in ways.items())
                        for last, ways in found.items() if ways})
        rest = {(last,): choice[0] for last, choice in choices[-1].items()}
    last, audit = "", []
    for choice in reversed(choices):
        _, letters, (last, *_) = choice[last]
        audit.append(letters)
    return rest["",], "".join(audit)


def _order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.substring("text", 1, 32), F.xxhash64("text")]


def _turns(rows: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    return rows.select(F.col(conversation).alias("conv_id"), F.col(turn).cast("long").alias("turn"),
                       F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    waiting, size = [], 0
    for row in rows:
        waiting.append(row)
        size += sum(len(x) for x in row if isinstance(x, str)) + 64
        if size > 1 << 24:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*waiting, strict=True), schema.types, strict=True)], schema=schema)
            waiting, size = [], 0
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*waiting, strict=True), schema.types, strict=True)], schema=schema)


def _summaries(turns: DataFrame) -> DataFrame:
    """Per conversation its faults and its cheapest edits. Only an order key and
    two letters of each turn are shuffled, not its text."""
    end = F.rtrim("text", F.lit(_SPACE))
    initial = F.substring("role", 1, 1)
    marked = turns.withColumns({
        "head": F.substring("text", 1, 32), "digest": F.xxhash64("text"),
        "kind": F.when(initial.isin("s", "u", "a"), initial).otherwise("o"),
        "fault": F.when(end == "", "b").when(~F.substring(end, -1, 1).isin(".", "!", "?"), "t").otherwise("."),
    }).drop("text").repartition("conv_id")
    copies = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    marked = marked.withColumn("copy", F.row_number().over(copies))
    fault = F.when((F.col("copy") > 1) & (F.col("fault") != "b"), "d").otherwise(F.col("fault"))
    in_order = marked.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "head", "digest", "copy")
    id_type = pa.int64() if turns.schema["conv_id"].dataType.typeName() == "long" else pa.string()
    schema = pa.schema([("conv_id", id_type), *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                        ("audit", pa.string())])

    def summary(conversation, numbers: list[int], kinds: str, faults: str) -> tuple:
        shape = "".join("-" if f in "bd" else k.upper() if f == "t" else k for k, f in zip(kinds, faults, strict=True))
        gaps = numbers[-1] - numbers[0] + 1 - len(numbers) if numbers else 0
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in pairwise(kinds))
        return conversation, gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, *plan_edits(shape)

    def examine(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        current, numbers, kinds, faults = None, [], [], []
        for batch in batches:
            for conversation, turn, kind, fault in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if kinds and conversation != current:
                    yield summary(current, numbers, "".join(kinds), "".join(faults))
                    numbers, kinds, faults = [], [], []
                current = conversation
                if turn is not None and (not numbers or numbers[-1] != turn):
                    numbers.append(turn)
                kinds.append(kind)
                faults.append(fault)
        if kinds:
            yield summary(current, numbers, "".join(kinds), "".join(faults))

    return in_order.select("conv_id", "turn", "kind", fault.alias("fault")).mapInArrow(
        lambda batches: _batches(examine(batches), schema), f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {_SUMMARY}")


def _with_edits(turns: DataFrame) -> DataFrame:
    """The turns in order, those of each conversation behind its summary, so
    that a task can edit them as they pass."""
    rows = turns.unionByName(_summaries(turns), allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_order())


def _mended(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict | None, tuple | None]]:
    """For each conversation ``(summary, None)``, then ``(None, (turn, role,
    text))`` for each turn of the repaired one."""
    letters, last = iter(()), ""

    def up_to_turn() -> Iterator[tuple[None, tuple]]:
        nonlocal last, letter
        for letter in letters:
            if letter != "I":
                return
            last = FOLLOWS[last]
            yield None, (None, ROLES[last], "")

    letter = ""
    for batch in batches:
        for row in batch.to_pylist():
            if row["audit"] is not None:
                yield from up_to_turn()
                yield row, None
                letters, last = iter(row["audit"]), ""
                continue
            yield from up_to_turn()
            if letter == "K":
                last = row["role"][0]
                yield None, (row["turn"], row["role"], row["text"])
            elif letter == "R":
                last = FOLLOWS[last]
                yield None, (row["turn"], ROLES[last], row["text"])
    yield from up_to_turn()


def repair(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The repaired conversations, one row ``conv_id, place, turn, role, text``
    per turn; ``place`` counts from 0, and inserted turns have a null ``turn``.

    Turns are taken by number, nulls first; those of one number by role, then
    by text (its first 32 characters, then a hash). Null roles and texts count
    as empty. A repeated turn is a fault, whatever its number. Rows with a null
    conversation are one conversation. Other columns are ignored. Conversations
    without a sound turn may have no rows left.
    """
    turns = _turns(rows, conversation, turn, role, text)
    id_type = turns.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", pa.int64() if id_type.typeName() == "long" else pa.string()), ("place", pa.int64()),
                        ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        current, place = None, 0
        for summary, line in _mended(batches):
            if summary:
                current, place = summary["conv_id"], 0
            else:
                yield current, place, *line
                place += 1

    return _with_edits(turns).mapInArrow(
        lambda batches: _batches(placed(batches), schema), f"conv_id {id_type.simpleString()}, place long, turn long, role string, text string")


def audit_repairs(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Per conversation its faults, the cost and letters of its repair, and a
    digest of the repaired ``role:text`` lines; see :func:`repair`.

    ``gaps`` counts missing turn numbers. ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault, ``illegal`` neighbouring
    turns whose roles may not follow one another.
    """
    turns = _turns(rows, conversation, turn, role, text)
    edited = _with_edits(turns)
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    schema = pa.schema([("conv_id", pa.int64() if turns.schema["conv_id"].dataType.typeName() == "long" else pa.string()),
                        *((name, pa.int64()) for name in names[1:-1]), ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        current, digest, mark = None, None, b""
        for summary, line in _mended(batches):
            if summary:
                if current:
                    yield *(current[name] for name in names), digest.hexdigest()
                current, digest, mark = summary, hashlib.sha256(), b""
            else:
                digest.update(mark + f"{line[1]}:{line[2]}".encode())
                mark = b"\n"
        if current:
            yield *(current[name] for name in names), digest.hexdigest()

    return edited.mapInArrow(lambda batches: _batches(digests(batches), schema),
                             f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {_SUMMARY}, repaired_sha256 string")
