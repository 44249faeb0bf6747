"""Conversation repair against an enumeration of all edits. All turns are
made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from fleetlog.llm import dialogues

SOUND = re.compile(r"(s?(ua)+)?")


def all_edits(shape: str):
    """Every edit of ``shape`` no dearer than deleting all, checked only at its end."""
    most = 3 * len(shape)

    def go(at, roles, cost, letters):
        if cost > most or len(roles) > len(shape) + 4:
            return
        if at == len(shape) and SOUND.fullmatch(roles):
            yield cost, letters
        for role in "ua":
            yield from go(at, roles + role, cost + 2, letters + "I")
        if at < len(shape):
            yield from go(at + 1, roles, cost + 3, letters + "D")
            if shape[at] != "-":
                broken = shape[at].isupper()
                yield from go(at + 1, roles + shape[at].lower(), cost + broken, letters + "K")
                for role in "ua":
                    yield from go(at + 1, roles + role, cost + 2 + broken, letters + "R")

    return go(0, "", 0, "")


def test_edits_are_the_cheapest_and_least_of_all():
    for n in range(4):
        for shape in itertools.product("suaoU-", repeat=n):
            assert dialogues.plan_edits("".join(shape)) == min(all_edits("".join(shape))), shape


def test_pieces_give_the_same_edits(monkeypatch):
    rng = random.Random(1)
    shapes = ["".join(rng.choices("suaoSUAO-", (1, 6, 6, 1, 1, 2, 2, 1, 2), k=rng.randrange(60))) for _ in range(150)]
    whole = [dialogues.plan_edits(s) for s in shapes]
    monkeypatch.setattr(dialogues, "PIECE", 3)
    assert [dialogues.plan_edits(s) for s in shapes] == whole


def test_very_long_conversation():
    cost, audit = dialogues.plan_edits("ua" * 50_000 + "u")
    assert (cost, audit) == (2, "K" * 100_001 + "I")


def conversation(spark, turns):
    return spark.createDataFrame([(1, *t) for t in turns], "conv_id long, turn long, role string, text string")


def test_faults_and_repair(spark):
    rows = conversation(spark, [
        (0, "system", "Be kind."), (1, "user", "Hi there"), (1, "user", "Hi there"), (2, "user", " \t"), (4, "user", "I am here!"),
        (5, "assistant", "Good."), (6, "user", "Bye. ")])
    found = dialogues.audit_repairs(rows).collect()[0].asDict()
    lines = ["system:Be kind.", "user:I am here!", "assistant:Good.", "user:Bye. ", "assistant:"]
    repaired = [(r["place"], r["turn"], f"{r['role']}:{r['text']}") for r in dialogues.repair(rows).collect()]
    assert repaired == list(zip(range(5), (0, 4, 5, 6, None), lines, strict=True))
    assert found == {"conv_id": 1, "gaps": 1, "blank": 1, "duplicate": 1, "truncated": 1, "illegal": 3, "cost": 11, "audit": "KDDDKKKI",
                     "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest()}


def test_nulls_ties_and_repeats(spark):
    rows = conversation(spark, [(None, None, None), (None, "user", "b."), (3, "user", "a."), (3, "assistant", "c."), (3, "assistant", "c.")])
    rows = rows.selectExpr("*", "'x' AS audit", "0 AS kind")
    found = dialogues.audit_repairs(rows).collect()[0]
    # Order: null role, "b.", then turn 3: both "c." before "a."
    assert tuple(found)[1:8] == (0, 1, 1, 0, 2, *min(all_edits("-ua-u")))
    everything = rows.withColumn("conv_id", dialogues.F.lit(None).cast("long"))
    assert tuple(dialogues.audit_repairs(everything).collect()[0])[0:2] == (None, 0)


def test_empty_table_and_hopeless_conversation(spark):
    assert dialogues.audit_repairs(conversation(spark, [])).collect() == []
    rows = conversation(spark, [(0, "user", ""), (1, "assistant", None)])
    assert dialogues.repair(rows).collect() == []
    assert dialogues.audit_repairs(rows).collect()[0]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()


def test_many_conversations_with_long_texts(spark):
    turns = [(c, t, "ua"[t % 2].replace("u", "user").replace("a", "assistant"), f"{c} {t} " * (20_000 if c == 7 else 3) + ".")
             for c in range(300) for t in range(c % 9)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    repaired = {}
    for r in dialogues.repair(rows).collect():
        repaired.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    for r in dialogues.audit_repairs(rows).collect():
        n = r["conv_id"] % 9
        assert (r["cost"], r["audit"]) == ((2, "K" * n + "I") if n % 2 else (0, "K" * n))
        assert r["repaired_sha256"] == hashlib.sha256("\n".join(repaired[r["conv_id"]]).encode()).hexdigest()
