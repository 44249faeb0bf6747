"""Identifiers in made-up texts, plain and disguised."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlog.llm import privacy


def slow_spans(text: str) -> list:
    """The plain identifiers by their patterns alone."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(x) <= 255 for x in m[0].split("."))]
    for kind, pattern, least, most in (("card", r"[0-9]([\x20-]?[0-9])+", 13, 19), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 9, 15)):
        for m in re.finditer(pattern, text):
            digits = [int(d) for d in re.sub("[^0-9]", "", m[0])]
            total = sum(digits[::-1][::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[::-1][1::2])
            if least <= len(digits) <= most and (kind == "phone" or total % 10 == 0):
                found.append((kind, *m.span()))
    return found


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from([
    "a", "b.c", "@", ".", "-", "_", " ", "1", "22", "300", "255", "+", "(", ")", "é", "\n", "1.2.3.4", "a@b.c",
    "4111 1111 1111 1111", "+49 30 1234567", "0000", "５"]), max_size=25).map("".join))
def test_plain_spans_equal_the_patterns(text):
    assert privacy.plain_spans(text) == slow_spans(text)


@pytest.mark.parametrize(("text", "found"), [
    ("mail jane (at) example (dot) com now", "jane (at) example (dot) com"),
    ("mail jane at example dot com now", "jane at example dot com"),
    ("mail jane at example dot it now", "jane at example dot it"),
    ("mail jane at shop dot example dot museum", "jane at shop dot example dot museum"),
    ("mail jane at example.com now", "jane at example.com"),
    ("mail j.doe7 at mail.example.nl.", "j.doe7 at mail.example.nl"),
    ("é jаne@example.com", "jаne@example.com"),  # a Cyrillic a
    ("ｊａｎｅ@example.com", "ｊａｎｅ@example.com"),
    ("host 10 dot 0 dot 0 dot 7 up", "10 dot 0 dot 0 dot 7"),
    ("call plus four nine three zero one two three four five six", "plus four nine three zero one two three four five six"),
    ("card four one one one 1111 1111 one one one one.", "four one one one 1111 1111 one one one one"),
    ("٤١١١ 1111 1111 1111", "٤١١١ 1111 1111 1111"),
    ("x кaтe@example.com", "кaтe@example.com"),  # a Cyrillic k and t
    ("mail jane\u200b@example.com", "jane\u200b@example.com"),
    ("host ๑๐.๐.๐.๗ up", "๑๐.๐.๐.๗"),
    ("jane at a dot b dot c dot d dot e dot f dot com", "jane at a dot b dot c dot d dot e dot f dot com"),
    ("mail jane at a.b.c.d.e.f.example.com", "jane at a.b.c.d.e.f.example.com"),
    ("mail booking at example dot com", "booking at example dot com"),
])
def test_disguises_map_back_to_the_source(text, found):
    plain, more = privacy.find_spans(text)
    assert found in [text[a:b] for _, a, b in more]
    assert found not in privacy.redacted(text)


@pytest.mark.parametrize("text", [
    "Read more at example.com, available at example.org.", "We arrive at home.Then we look at a dot in it.",
    "the meeting at bank dot com", "a soft\u00adhyphen and a zero\u200bwidth space, 42 ٤٢",
    None, "", "Look at example.com or at the dot on one two three.", "one, two at four dot", "ab@cd", "é" * 10])
def test_clean_texts_stay(text):
    assert privacy.find_spans(text) == ([], [])
    assert privacy.redacted(text) == text


def test_long_runs_take_linear_time():
    for unit in ("a", "1", "1.", "+1", " at ", "a at b.", "a at b dot ", " dot b", "a at b dot b dot b", "at b.b.b.b", "\u200b", "one ", "(", " ", "a@", "1 "):
        privacy.find_spans(unit * 100_000)


def test_frames(spark):
    docs = spark.createDataFrame([(1, "x a@b.c", 7), (2, None, 8), (2, None, 8)], "doc_id long, text string, n_ip int")
    rows = privacy.find_personal_data(docs).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["n_email"], r["n_ip"], r["spans"]) for r in rows] == [(1, 1, 0, "email:2:7"), (2, 0, 0, ""), (2, 0, 0, "")]
    clean = privacy.redact(docs)
    assert clean.columns == docs.columns and clean.filter("doc_id = 1").first()["text"] == "x [EMAIL]"
    assert privacy.redact(docs.limit(0)).count() == 0
