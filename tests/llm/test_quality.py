"""Quality measures against a direct count, and host verdicts."""

from __future__ import annotations

import re

from fleetlog.llm import quality
from tests.conftest import tables_dir

# Made-up texts: empty, blank, short, repeated and odd ones.
SENTENCE = "one two three four five six seven eight nine ten"
TEXTS = [
    None, "", " \t\n ", "word", SENTENCE, f"{SENTENCE} {SENTENCE}", f"{SENTENCE}\n{SENTENCE}\n\n \n{SENTENCE}",
    "a " * 40, " x y ### é 漢字 *** \x0b z", "a b c d e f g h a b c d e f g h i a b c d e f g h",
    " ".join(str(i % 37) for i in range(5000)), " ".join(str(i) for i in range(20000)), "x\r\nx\r\nx",
]


def counted(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen: dict[tuple, int] = {}
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    inside = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside))


def test_measures_equal_a_direct_count(spark):
    docs = spark.createDataFrame([(i, t, "h") for i, t in enumerate(TEXTS)], "doc_id long, text string, source string")
    for row in quality.measure(docs).collect():
        assert tuple(row[m] for m in quality.MEASURES) == counted(row["text"]), row["doc_id"]


def test_a_host_of_failures_loses_its_good_documents(spark):
    good = " ".join(f"w{i}" for i in range(50))
    rows = [(i, good if i % 50 == 0 else "short", "bad") for i in range(400)]
    rows += [(1000 + i, good if i % 10 else "short", f"h{i % 8}") for i in range(400)]
    rows += [(5000, good, None), (5001, good, "once"), (5001, good, "once")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r["doc_id"] for r in quality.keep_good(docs).collect()}
    assert kept == {1000 + i for i in range(400) if i % 10} | {5000, 5001}


def test_symbols_and_repeated_lines_fail(spark):
    good = [f"w{i}" for i in range(60)]
    lines = "\n".join(f"{w}\nmenu\nhome" for w in good)
    texts = [" ".join(good), " ".join(good) + " #1 $5", " ".join(w + "|#" for w in good), lines]
    docs = spark.createDataFrame([(i, t, "h") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    judged = quality.judge(quality.measure(docs)).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["base_failed"], r["kept"]) for r in judged] == [
        (0, False, True), (1, False, True), (2, False, False), (3, False, False)]


def test_labelled_clean_documents_stay(spark):
    docs = spark.read.parquet(tables_dir("sf0.1") + "/documents.parquet").select("doc_id", "text", "source")
    labels = spark.read.parquet(tables_dir("sf0.1") + "/labels.parquet").filter("quality = 1").select("doc_id")
    measured = quality.measure(docs.join(labels, "doc_id", "left_semi"))
    judged = quality.judge(measured)
    assert judged.count() > 100
    assert judged.filter("not base_failed and not kept").count() == 0


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b", "h", True, 5)], "doc_id long, text string, source string, kept boolean, n_words int")
    assert quality.keep_good(docs.limit(0)).columns == docs.columns
    assert quality.keep_good(docs).count() == 0
    assert quality.judge(quality.measure(docs)).first()["n_words"] == 2
