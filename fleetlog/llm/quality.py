"""Quality rules for documents, with verdicts on whole hosts.

Every document is measured by rules on its own text. Failures are then
counted per host, each host's failure rate is shrunk towards the rates of all
hosts, and a host that fails too often loses all its documents. Everything
runs on built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlog.llm.bayes import beta_prior, lower_bound, shrunk_rate
from fleetlog.llm.store import store

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
_BLANKS = " \t\n\x0b\f\r"
_GAP = r"[\x20\x09-\x0D]+"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body
    names it."""
    return F.transform(F.array(value), body)[0]


def repeated_window_words(words: Column, size: int) -> Column:
    """How many words lie in a window of ``size`` words that is found twice or
    more in the same array."""
    last = F.size(words) - size

    def covered(hashes: Column) -> Column:
        by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = _let(by_hash, lambda s: F.filter(
            s, lambda x, j: (F.get(s, j - 1)["h"].eqNullSafe(x["h"])) | (F.get(s, j + 1)["h"].eqNullSafe(x["h"]))))
        starts = F.sort_array(F.transform(repeats, lambda x: x["i"]))
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda acc, i: F.struct((i + size).alias("end"), (acc["n"] + i + size - F.greatest(acc["end"], i)).alias("n")),
            lambda acc: acc["n"])

    windows = F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.xxhash64(F.slice(words, i, size)))
    counted = _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(last < 1, 0).otherwise(counted)


def measure(docs: DataFrame, text: str = "text", window: int = 8) -> DataFrame:
    """``docs`` with the columns of :data:`MEASURES`, which replace columns of
    the same names.

    ``n_words`` counts runs of non-blank characters and ``word_chars`` their
    code points, ``n_symbols`` the characters of :data:`SYMBOLS`,
    ``n_dup_lines`` the lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words in windows of ``window`` words that the text
    holds twice or more. ``n_lines`` counts the lines with a word. A null or
    empty text has 0 everywhere.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(body, _GAP), "")
    lines = F.filter(F.split(body, "\n"), lambda line: F.length(F.translate(line, _BLANKS, "")) > 0)
    counts = _let(words, lambda w: F.struct(F.size(w).alias("n"), repeated_window_words(w, window).alias("r")))
    measured = docs.withColumn("_counts", counts).withColumns({
        "n_words": F.col("_counts.n").cast("long"),
        "word_chars": F.length(F.translate(body, _BLANKS, "")).cast("long"),
        "n_symbols": (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": F.col("_counts.r").cast("long"),
    })
    return measured.drop("_counts")


def judge(measured: DataFrame, host: str = "source", least_words: int = 20,
          most_repeated: int = 30, most_symbols: int = 10, most_dup_lines: int = 50, most_failures: float = 0.5, deviations: float = 2.0) -> DataFrame:
    """Measured documents with the columns ``base_failed``,
    ``host_failure_rate`` and ``kept``, which replace columns of the same
    names, and without ``n_lines``.

    ``base_failed`` are documents with fewer than ``least_words`` words or with
    more than ``most_repeated`` percent of them in repeated windows. A document
    also fails if symbols exceed ``most_symbols`` percent of its word
    characters, or repeated lines ``most_dup_lines`` percent of its lines.
    Failed documents are not kept and count against their host. A host is rejected
    when its failure rate, shrunk by the beta prior of all hosts, exceeds
    ``most_failures`` by ``deviations`` posterior standard deviations; a host
    with few documents thus keeps them. Documents with a null host form one
    host. Repeated rows count and stay as often as they come.
    """
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    more = (100 * F.col("n_symbols") > most_symbols * F.col("word_chars")) | (100 * F.col("n_dup_lines") > most_dup_lines * F.col("n_lines"))
    judged = measured.withColumns({"base_failed": failed, "_failed": failed | more}).drop("host_failure_rate", "kept", "n_lines")
    judged = store(judged, "quality_measures")
    hosts = judged.groupBy(F.col(host).alias("_host")).agg(
        F.count(F.lit(1)).alias("_docs"), F.count_if("_failed").alias("_failures"))
    mean, strength = beta_prior(hosts, "_failures", "_docs")
    rate = shrunk_rate(F.col("_failures"), F.col("_docs"), mean, strength)
    verdicts = hosts.select(
        "_host", rate.alias("host_failure_rate"),
        (lower_bound(rate, F.col("_docs"), strength, deviations) > most_failures).alias("_rejected"))
    joined = judged.join(verdicts, judged[host].eqNullSafe(verdicts["_host"]), "left")
    return joined.withColumn("kept", ~F.col("_failed") & ~F.col("_rejected")).drop("_host", "_failed", "_rejected")


def keep_good(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The documents that :func:`judge` keeps, with all their own columns."""
    named = docs.select(docs[text].alias("_text"), docs[host].alias("_source"), F.struct("*").alias("_doc"))
    return judge(measure(named, "_text").drop("_text"), "_source").filter("kept").select("_doc.*")
