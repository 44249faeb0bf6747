"""The operators applied to the tables of a folder, one query each.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.llm import archives, benchmarks, bpe, jaccard, language, passages, privacy, quality, search, suffixes, urls, vectors


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its quality measures, whether it fails the rules on its
    own text, and whether it is kept after its source's verdict."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return quality.judge(quality.measure(docs).drop("text")).drop("source")


def url_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page its host and path, the rule that fits and the verdict. A page
    counts as bad if the label of its id says low quality or toxic."""
    labels = _table(spark, tables_dir, "labels")
    bad = labels.select(F.col("doc_id").alias("id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return urls.filter_urls(_table(spark, tables_dir, "pages"), bad)


def warc_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives and read every record back: type,
    payload length and digest, and the page a revisit refers to."""
    index = archives.write_archives(_table(spark, tables_dir, "pages"))
    records = archives.read_archives(index)
    return records.drop("payload")


def token_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the
    text decoded from them. The vocabulary lies in ``$TOKENIZER_DIR``."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return bpe.fingerprint(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).drop("text")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the counts of plain identifiers and the places of all."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return privacy.find_personal_data(docs).drop("text")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the predicted language and its score. A third of the
    documents, by a checksum of the id, is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    network = language.learn(docs.filter("not held_out"))
    return language.identify(docs.drop("lang"), network).drop("text")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its words, how many lie in passages of 50 words that an
    earlier document has too, and a digest of the rest."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return passages.remove_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its bytes, how many lie in strings of 50 bytes that an
    earlier document has too, in how many stretches, and a digest of the rest."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = suffixes.remove_repeats(docs)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of its word shingles and the smallest document
    that links of near duplicates reach."""
    return jaccard.near_duplicates(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that documents contain, with the share of the
    item's word shingles found."""
    return benchmarks.find_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth vector the 20 others of highest inner product, the
    components taken as whole 64ths."""
    rows = _table(spark, tables_dir, "embeddings").select("vec_id", vectors.scaled("embedding").alias("vector"))
    return vectors.nearest(rows.filter("vec_id % 20 = 0"), rows)


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every benchmark item the 10 documents that match its words best."""
    return search.rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
