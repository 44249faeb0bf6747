"""An index of the words in the log, by file."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Folders that the index is spread over; a search reads one of them.
BUCKETS = 64
INDEX_SCHEMA = "term string, file_path string, lines bigint, first_offset bigint, last_offset bigint, bucket int"


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _bucket(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), BUCKETS).cast("int")


def index_words(entries: DataFrame, rejects: DataFrame) -> DataFrame:
    """Per term and file the lines that hold the term, and the first and last
    of them. Terms are runs of letters and digits, A-Z in lower case."""
    texts = entries.select("file_path", "byte_offset", F.col("message").alias("text")).unionByName(
        rejects.select("file_path", "byte_offset", F.col("value").alias("text")))
    terms = F.array_distinct(F.split(_lower(F.col("text")), r"[^\p{L}\p{Nd}]+"))
    return texts.select("file_path", "byte_offset", F.explode(terms).alias("term")).filter("term <> ''").groupBy("term", "file_path").agg(
        F.count(F.lit(1)).alias("lines"), F.min("byte_offset").alias("first_offset"), F.max("byte_offset").alias("last_offset"))


def write_index(index: DataFrame, path: str) -> None:
    """Store an index, each folder sorted by term."""
    index.withColumn("bucket", _bucket(F.col("term"))).repartition("bucket").sortWithinPartitions("bucket", "term").write.mode(
        "overwrite").partitionBy("bucket").parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(path).drop("bucket")


def find_word(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The files that hold ``word``, read from one folder of the index."""
    word = "".join(c.lower() if c.isascii() else c for c in word)
    bucket = spark.range(1).select(_bucket(F.lit(word))).first()[0]
    return spark.read.schema(INDEX_SCHEMA).parquet(path).filter((F.col("bucket") == bucket) & (F.col("term") == word)).drop("bucket")
