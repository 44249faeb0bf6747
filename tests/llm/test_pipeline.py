"""The corpus pipeline on the smallest tables."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import tables_dir


def test_stages_keep_the_columns_and_each_takes_effect(spark):
    docs = spark.read.parquet(tables_dir("sf0.001") + "/documents.parquet")
    result = corpus_pipeline.run(spark, tables_dir("sf0.001"))
    assert result.columns == [*docs.columns, "token_ids"]
    assert 0 < result.count() < docs.count()
    assert result.filter("text like '%[EMAIL]%'").count() > 0
    assert result.filter("size(token_ids) = 0").count() == 0
