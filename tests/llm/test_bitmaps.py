from __future__ import annotations

from fleetlog.llm.bitmaps import only_keys_of


def test_no_wanted_row_is_lost_and_most_others_go(spark):
    rows = spark.range(-20_000, 20_000).selectExpr("id AS doc_id", "'text' AS text").union(spark.sql("SELECT null, 'text'"))
    wanted = spark.range(-9000, 20_000, 90)
    kept = {r["doc_id"] for r in only_keys_of(rows, "doc_id", wanted, "id", bits=17).collect()}
    some = {r["id"] for r in wanted.collect()}
    assert some <= kept and len(kept) < 3 * len(some)
    assert only_keys_of(rows, "doc_id", wanted.limit(0), "id").count() == 0
