"""Collector views: the two-level disorder scan equals a single scan."""

from __future__ import annotations

from fleetlog.operators import collector, ingest
from fleetlog.sources import tables
from tests.conftest import tables_dir


def test_disorder_independent_of_chunking(spark):
    entries = ingest.ingest_entries(tables.log_lines(spark, tables_dir("odd"))).persist()
    whole = collector.event_time_disorder(entries, chunk_bytes=1 << 40)
    tiny = collector.event_time_disorder(entries, chunk_bytes=997)
    assert whole.exceptAll(tiny).count() == 0 and tiny.exceptAll(whole).count() == 0
    assert whole.filter("out_of_order > 0").count() > 0
