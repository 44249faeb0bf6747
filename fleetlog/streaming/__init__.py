"""Structured Streaming jobs for logs and host metrics.

Each job reads raw deliveries as a stream and processes every micro-batch
with ``foreachBatch``. A batch writes its own outputs under its
``batch_id``, so a batch replayed after a restart (same id, same input per
the checkpoint's offset log) replaces its earlier output instead of adding
to it. Derived tables (hourly rates, summaries, detections, issues, alerts)
are recomputed for the days a batch touched from the stored rows of those
days, which keeps them exact for late data and idempotent under replay.
"""
