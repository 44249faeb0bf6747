"""DataFrame-to-DataFrame operators: ingestion, detection, issue tracking,
analysis queries and report sections."""
