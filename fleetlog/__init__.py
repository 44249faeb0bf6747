"""fleetlog: log and host-metric analytics for service fleets, built on Spark.

Raw collector deliveries (log lines with file positions, host probe output)
become typed tables; rules turn log entries into issue detections; detections
fold into a tracked issues table; and a set of DataFrame queries answer the
operational questions (error trends, latency percentiles, affected users,
resource trends, health scores) in batch or as Structured Streaming jobs.

Every operator is a function from DataFrames to a DataFrame built from
native column expressions, so Catalyst prunes, pushes down and codegens the
whole plan and the same code serves batch and micro-batch execution.
"""

__version__ = "0.1.0"
