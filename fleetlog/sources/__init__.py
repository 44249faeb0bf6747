"""Sources and sinks: table readers, partitioned writers and a streaming
source for growing log files."""
