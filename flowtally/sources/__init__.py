"""Sources and sinks: usage text files, parquet tables, shared storage."""
