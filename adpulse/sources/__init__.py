"""Scans and sinks: Parquet tables, dated partitions, text logs, CSV, JDBC, files."""
