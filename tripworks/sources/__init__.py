"""Readers and writers: Parquet, text CSV, catalog tables, inline lookups and event logs."""
