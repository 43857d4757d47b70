"""Readers and writers: delimited exports, Parquet tables and datasets, catalog tables."""
