"""Readers and writers: Parquet tables, trade message files and topic records."""
