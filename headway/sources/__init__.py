"""Readers and writers: Parquet tables, multi-line JSON files, file listings and the message topic."""
