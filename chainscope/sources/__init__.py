"""Readers and writers: Parquet tables, raw CSV exports, JSON registry
downloads, keyed result files and CSV result folders."""
