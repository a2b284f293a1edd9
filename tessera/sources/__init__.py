"""Readers: Parquet tables, daily CSV export files, delimited files and sparse-vector text."""
