"""Incremental jobs: file ingestion, keyed merges and Structured Streaming queries.

Each job records its progress (a streaming checkpoint or the data it wrote)
under folders the caller names, so a stopped job resumes where it left off
without losing or repeating a file or a row.
"""
