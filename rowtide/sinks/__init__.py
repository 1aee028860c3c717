"""Parquet sinks for feeds and replicas.

Writes are atomic, safe to retry after a crash, and never modify or delete files from earlier writes.
Each directory supports one writer at a time.
"""
