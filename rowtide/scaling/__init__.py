"""Skew-resistant windows and joins for very large tables.

Windows and joins both send all rows of a key to one task. Change logs always have a few hot keys and a
few very large commits. These helpers detect such *skewed* groups from a small sample and split them into
slices. The sample only affects partitioning, never the result, and the slice boundaries are literals in
the query plan, so task retries are deterministic.

Each helper reads its input once to count it and once to sample it, so pass scans or materialized DataFrames.
"""
