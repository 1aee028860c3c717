"""Batch operators that transform change logs and DataFrames into DataFrames and persisted tables."""
