"""Operators that turn a raw text corpus into training data.

Documents are rows with `doc_id` (an integer) and `text`; web pages have `page_id`, `url` and `html`. Reporting
operators ignore any other columns, while operators that filter or transform rows pass them through unchanged,
regardless of their names. Null text is treated as an empty string, text is never truncated, and empty input
produces an empty result. Each operator documents how it handles null and duplicate IDs.

Spark handles partitioning, shuffles and joins. Within a task, NumPy and Arrow process texts in batches.
"""
