"""Structured Streaming jobs.

Every `start_` function returns a running StreamingQuery. With `poll_every`, such as "10 seconds", it runs
until stopped; otherwise it processes the available data and terminates. An error terminates the query and is
raised by `awaitTermination`. When restarted from its checkpoint, the query replays the unfinished batch; writes
to sinks and tables are idempotent. No watermarks are used, so late changes are never dropped.
"""
