"""Streaming ingestion of feed rows from a queue of JSON messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rowtide.operators.messages import BODY, MESSAGE_ID, OK, STATUS, parse_messages
from rowtide.scaling.sizing import repartition_if_small
from rowtide.sinks.batch_folder import BatchFolder
from rowtide.streaming.runner import start_foreach_batch
from rowtide.workspace import materialize


def start_ingest(
    messages: DataFrame,
    schema: StructType,
    keys: Sequence[str],
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    poll_every: str | None = None,
) -> StreamingQuery:
    """Parse messages with the feed `schema`, append the valid ones to a BatchFolder, and quarantine the rest.

    The quarantine is a second BatchFolder that stores each raw message with its status from `parse_messages`.
    """
    is_valid = col(STATUS) == OK
    parsed_df = parse_messages(messages, schema, keys)
    valid_sink = BatchFolder(
        messages.sparkSession,
        table_path,
        parsed_df.select(MESSAGE_ID, *schema.names).schema,
    )
    quarantine_sink = BatchFolder(
        messages.sparkSession,
        quarantine_path,
        parsed_df.select(*messages.columns, STATUS).schema,
    )

    def process_batch(batch_df: DataFrame, origin: str) -> None:
        batch_df = parse_messages(
            repartition_if_small(batch_df, by=MESSAGE_ID), schema, keys
        )
        batch_df = materialize(batch_df.withColumn(BODY, when(~is_valid, col(BODY))))
        for sink, condition in [(valid_sink, is_valid), (quarantine_sink, ~is_valid)]:
            if not sink.last_batches_from(origin):
                sink.append(
                    batch_df.filter(condition).select(*sink.schema.names), origin
                )

    return start_foreach_batch(messages, process_batch, checkpoint, poll_every)
