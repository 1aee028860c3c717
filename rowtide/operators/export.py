"""Export feeds to consumers outside Spark as ordered files or keyed JSON messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, to_json, when
from pyspark.sql.types import ArrayType, DecimalType, StructType

from rowtide.functions.columns import quoted
from rowtide.model import FEED_VERSION, HAS_ROW, ChangeLog
from rowtide.operators.feed import change_feed
from rowtide.operators.messages import BODY, require_message_types
from rowtide.scaling.windows import with_global_row_number

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def with_feed_position(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a consecutive row number, `feed_position`, ordered by version and then key.

    Writing the result directly produces sorted files with non-overlapping positions. A large commit spans many files.
    """
    return with_global_row_number(feed, [FEED_VERSION, *keys], "feed_position")


def feed_messages(log: ChangeLog, table: DataFrame, start: int) -> DataFrame:
    """Build one keyed JSON message per key changed after `start`.

    A deleted or missing row produces a tombstone (a null value), which tells compacted topics and caches
    to drop the key. Decimals are serialized as strings, because JSON parsers round high-precision numbers.
    """
    return change_feed(log, table, start, flag_rows=True).select(
        _to_json_object(table.schema, log.keys).alias("message_key"),
        FEED_VERSION,
        (~col(HAS_ROW)).alias("is_tombstone"),
        when(col(HAS_ROW), _to_json_object(table.schema, table.columns)).alias(
            "message_value"
        ),
    )


def serialize_message_bodies(feed: DataFrame) -> DataFrame:
    """Serialize each feed row as one line of JSON that round-trips losslessly through `parse_messages`."""
    require_message_types(feed.schema)
    return feed.select(_to_json_object(feed.schema, feed.columns).alias(BODY))


def _to_json_object(schema: StructType, columns: Sequence[str]) -> Column:
    def to_json_field(name: str) -> Column:
        value = col(quoted(name))
        match schema[name].dataType:
            case DecimalType():
                value = value.cast("string")
            case ArrayType(elementType=DecimalType()):
                value = value.cast("array<string>")
        return value.alias(name)

    return to_json(struct(*map(to_json_field, columns)), _JSON_OPTIONS)
