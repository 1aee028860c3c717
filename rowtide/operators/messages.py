"""Parse change feed rows from JSON messages and detect schema drift.

Each message has a `message_id`, its source `dbtable`, a `received_at` timestamp and the feed row in `body_json`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    count,
    explode,
    forall,
    get,
    json_object_keys,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from rowtide.functions.columns import all_of
from rowtide.functions.json import (
    array_elements,
    is_json_object,
    is_json_string,
    extract_text_fields,
    extract_variant_fields,
    replace_long_numbers,
)
from rowtide.functions.parsing import full_match, parse_as
from rowtide.model import (
    DELETE,
    FEED_OP,
    FEED_VERSION,
    INSERT,
    TABLE_NAME,
    UPDATE,
    FeedConfigError,
)
from rowtide.scaling.sizing import repartition_if_small

MESSAGE_ID = "message_id"
BODY = "body_json"
STATUS = "status"
OK = "ok"

_STRING_ENCODED_TYPES = (
    StringType,
    DecimalType,
    DateType,
    TimestampType,
    TimestampNTZType,
    BinaryType,
)
SCALAR_TYPES = (*_STRING_ENCODED_TYPES, BooleanType, NumericType)


def parse_messages(
    messages: DataFrame, schema: StructType, keys: Sequence[str]
) -> DataFrame:
    """Parse message bodies into the columns of `schema` and add STATUS. Parsed columns are null unless it is 'ok'.

    The status is 'malformed' if the body is not a single JSON object, 'bad_header' if the version, operation
    or key is missing or invalid, and 'bad_value' if any other field does not match its column type.

    Types are not coerced: "7" is not a valid integer. Missing fields are null, unknown fields are ignored, and
    duplicate fields use the last value. Binary values are base64-encoded, and arrays may contain nulls.
    Numbers longer than 1,000 characters are invalid for every column type.
    """
    require_message_types(schema)
    text_fields = col("_texts")
    typed_fields = col("_typed")
    parsed = (
        messages.withColumn("_body", replace_long_numbers(col(BODY)))
        .withColumn("_texts", extract_text_fields(col("_body"), schema.names))
        .withColumn("_variants", extract_variant_fields(col("_body"), schema.names))
        .withColumn(
            "_typed",
            struct(*[_parse_json_field(field).alias(field.name) for field in schema]),
        )
    )
    header_ok = all_of(
        typed_fields[name].isNotNull() for name in [FEED_VERSION, FEED_OP, *keys]
    )
    values_ok = all_of(
        text_fields[name].isNull() | typed_fields[name].isNotNull()
        for name in schema.names
    )
    status = (
        when(text_fields.isNull(), "malformed")
        .when(
            ~header_ok | ~typed_fields[FEED_OP].isin(INSERT, UPDATE, DELETE),
            "bad_header",
        )
        .when(~values_ok, "bad_value")
        .otherwise(OK)
    )
    output_cols = [
        when(col(STATUS) == OK, typed_fields[name]).alias(name) for name in schema.names
    ]
    return parsed.withColumn(STATUS, status).select(
        *messages.columns, STATUS, *output_cols
    )


def find_unknown_fields(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the unknown message fields of each catalogued table, with counts and first and last arrival times."""
    json_keys = when(is_json_object(col(BODY)), json_object_keys(BODY))
    field_names = array_except(json_keys, lit([FEED_VERSION, FEED_OP]))
    return (
        repartition_if_small(messages, by=MESSAGE_ID)
        .withColumn(BODY, replace_long_numbers(col(BODY)))
        .select(TABLE_NAME, "received_at", explode(field_names).alias("field_name"))
        .groupBy(TABLE_NAME, "field_name")
        .agg(
            count("*").alias("messages"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .join(catalog.select(TABLE_NAME), TABLE_NAME, "left_semi")
        .join(catalog, [TABLE_NAME, "field_name"], "left_anti")
    )


def require_message_types(schema: StructType) -> None:
    """Raise FeedConfigError unless every column is a supported scalar or an array of supported scalars."""
    for field in schema:
        scalar_type = (
            field.dataType.elementType
            if isinstance(field.dataType, ArrayType)
            else field.dataType
        )
        if not isinstance(scalar_type, SCALAR_TYPES):
            raise FeedConfigError(
                f"messages can't carry the column {field.simpleString()}"
            )


def _parse_json_field(field: StructField) -> Column:
    variant = col("_variants")[field.name]
    text = col("_texts")[field.name]
    if not isinstance(field.dataType, ArrayType):
        return parse_json_scalar(text, is_json_string(variant, text), field.dataType)

    def parse_element(element: Column) -> Column:
        is_string = is_json_string(element["variant"], element["text"])
        value = parse_json_scalar(
            element["text"], is_string, field.dataType.elementType
        )
        return struct(value.alias("value"), element["text"].isNull().alias("is_null"))

    def get_values_if_valid(elements: Column) -> Column:
        return when(
            forall(elements, lambda x: x["is_null"] | x["value"].isNotNull()),
            elements["value"],
        )

    # Wrapping in a single-element array binds the elements to a lambda variable, so they are parsed only once.
    return get(
        transform(
            array(transform(array_elements(variant, text), parse_element)),
            get_values_if_valid,
        ),
        0,
    )


def parse_json_scalar(text: Column, is_string: Column, data_type: DataType) -> Column:
    """Parse a JSON value as one of SCALAR_TYPES, returning null if it does not match that type's message encoding."""
    is_valid = is_string == isinstance(data_type, _STRING_ENCODED_TYPES)
    if isinstance(data_type, DecimalType):
        fraction = rf"\.[0-9]{{{data_type.scale}}}" if data_type.scale else ""
        is_valid &= full_match(
            text,
            f"-?[0-9]{{1,{max(data_type.precision - data_type.scale, 1)}}}{fraction}",
        )
    return when(is_valid, parse_as(text, data_type))
