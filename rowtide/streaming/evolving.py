"""Table replication with schema evolution from a multi-table queue of JSON feed messages."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from itertools import chain, count

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    explode,
    lit,
    map_keys,
    max_by,
    struct,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType

from rowtide.functions.changes import IS_DELETE
from rowtide.functions.columns import all_of
from rowtide.functions.json import parse_object_members
from rowtide.model import (
    DELETE,
    FEED_OP,
    FEED_VERSION,
    INSERT,
    ROW_VERSION,
    TABLE_NAME,
    UPDATE,
)
from rowtide.operators.messages import BODY, MESSAGE_ID, SCALAR_TYPES, parse_json_scalar
from rowtide.sinks.tables import REMOVE, KeyedTable
from rowtide.streaming.runner import ORIGIN, start_foreach_batch
from rowtide.workspace import materialize

# Exceeding this limit fails the stream, as it indicates that data values are being used as JSON field names.
MAX_COLUMNS = 4096

# Column metadata keys: the original JSON field name, and whether the field was missing from the catalog.
MEMBER, IS_ADDED = "member", "is_added"

_MESSAGE_ID = "_message"
_JSON_FIELDS = "_members"
_METADATA_SCHEMA = f"{ROW_VERSION} bigint, {_MESSAGE_ID} bigint, {IS_DELETE} boolean"


def start_evolving_replicas(
    messages: DataFrame,
    catalog: DataFrame,
    key_schemas: Mapping[str, StructType],
    path: str,
    checkpoint: str,
    poll_every: str | None = None,
) -> StreamingQuery:
    """Maintain one replica under `path` for each table in `key_schemas`. Read them with `read_replica`.

    A replica starts with the catalog's columns, where values of the wrong type become null. Any other JSON field
    is added as a string column when first seen. For each key, the latest message by version and then message ID
    is kept, regardless of arrival order. Messages without a valid version, operation and key are skipped.
    """
    spark = messages.sparkSession
    replicas = {name: KeyedTable(spark, f"{path}/{name}") for name in key_schemas}
    for name, replica in replicas.items():
        if not replica.exists:
            replica.create_if_missing(
                _build_initial_fields(catalog, name, key_schemas[name]),
                key_schemas[name].names,
            )

    def process_batch(batch_df: DataFrame, origin: str) -> None:
        tracked_df = batch_df.filter(F.col(TABLE_NAME).isin(*replicas))
        parsed_df = materialize(
            tracked_df.select(
                MESSAGE_ID,
                TABLE_NAME,
                parse_object_members(F.col(BODY)).alias(_JSON_FIELDS),
            )
        )
        for name, replica in replicas.items():
            if replica.notes.get(ORIGIN) != origin:
                _upsert_messages(
                    replica, parsed_df.filter(F.col(TABLE_NAME) == name), origin
                )

    return start_foreach_batch(messages, process_batch, checkpoint, poll_every)


def read_replica(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a replica, excluding the tombstones that are stored to stop late messages from restoring deleted keys."""
    replica = KeyedTable(spark, f"{path}/{table}")
    return (
        replica.read()
        .filter(~F.col(IS_DELETE))
        .to(replica.schema)
        .drop(_MESSAGE_ID, IS_DELETE)
    )


def _upsert_messages(replica: KeyedTable, messages: DataFrame, origin: str) -> None:
    version = _extract_field(FEED_VERSION, LongType())
    operation = _extract_field(FEED_OP, StringType())
    key_columns = [
        _extract_field(name, replica.schema[name].dataType).alias(name)
        for name in replica.keys
    ]
    valid_df = messages.filter(
        operation.isin(INSERT, UPDATE, DELETE)
        & all_of(col.isNotNull() for col in [version, *key_columns])
    )
    _evolve_schema(replica, valid_df)

    value_columns = [
        _extract_field(
            field.metadata[MEMBER], None if field.metadata[IS_ADDED] else field.dataType
        ).alias(field.name)
        for field in replica.schema
        if MEMBER in field.metadata
    ]
    order_columns = [version.alias(ROW_VERSION), F.col(MESSAGE_ID).alias(_MESSAGE_ID)]
    latest_message = max_by(
        struct(*order_columns, (operation == DELETE).alias(IS_DELETE), *value_columns),
        struct(*order_columns),
    )
    incoming_df = materialize(
        valid_df.groupBy(*key_columns)
        .agg(latest_message.alias("_last"))
        .select(*replica.keys, "_last.*")
    )
    order_key = array(ROW_VERSION, _MESSAGE_ID)
    existing_df = replica.read(matching=incoming_df.select(*replica.keys)).select(
        *replica.keys, order_key.alias("_held")
    )
    upserts_df = incoming_df.join(existing_df, replica.keys, "left").filter(
        F.col("_held").isNull() | (order_key > F.col("_held"))
    )
    replica.apply(
        upserts_df.drop("_held").withColumn(REMOVE, lit(False)), origin=origin
    )


def _extract_field(name: str, data_type: DataType | None) -> Column:
    """Extract a JSON field as `data_type`, or as a string if `data_type` is None."""
    json_field = F.col(_JSON_FIELDS)[name]
    return (
        json_field["text"]
        if data_type is None
        else parse_json_scalar(json_field["text"], json_field["is_string"], data_type)
    )


def _evolve_schema(replica: KeyedTable, messages: DataFrame) -> None:
    json_names = [
        field.metadata[MEMBER] for field in replica.schema if MEMBER in field.metadata
    ]
    known_names = [FEED_VERSION, FEED_OP, *replica.keys, *json_names]
    new_names = (
        messages.select(explode(array_except(map_keys(_JSON_FIELDS), lit(known_names))))
        .distinct()
        .take(MAX_COLUMNS)
    )
    if len(replica.schema) + len(new_names) > MAX_COLUMNS:
        raise ValueError(
            f"{replica.folder.path} would get more than {MAX_COLUMNS} columns"
        )
    if new_names:
        replica.add_columns(
            _build_unique_fields(
                [(name, StringType()) for (name,) in sorted(new_names)],
                replica.schema,
                is_added=True,
            )
        )


def _build_initial_fields(
    catalog: DataFrame, table: str, key_schema: StructType
) -> list[StructField]:
    catalog_rows = (
        catalog.filter(F.col(TABLE_NAME) == table)
        .orderBy("field_no")
        .select("field_name", "field_type")
        .collect()
    )
    json_fields = [
        (name, _parse_scalar_type(type_name))
        for name, type_name in catalog_rows
        if name not in key_schema.names
    ]
    base_schema = StructType([*key_schema, *StructType.fromDDL(_METADATA_SCHEMA)])
    return [
        *base_schema,
        *_build_unique_fields(json_fields, base_schema, is_added=False),
    ]


def _parse_scalar_type(type_name: str | None) -> DataType:
    """Parse a DDL type name, falling back to StringType if it is missing, invalid or not scalar."""
    try:
        data_type = DataType.fromDDL(type_name or "string")
    except AnalysisException:
        return StringType()
    return data_type if isinstance(data_type, SCALAR_TYPES) else StringType()


def _build_unique_fields(
    json_fields: Iterable[tuple[str, DataType]],
    existing_schema: StructType,
    is_added: bool,
) -> list[StructField]:
    """Build fields with sanitized, case-insensitively unique names: a second "Tier" becomes "Tier_2"."""
    used_names = {name.lower() for name in existing_schema.names}
    fields = []
    for json_name, data_type in json_fields:
        base_name = re.sub(r"[^A-Za-z0-9]+", "_", json_name).strip("_") or MEMBER
        name = next(
            name
            for name in chain([base_name], (f"{base_name}_{n}" for n in count(2)))
            if name.lower() not in used_names
        )
        used_names.add(name.lower())
        fields.append(
            StructField(
                name, data_type, metadata={MEMBER: json_name, IS_ADDED: is_added}
            )
        )
    return fields
