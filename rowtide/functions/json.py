"""Strict parsing of JSON objects."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    octet_length,
    regexp_replace,
    schema_of_variant,
    struct,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL = "_seal"
_ERROR = "error"

# Spark's parser rejects the entire document if any number literal is longer than this.
_MAX_NUMBER_LENGTH = 1000
_LONG_NUMBER_PREFIX = rf"[-+.eE0-9]{{{_MAX_NUMBER_LENGTH + 1}}}"
# Patterns for JSON string and number literals.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?+[0-9]++)?+"


def replace_long_numbers(text: Column) -> Column:
    """Replace each number that is too long to parse with an empty object. Invalid JSON stays invalid."""
    pattern = rf'\G((?:{_STRING}|(?!{_LONG_NUMBER_PREFIX})[^"])*+){_NUMBER}'
    return when(
        octet_length(text) > _MAX_NUMBER_LENGTH, regexp_replace(text, pattern, "$1{}")
    ).otherwise(text)


def extract_text_fields(text: Column, names: Sequence[str]) -> Column:
    """Extract the named fields as a struct of strings, or null unless `text` is exactly one valid JSON object.

    For duplicate keys, the last value is used. Spark's parser stops after the first value and ignores trailing
    content. To detect that, the input is parsed inside an array, between two sentinels derived from its
    hash: both end up at their expected indexes only if the input is a single, complete value.
    """
    text_hash = xxhash64(text).cast("string")
    sentinel = concat(lit(f'{{"{_SENTINEL}":"'), text_hash, lit('"}'))
    wrapped = concat(
        lit('{"items":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )
    item_schema = _fields([*names, _SENTINEL], StringType())
    schema = StructType().add("items", ArrayType(item_schema)).add(_ERROR, StringType())
    parsed = from_json(
        wrapped, schema, {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _ERROR}
    )

    def unwrap_if_valid(result: Column) -> Column:
        first, payload, last = (get(result["items"], index) for index in range(3))
        is_valid = (
            result[_ERROR].isNull()
            & (first[_SENTINEL] == text_hash)
            & (last[_SENTINEL] == text_hash)
        )
        return when(is_valid, payload)

    # The single-element array binds the parsed value to a lambda variable, so the JSON is parsed only once.
    return get(transform(array(parsed), unwrap_if_valid), 0)


def is_json_object(text: Column) -> Column:
    """Check whether `text` is exactly one valid JSON object, with no trailing content."""
    return extract_text_fields(text, []).isNotNull()


def extract_variant_fields(text: Column, names: Sequence[str]) -> Column:
    """Extract the named fields as a struct of variants, which, unlike strings, preserve their JSON types."""
    return from_json(text, _fields(names, VariantType()), _STRICT_JSON_OPTIONS)


def is_json_string(variant: Column, text: Column) -> Column:
    """Check whether a field is a JSON string, given its variant and text representations."""
    return (schema_of_variant(variant) == "STRING") & variant.try_cast(
        "string"
    ).eqNullSafe(text)


def array_elements(variant: Column, text: Column) -> Column:
    """Return the elements of a JSON array field as (`variant`, `text`) structs, or null if it is not an array."""
    variants = variant.try_cast(ArrayType(VariantType()))
    texts = from_json(text, ArrayType(StringType()), _STRICT_JSON_OPTIONS)
    return zip_with(
        variants, texts, lambda v, t: struct(v.alias("variant"), t.alias("text"))
    )


def parse_object_members(text: Column) -> Column:
    """Parse a JSON object with arbitrary keys into a map, or null unless `text` is exactly one valid JSON object.

    Each value has `is_string` and `text`: the decoded content for strings, null for null, and raw JSON otherwise.
    This uses a Python UDF because Spark's parser would re-serialize numbers and nested values.
    """

    # Spark serializes closures by value, so executors don't need this package installed.
    def parse_batch(documents: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=int)
        separator = re.compile(r"[ \t\r\n,:]*")
        lone_surrogate = re.compile(r"[\ud800-\udfff]")

        def parse_object(doc: str) -> dict | None:
            try:
                if not isinstance(decoder.decode(doc), dict):
                    return None
            except (ValueError, RecursionError):
                return None
            members, end = {}, doc.index("{") + 1
            while doc[start := separator.match(doc, end).end()] != "}":
                name, end = decoder.raw_decode(doc, start)
                value, end = decoder.raw_decode(
                    doc, start := separator.match(doc, end).end()
                )
                is_string = doc[start] == '"'
                value_text = (
                    None
                    if value is None
                    else lone_surrogate.sub("?", value if is_string else doc[start:end])
                )
                members[lone_surrogate.sub("?", name)] = value_text, is_string
            return members

        member_type = pa.struct({"text": pa.string(), "is_string": pa.bool_()})
        return pa.array(
            list(map(parse_object, documents.to_pylist())),
            pa.map_(pa.string(), member_type),
        )

    valid_utf8 = coalesce(try_validate_utf8(text), lit(""))
    return arrow_udf(
        parse_batch, "map<string, struct<text: string, is_string: boolean>>"
    )(valid_utf8)


def _fields(names: Sequence[str], data_type: DataType) -> StructType:
    return StructType([StructField(name, data_type) for name in names])
