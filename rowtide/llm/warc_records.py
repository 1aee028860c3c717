"""Serialization, parsing and payload digests for individual WARC 1.1 records."""

from __future__ import annotations

import re
import zlib
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    conv,
    lit,
    lpad,
    regexp_extract_all,
    sha1,
    transform,
    translate,
)

from rowtide.llm.zip_directory import ArchiveError

GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"

# The Base32 alphabets used by Spark's `conv` and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


class WarcRecord(NamedTuple):
    """A parsed record: header fields keyed by lowercase name, and the content block without any HTTP headers."""

    fields: dict[str, str]
    payload: bytes


def payload_digest(payload: Column | str) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, as it appears after "sha1:" in WARC headers."""
    hex_groups = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    digits = array_join(
        transform(hex_groups, lambda group: lpad(conv(group, 16, 32), 8, "0")), ""
    )
    return translate(digits, _SPARK_DIGITS, _BASE32_DIGITS)


def format_record(
    fields: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as its own gzip member so it can be read independently. Fields set to None are omitted."""
    field_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{field_lines}Content-Length: {len(block)}".encode()
    return zlib.compress(
        b"".join([header, _BLANK_LINE, block, _BLANK_LINE]),
        compression_level,
        GZIP_WBITS,
    )


def parse_record(data: bytes | memoryview) -> WarcRecord:
    """Parse an optionally gzipped record. HTTP content and transfer encodings are not decoded."""
    try:
        data = (
            zlib.decompress(data, GZIP_WBITS)
            if data[:2] == _GZIP_MAGIC
            else bytes(data)
        )
    except zlib.error as error:
        raise ArchiveError(f"a record can't be decompressed: {error}") from error
    header, _, body = data.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = fields.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or int(length) > len(body)
    ):
        raise ArchiveError(
            "the index points at something that isn't a whole WARC record"
        )
    block = body[: int(length)]
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    return WarcRecord(fields, block.partition(_BLANK_LINE)[2] if is_http else block)
