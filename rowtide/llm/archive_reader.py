"""Read WARC records from ZIP-packaged web archives (WACZ) using range reads, without extracting the archives.

A package contains WARC files as stored (uncompressed) ZIP members and a CDXJ index of their records. `read_index`
loads the indexes into a filterable DataFrame of byte ranges, and `read_records` fetches only those ranges. Tasks
open the packages through Arrow's file systems: local or mounted directories, HDFS, S3 and others.
"""

from __future__ import annotations

import json
import posixpath
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, groupby, islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    lit,
    octet_length,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rowtide.llm.runtime import ship_package
from rowtide.llm.warc_records import GZIP_WBITS, parse_record, payload_digest
from rowtide.llm.zip_directory import (
    STORED,
    ArchiveError,
    inflate,
    read_members,
    read_range,
)
from rowtide.scaling.joins import spread_join
from rowtide.workspace import materialize

# Packages are partitioned into splits of this size so that multiple tasks can read a large package in parallel.
READ_RANGE_BYTES = 1 << 20
# Requested records separated by at most this many bytes are coalesced into one read.
_MAX_GAP_BYTES = 64 << 10
_INDEX_BATCH_ROWS = 8192

_INDEX_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "member": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "timestamp": pa.string(),
        "mime": pa.string(),
    }
)
# Maps output columns to the WARC header fields they are read from.
_HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "page_id": "warc-page-id",
    "refers_to": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = pa.schema(
    {"package": pa.string(), "offset": pa.int64()}
    | dict.fromkeys(_HEADER_COLUMNS, pa.string())
    | {"payload": pa.binary()}
)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per indexed record in the `.wacz` packages at `path`, or no rows if there are no packages.

    Columns are the `package`, the WARC `member`, the record's `offset` in the package and `length`, and its `url`,
    `timestamp` and `mime` type. Indexes may be stored, deflated or gzipped. If a package is corrupt, has no index
    or has ZIP-compressed WARC members, the job fails with an ArchiveError that names the package.
    """
    ship_package(spark.sparkContext)
    packages = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.wacz", recursiveFileLookup=True
    ).select("path")
    return packages.mapInArrow(_read_indexes, from_arrow_schema(_INDEX_SCHEMA))


def read_records(index: DataFrame) -> DataFrame:
    """Read one record per index row, returning `package`, `offset`, the main header fields and `payload`.

    Revisits have an empty payload, and missing fields are null. Index rows without a package or range are ignored.
    """
    ship_package(index.sparkSession.sparkContext)
    ranges = index.select("package", "offset", "length").dropna()
    return (
        ranges.withColumn("stretch", floor(col("offset") / READ_RANGE_BYTES))
        # Set the partition count explicitly, or Spark would coalesce these tiny rows into a few partitions.
        .repartition(
            int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "package",
            "stretch",
        )
        .sortWithinPartitions("package", "offset")
        .mapInArrow(_read_ranges, from_arrow_schema(_RECORD_SCHEMA))
        .withColumn("page_id", col("page_id").try_cast("bigint"))
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Compute the payload size and digest of each response and revisit, resolving revisits to their responses.

    The result has `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` (a revisit's original
    page) and `digest_matches` (whether the header's digest equals the computed one). The resolved columns are null
    for a revisit whose response is not in `records`.
    """
    is_response = col("record_type") == "response"
    payload_info = struct(
        octet_length("payload").cast("bigint").alias("bytes"),
        payload_digest("payload").alias("digest"),
        "page_id",
    )
    captures = records.where("record_type IN ('response', 'revisit')").withColumn(
        "own", when(is_response, payload_info)
    )
    captures = materialize(
        captures.select(
            "record_id", "record_type", "page_id", "refers_to", "stated_digest", "own"
        )
    )
    responses = captures.where(is_response)
    originals = responses.groupBy(col("record_id").alias("refers_to")).agg(
        F.min("own").alias("original")
    )
    revisits = spread_join(
        captures.where(~is_response), originals, ["refers_to"], spread_by=["record_id"]
    )
    resolved = coalesce("own", "original")
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id",
        resolved["bytes"].alias("payload_bytes"),
        resolved["digest"].alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
        (col("stated_digest") == concat(lit("sha1:"), resolved["digest"])).alias(
            "digest_matches"
        ),
    )


def locate(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified, unescaped Spark path to an Arrow file system and path."""
    scheme, authority, raw_path = re.fullmatch(
        r"([\w+.-]+):(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups("")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(raw_path)}"
    )


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    file_system, path = locate(package)
    try:
        with file_system.open_input_file(path) as file:
            yield file
    except ArchiveError as error:
        raise ArchiveError(f"{package}: {error}") from error


def _read_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = (
        entry
        for batch in batches
        for package in batch["path"].to_pylist()
        for entry in _read_index_entries(package)
    )
    while rows := list(islice(entries, _INDEX_BATCH_ROWS)):
        yield pa.record_batch(list(zip(*rows, strict=True)), _INDEX_SCHEMA)


def _read_index_entries(package: str) -> Iterator[tuple]:
    with _open_package(package) as file:
        members = read_members(file)
        indexes = [
            member
            for member in members
            if re.fullmatch(r"indexes/.*\.cdxj?(\.gz)?", member.name)
        ]
        if not indexes:
            raise ArchiveError("there is no CDXJ index")
        stored_members = {
            posixpath.basename(member.name): (member, member.data_offset(file))
            for member in members
            if member.name.startswith("archive/") and member.method == STORED
        }
        for index in indexes:
            content = index.content(file)
            for line in _iter_index_lines(
                inflate(content, GZIP_WBITS) if index.name.endswith(".gz") else content
            ):
                try:
                    _, timestamp, entry_json = line.decode().split(" ", 2)
                    entry = json.loads(entry_json)
                    filename, offset, length = (
                        entry["filename"],
                        int(entry["offset"]),
                        int(entry["length"]),
                    )
                except (KeyError, TypeError, ValueError) as error:
                    raise ArchiveError(
                        f"{index.name} has the malformed line {line[:200]!r}"
                    ) from error
                member, data_offset = stored_members.get(
                    posixpath.basename(filename), (None, 0)
                )
                if member is None or not 0 <= offset <= offset + length <= member.size:
                    raise ArchiveError(
                        f"no stored member {filename} holds the bytes {offset} to {offset + length}"
                    )
                yield package, member.name, data_offset + offset, length, entry.get(
                    "url"
                ), timestamp, entry.get("mime")


def _iter_index_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Yield the lines of an index, skipping blank lines and "!" headers."""
    remainder = b""
    for chunk in chain(chunks, [b"\n"]):
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from (
            line for line in lines if line.strip() and not line.startswith(b"!")
        )


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for package, package_rows in groupby(rows, key=lambda row: row[0]):
        with _open_package(package) as file:
            for group in _coalesce_ranges(
                (offset, length) for _, offset, length, _ in package_rows
            ):
                start = group[0][0]
                data = memoryview(read_range(file, start, max(map(sum, group)) - start))
                records = [
                    (offset, parse_record(data[offset - start :][:length]))
                    for offset, length in group
                ]
                output_rows = [
                    (
                        package,
                        offset,
                        *map(record.fields.get, _HEADER_COLUMNS.values()),
                        record.payload,
                    )
                    for offset, record in records
                ]
                yield pa.record_batch(
                    list(zip(*output_rows, strict=True)), _RECORD_SCHEMA
                )


def _coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (offset, length) pairs so that nearby ranges can be fetched in a single read."""
    group = []
    for offset, length in ranges:
        if group and (
            offset - sum(group[-1]) > _MAX_GAP_BYTES
            or offset - group[0][0] > READ_RANGE_BYTES
        ):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group
