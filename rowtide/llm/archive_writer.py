"""Write web pages as WARC records to ZIP-packaged web archives (WACZ), deduplicating payloads."""

from __future__ import annotations

import hashlib
import json
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    spark_partition_id,
    struct,
    when,
)

from rowtide.files import HadoopDirectory
from rowtide.llm.archive_reader import locate
from rowtide.llm.runtime import sanitize_text, ship_package, iter_slices
from rowtide.llm.warc_records import format_record, payload_digest
from rowtide.scaling.joins import spread_join
from rowtide.workspace import materialize

_WARC_NAME = "data.warc.gz"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
# The standard WARC profile for a revisit whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 1,
) -> None:
    """Write one record per row to packages in the new directory `path`, which is published atomically.

    The payload is the UTF-8 HTML, or empty if null. Among pages with identical payloads of at least
    `min_revisit_bytes`, the lowest `page_id` becomes a response and the rest become revisits. Rows tied for the lowest
    id and rows with a null id are responses. A null URL is written as "about:blank". `level` is the gzip level.

    Each task streams one package and commits it only once it is complete, so failed tasks leave no partial output.
    """
    spark = pages.sparkSession
    target_dir = HadoopDirectory(spark, path)
    if target_dir.exists():
        raise FileExistsError(path)
    ship_package(spark.sparkContext)
    records = _with_originals(pages, min_revisit_bytes).withColumn(
        "partition", spark_partition_id()
    )
    captured_at = (captured_at or datetime.now()).astimezone(UTC)
    with (
        target_dir.parent.temporary() as attempts,
        target_dir.parent.temporary() as staging_dir,
    ):
        write_partition = partial(
            _write_package,
            attempts.qualified_path,
            staging_dir.qualified_path,
            captured_at,
            level,
        )
        records.mapInArrow(write_partition, "package string").write.format("noop").mode(
            "append"
        ).save()
        staging_dir.publish_as(target_dir)


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the pages with their `payload`, `digest` and, for revisits, the `original` page's id and URL."""
    captures = pages.select(
        col("page_id").cast("bigint"),
        coalesce(make_valid_utf8("url"), lit("about:blank")).alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("digest", payload_digest("payload"))
    eligible = captures.filter(
        col("page_id").isNotNull() & (octet_length("payload") >= min_revisit_bytes)
    )
    digests = materialize(eligible.drop("payload"))
    groups = digests.groupBy("digest").agg(
        F.min(struct("page_id", "url")).alias("original"), count("*").alias("n")
    )
    originals = materialize(groups.filter("n > 1").drop("n"))
    joined = spread_join(
        captures, originals, ["digest"], spread_by=["page_id"], like=digests
    )
    return joined.withColumn(
        "original", when(col("page_id") > col("original.page_id"), col("original"))
    )


def _write_package(
    attempts: str,
    folder: str,
    captured_at: datetime,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for rows in iter_slices(batch["payload"])
        for page in batch[rows].to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    file_system, attempt_path = locate(f"{attempts}/{uuid.uuid4().hex}")
    _, output_path = locate(f"{folder}/part-{first_page['partition']:05}.wacz")
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    index_lines = []
    page_lines = []
    timestamp = re.sub(r"\D", "", date)

    def iter_records() -> Iterator[bytes]:
        offset = 0
        for page in chain([first_page], pages):
            url = _escape_url(page["url"])
            record = _format_page_record(page, date, level)
            mime = "warc/revisit" if page["original"] else "text/html"
            entry = {
                "url": url,
                "mime": mime,
                "status": "200",
                "digest": f"sha1:{page['digest']}",
            }
            entry |= {"filename": _WARC_NAME, "offset": offset, "length": len(record)}
            index_lines.append(
                f"{_surt_key(url)} {timestamp} {json.dumps(entry)}\n".encode()
            )
            page_lines.append(_json_line({"url": url, "ts": date}))
            offset += len(record)
            yield record

    with (
        file_system.open_output_stream(
            attempt_path, compression=None, buffer_size=1 << 20
        ) as stream,
        zipfile.ZipFile(stream, "w") as package,
    ):
        page_header = _json_line(
            {"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}
        )
        resources = [_add_member(package, f"archive/{_WARC_NAME}", iter_records())]
        resources.append(
            _add_member(package, "indexes/index.cdxj", sorted(index_lines))
        )
        resources.append(
            _add_member(package, "pages/pages.jsonl", [page_header, *page_lines])
        )
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "created": date,
            "resources": resources,
        }
        _add_member(package, "datapackage.json", [_json_line(manifest)])
    file_system.move(attempt_path, output_path)
    yield pa.record_batch({"package": [output_path]})


def _add_member(package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    """Stream a stored (uncompressed) member of any size into the package and return its manifest entry."""
    digest, size = hashlib.sha256(), 0
    with package.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            size += member.write(chunk)
            digest.update(chunk)
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _format_page_record(page: dict, date: str, level: int) -> bytes:
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, page["digest"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, page["digest"], date),
            "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    http_headers = f"{_HTTP_HEAD}Content-Length: {len(page['payload'])}\r\n\r\n"
    return format_record(
        fields, http_headers.encode() + (b"" if original else page["payload"]), level
    )


def _record_id(page: dict, digest: str, date: str) -> str:
    """Return a deterministic record id, so that a revisit can reference a response written by another task."""
    name = f"{page['url']} {page['page_id']} {digest} {date}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _escape_url(url: str) -> str:
    """Percent-encode spaces and control characters that would break a header or an index line."""
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _surt_key(url: str) -> str:
    """Return the URL's SURT key for sorting the index, with the host labels reversed: "com,example)/path"."""
    host, path_and_query = re.match(
        r"(?:[a-z][a-z0-9+.-]*://)?([^/?#]*)([^#]*)", url.lower()
    ).groups()
    host, colon, port = host.rpartition("@")[2].removeprefix("www.").partition(":")
    return f"{','.join(reversed(host.split('.')))}{colon}{port}){path_and_query or '/'}"


def _json_line(value: dict) -> bytes:
    return f"{json.dumps(value)}\n".encode()
