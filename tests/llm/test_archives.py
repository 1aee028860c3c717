"""Tests for WACZ web archives: round trips, packages built with the standard library, and corrupted packages."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from rowtide.llm.archive_reader import read_index, read_records, resolve_revisits
from rowtide.llm.archive_writer import write_archives
from rowtide.llm.zip_directory import ArchiveError, read_members
from tests.compare import to_multiset
from tests.llm.corpus import LONG_TEXT, random_prose, with_clashing_columns

ROWS = [
    *[
        (
            n,
            f"https://www.site.example/{n}",
            random_prose(n, 50) if n % 3 else "<p>Not found</p>",
        )
        for n in range(10, 100)
    ],
    (1, None, None),
    (2, "http://a.example/with space\r\nWARC-Type: revisit", ""),
    (3, "http://a.example/é", "😀\r\n\r\nWARC/1.1\r\n\r\n"),
    *[(4, "http://a.example/twice", "twice")] * 2,
    (5, "http://a.example/thrice", "twice"),
    (None, "http://a.example/nameless", "twice"),
    (6, "http://a.example/long", LONG_TEXT * 3),
]


def make_pages(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")
    )


def expected_captures(min_revisit_bytes: int) -> list[tuple]:
    captures = []
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        original_id = min(
            other_id
            for other_id, _, text in ROWS
            if other_id is not None and (text or "") == (html or "")
        )
        is_revisit = (
            page_id is not None
            and page_id > original_id
            and len(payload) >= min_revisit_bytes
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("revisit", original_id) if is_revisit else ("response", None)
        )
        captures.append((page_id, len(payload), digest, *type_and_reference, True))
    return captures


def write_third_party_package(path, warc_method: int = zipfile.ZIP_STORED) -> None:
    """Write a package with a gzipped index and plain records padded with garbage, so only range reads succeed."""
    index_lines = [b'!meta 0 {"format": "cdxj-gzip-1.0"}\n']
    with zipfile.ZipFile(path, "w") as package:
        for name in "ab":
            header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n urn:{name}\r\nContent-Length: 2"
            record = f"{header}\r\n\r\n{name}!\r\n\r\n"
            package.writestr(
                f"archive/{name}.warc", f"garbage{record}garbage", warc_method
            )
            entry = {
                "url": f"urn:{name}",
                "filename": f"{name}.warc",
                "offset": "7",
                "length": str(len(record)),
            }
            index_lines.append(f"urn:{name} 2020 {json.dumps(entry)}\n".encode())
        package.writestr(
            "indexes/index.cdx.gz",
            b"".join(map(gzip.compress, index_lines)),
            zipfile.ZIP_DEFLATED,
        )


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_zip_and_zip64_members_and_rejects_corrupt_archives(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    contents = {
        "a": b"first" * 9,
        "empty": b"",
        "é/b": bytes(5 << 20),
        "c": b"PK\x05\x06" * 9,
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        for name, content in contents.items():
            package.writestr(
                name,
                content,
                zipfile.ZIP_DEFLATED if "/" in name else zipfile.ZIP_STORED,
            )
        package.comment = (
            b"PK\x05\x06 in a comment that is long enough to be an end record"
        )
    assert (b"PK\x06\x06" in buffer.getvalue()) == zip64
    file = pa.BufferReader(buffer.getvalue())
    assert {
        member.name: b"".join(member.content(file)) for member in read_members(file)
    } == contents
    for corrupt_bytes in b"", buffer.getvalue()[:-90], buffer.getvalue()[40:]:
        with pytest.raises(ArchiveError):
            read_members(pa.BufferReader(corrupt_bytes))


@pytest.mark.parametrize("min_revisit_bytes", [0, 6])
def test_edge_case_pages_round_trip_as_responses_and_revisits(
    spark, tmp_path, min_revisit_bytes
):
    output_dir = f"{tmp_path}/web archives"
    write_archives(make_pages(spark, ROWS), output_dir, min_revisit_bytes)
    assert to_multiset(
        resolve_revisits(read_records(read_index(spark, output_dir)))
    ) == to_multiset(expected_captures(min_revisit_bytes))
    (record,) = read_records(
        read_index(spark, output_dir).filter("url = 'http://a.example/é'")
    ).collect()
    assert (record.page_id, record.payload.decode()) == (
        3,
        "😀\r\n\r\nWARC/1.1\r\n\r\n",
    )
    with pytest.raises(FileExistsError):
        write_archives(make_pages(spark, []), output_dir)


def test_packages_are_readable_with_standard_library(spark, tmp_path):
    write_archives(make_pages(spark, ROWS[:30]), f"{tmp_path}/out")
    record_count = 0
    for path in tmp_path.glob("out/*.wacz"):
        with zipfile.ZipFile(path) as package:
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
                )
            assert package.read("indexes/index.cdxj").startswith(b"example,site)/")
            record_count += gzip.decompress(package.read("archive/data.warc.gz")).count(
                b"WARC/1.1\r\n"
            )
    assert record_count == 30


def test_reads_third_party_package_by_byte_range(spark, tmp_path):
    write_third_party_package(tmp_path / "crawl.wacz")
    records = read_records(read_index(spark, str(tmp_path))).select(
        "record_type", "url", "page_id", "payload"
    )
    assert to_multiset(records) == to_multiset(
        [("resource", "urn:a", None, b"a!"), ("resource", "urn:b", None, b"b!")]
    )


def test_compressed_warc_member_raises_error_with_member_name(spark, tmp_path):
    write_third_party_package(tmp_path / "crawl.wacz", warc_method=zipfile.ZIP_DEFLATED)
    with pytest.raises(PythonException, match="crawl.wacz: no stored member a.warc"):
        read_index(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(make_pages(spark, []), f"{tmp_path}/out")
    assert (
        resolve_revisits(read_records(read_index(spark, f"{tmp_path}/out"))).collect()
        == []
    )
