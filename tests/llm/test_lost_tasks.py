"""Tests for output correctness when a task fails midway and is retried."""

from __future__ import annotations

from contextlib import suppress

from rowtide.llm import archive_writer
from rowtide.llm.archive_reader import read_index, read_records
from tests.compare import to_multiset


def test_partially_written_package_is_not_published(spark, tmp_path, monkeypatch):
    def yield_then_fail(batches):
        yield from batches
        raise ConnectionError("the executor is lost")

    def fail_then_retry(*args):
        *writer_args, batches = args
        batches = list(batches)
        with suppress(ConnectionError):
            list(write_package(*writer_args, yield_then_fail(batches)))
        yield from write_package(*writer_args, iter(batches))

    write_package = archive_writer._write_package
    monkeypatch.setattr(archive_writer, "_write_package", fail_then_retry)
    rows = [(n, f"https://site.example/{n}", f"<p>Page {n}</p>") for n in range(6)]
    pages = spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).coalesce(2)
    output_dir = tmp_path / "archives"
    archive_writer.write_archives(pages, str(output_dir))

    assert {file.suffix for file in tmp_path.rglob("*") if file.is_file()} == {".wacz"}
    records = read_records(read_index(spark, str(output_dir))).selectExpr(
        "page_id", "url", "string(payload)"
    )
    assert to_multiset(records) == to_multiset(rows)
