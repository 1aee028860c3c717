"""Tests for the corpus jobs CLI."""

from __future__ import annotations

from rowtide.llm.__main__ import main
from rowtide.llm.archive_writer import write_archives
from tests.compare import to_multiset
from tests.llm.corpus import make_documents, random_prose


def test_fingerprints_job_saves_output(spark, tmp_path):
    make_documents(
        spark, [(1, random_prose(1, 50)), (2, random_prose(1, 50)), (3, None)]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    main(["fingerprints", str(tmp_path), "--save", f"{tmp_path}/out", "--radius", "2"])
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/out").select("doc_id", "n_close")
    ) == to_multiset([(1, 1), (2, 1), (3, 0)])


def test_archived_payloads_job_saves_output(spark, tmp_path):
    pages = spark.createDataFrame(
        [(1, "http://a.example/", "é")], "page_id bigint, url string, html string"
    )
    write_archives(pages, f"{tmp_path}/archives")
    main(["archived_payloads", str(tmp_path), "--save", f"{tmp_path}/out"])
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/out").select("page_id", "payload_bytes")
    ) == to_multiset([(1, 2)])
