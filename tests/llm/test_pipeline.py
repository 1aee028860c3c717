"""Tests for the corpus pipeline, end to end and per stage."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from rowtide.llm import jobs
from rowtide.llm.fragments import tokenizer_file
from rowtide.workspace import materialize
from tests.compare import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    replace_random_words,
    random_prose,
    collect_texts,
)

PASSAGE = random_prose(900, 40)


def write_corpus(spark, directory, rows, labels) -> str:
    make_documents(spark, rows).write.parquet(f"{directory}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        f"{directory}/labels.parquet"
    )
    spark.createDataFrame([(0, PASSAGE)], "item_id bigint, text string").write.parquet(
        f"{directory}/benchmark.parquet"
    )
    return str(directory)


def test_packed_tokens_decode_to_cleaned_documents(spark, tmp_path):
    clean = {n: random_prose(n, 100 + 5 * n) for n in range(80)}
    # The low-quality text and the password are synthetic test data.
    low_quality = {
        n: random_prose(n, 100).replace(" ", "### ") for n in range(100, 130)
    }
    duplicate_or_contaminated = {
        200: clean[3],
        201: replace_random_words(clean[50], 1, 2),
        202: f"{random_prose(202, 99)} {PASSAGE}",
    }
    text_with_secret = f"{random_prose(203, 400)} password=notarealpassword"
    labels = [(n, 1) for n in range(60)] + [(n, 0) for n in range(100, 120)]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        (
            clean | low_quality | duplicate_or_contaminated | {203: text_with_secret}
        ).items(),
        labels,
    )

    tokens_by_doc = {}
    for piece in corpus_pipeline.run(spark, corpus_dir).orderBy("start").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(tokenizer_file(jobs.PACKING_TOKENIZER))
    assert {
        n: tokenizer.decode(token_ids[:-1]) for n, token_ids in tokens_by_doc.items()
    } == clean | {203: f"{random_prose(203, 400)} [SECRET]"}


def test_every_stage_handles_edge_case_rows_and_empty_input(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, [], [])
    edge_case_df = make_documents(spark, EDGE_CASE_ROWS)
    empty_df = make_documents(spark, [])
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        result = materialize(stage(spark, edge_case_df, corpus_dir))
        assert_columns_preserved(result, edge_case_df)
        assert collect_texts(result) <= to_multiset(
            EDGE_CASE_ROWS
        ) and result.count() == len(EDGE_CASE_ROWS) - 3 * (name == "near_dedup")
        assert stage(spark, empty_df, corpus_dir).collect() == []
    assert pack(spark, edge_case_df, corpus_dir).filter("start = 0").count() == len(
        EDGE_CASE_ROWS
    )
    assert pack(spark, empty_df, corpus_dir).collect() == []
