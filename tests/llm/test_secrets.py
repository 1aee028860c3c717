"""Tests for secret scanning and the scan ledger. All credentials here are fake."""

from __future__ import annotations

import hashlib
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from rowtide.files import HadoopDirectory
from rowtide.llm import jobs
from rowtide.llm.secret_ledger import SecretLedger
from rowtide.llm.secret_rules import BASE_RULES, SecretRule
from tests.compare import to_multiset
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    collect_texts,
)

HEX = "0123456789abcdef"
ACCESS = "AKIA" + "EXAMPLE0" * 2
ROWS = [
    (1, f"é😀 PassWord = '{HEX}' and {ACCESS}."),
    (
        2,
        f"token=short {HEX[1:]} {ACCESS[:17]} secret=a-token: {'z' * 20} ſecret={'z' * 20}",
    ),
    (3, f'{{"API_KEY":"{ACCESS}"}} apikey={"y" * 12}'),
    (4, "https://me:made-up-word@host.example/ ghp_" + "X" * 36),
    (5, f"{LONG_TEXT} {HEX}"),
    *EDGE_CASE_ROWS,
]


def expected_base_spans(text: str | None) -> list[str]:
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    matches = [
        ("assign", m)
        for m in re.finditer(assign_pattern, text, re.IGNORECASE | re.ASCII)
        if len(m[2]) >= 12
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [
        f"{kind}:{m.start()}:{m.end()}"
        for kind, m in sorted(matches, key=lambda pair: pair[1].start())
    ]


def collect_scanned_pairs(ledger: SecretLedger) -> list[tuple]:
    return ledger.entries().select(F.hex("blob"), explode("rules")).collect()


def test_job_findings_match_reference_regexes(spark, small_data_dir, tmp_path):
    rows = (
        ROWS
        + jobs.read_table(spark, small_data_dir, "documents")
        .select(col("doc_id") + 10, "text")
        .collect()
    )
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, text in rows:
        spans = expected_base_spans(text)
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (doc_id, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest())
        )
    result = jobs.secret_findings(spark, str(tmp_path))
    assert to_multiset(result.drop("spans")) == to_multiset(expected)
    spans = dict(result.select("doc_id", "spans").collect())
    assert (
        spans[1] == "assign:3:31,hex:15:31,access:37:57"
        and spans[2] == spans[9001] == ""
    )
    assert spans[4] == "url_password:5:24,service_token:38:78"


def test_scans_each_blob_once_per_rule_version(spark, tmp_path):
    def scan_secret_kinds(ledger: SecretLedger, history: list[tuple]) -> dict:
        versions_df = spark.createDataFrame(
            history, "path string, commit int, text string"
        ).coalesce(1)
        findings = ledger.scan(versions_df, keys=["path", "commit"]).collect()
        return {
            (row.path, row.commit): [secret.kind for secret in row.secrets]
            for row in findings
        }

    ledger = SecretLedger(spark, str(tmp_path), BASE_RULES)
    history = [("a", 1, HEX), ("b", 1, HEX), ("a", 2, "pin 1234")]
    assert scan_secret_kinds(ledger, history) == {
        ("a", 1): ["hex"],
        ("b", 1): ["hex"],
        ("a", 2): [],
    }
    assert len(collect_scanned_pairs(ledger)) == 2 * 3

    history += [("c", 3, HEX), ("c", 4, ACCESS)]
    assert scan_secret_kinds(ledger, history)["c", 3] == ["hex"]
    assert len(collect_scanned_pairs(ledger)) == 3 * 3

    revised_rules = [
        *BASE_RULES[:2],
        replace(BASE_RULES[2], min_length=32),
        SecretRule("pin", r"pin \d+"),
    ]
    revised_ledger = SecretLedger(spark, str(tmp_path), revised_rules)
    expected = {
        ("a", 1): [],
        ("b", 1): [],
        ("a", 2): ["pin"],
        ("c", 3): [],
        ("c", 4): ["access"],
    }
    assert (
        scan_secret_kinds(revised_ledger, history)
        == scan_secret_kinds(revised_ledger, history)
        == expected
    )
    assert (
        len(collect_scanned_pairs(ledger))
        == len(set(collect_scanned_pairs(ledger)))
        == 3 * 5
    )
    assert len(list(tmp_path.glob("scan=*"))) == 3


def test_failed_scan_leaves_no_ledger_entries(spark, tmp_path, monkeypatch):
    def fail_publish(*_):
        raise OSError("power cut")

    ledger = SecretLedger(spark, str(tmp_path))
    docs = make_documents(spark, ROWS[:1])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(HadoopDirectory, "publish_as", fail_publish)
        ledger.scan(docs)
    assert collect_scanned_pairs(ledger) == []
    assert len(ledger.scan(docs).first().secrets) == 3


def test_redaction_masks_only_secrets(spark, tmp_path):
    ledger = SecretLedger(spark, str(tmp_path))
    docs = make_documents(spark, [*ROWS[:2], *ROWS[4:]])
    assert ledger.redact(make_documents(spark, [])).collect() == []
    redacted_df = ledger.redact(docs)
    expected_redacted = [
        (1, "é😀 [SECRET]' and [SECRET]."),
        (5, f"{LONG_TEXT} [SECRET]"),
    ]
    assert collect_texts(redacted_df) == to_multiset(
        [*expected_redacted, ROWS[1], *EDGE_CASE_ROWS]
    )
    assert redacted_df.filter("NOT n_chars <=> length(text)").count() == 0
    assert_columns_preserved(redacted_df, docs)
