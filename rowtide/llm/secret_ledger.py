"""Incremental secret scanning, backed by a ledger of which rule versions have scanned which content.

Texts are identified by their SHA-256 content hash (`blob`). Each rule version scans a blob once, no matter how many
paths or historical versions share it or how often it is submitted. When a rule is added or changed, only that rule
runs, and only on blobs it has not scanned. The ledger stores hashes and offsets, never texts or secrets.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    get,
    inline,
    lit,
    sha2,
    size,
    struct,
    transform,
    unhex,
    xxhash64,
)
from pyspark.sql.types import StructType

from rowtide.files import HadoopDirectory
from rowtide.functions.columns import empty_dataframe, quoted
from rowtide.llm.runtime import apply_text_kernel, sanitize_text
from rowtide.llm.secret_rules import (
    DEFAULT_RULES,
    FINDINGS_SCHEMA,
    SecretRule,
    scan_texts,
)
from rowtide.llm.spans import replace_spans, unwrap_with_text
from rowtide.scaling.joins import spread_join
from rowtide.scaling.sizing import prefilter_by_keys, sift
from rowtide.workspace import materialize

_ENTRY_SCHEMA = f"blob binary, rules array<string>, findings {FINDINGS_SCHEMA}"
_SCAN = "scan"


class SecretLedger:
    """A ledger stored as one atomically published directory per scan. Concurrent writers are not supported.

    Methods take `versions`: rows with a `text` column and identifying `keys`, such as a path and a commit. A null
    text is treated as the empty blob. Keys are only passed through, so they may be null or duplicated.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ):
        self.spark = spark
        self.rules = tuple(dict.fromkeys(rules))
        self._folder = HadoopDirectory(spark, path)
        self._versions = lit([rule.version for rule in self.rules]).cast(
            "array<string>"
        )

    def entries(self) -> DataFrame:
        """Return one row per scan of a `blob`, with the versions of the `rules` that ran and their `findings`."""
        if not self._folder.numbers(_SCAN):
            return empty_dataframe(self.spark, StructType.fromDDL(_ENTRY_SCHEMA))
        return (
            self.spark.read.schema(_ENTRY_SCHEMA).parquet(self._folder.path).drop(_SCAN)
        )

    def scan(self, versions: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Update the ledger and return the `keys` of each row with its `secrets`.

        Secrets are structs of `kind`, `start` and `end`, sorted by start offset and then by rule order.
        """
        hashed_versions = materialize(
            _hash_versions(versions, struct(*map(quoted, keys)), keys)
        )
        self._update(versions, hashed_versions.select("blob"))
        joined = spread_join(
            hashed_versions, self._secrets_by_blob(), ["blob"], spread_by=["place"]
        )
        return joined.select("doc.*", coalesce("secrets", array()).alias("secrets"))

    def redact(
        self,
        versions: DataFrame,
        keys: Sequence[str] = ("doc_id",),
        mask: str = "[SECRET]",
    ) -> DataFrame:
        """Update the ledger and return all rows, with the secrets in their texts replaced by `mask`.

        Only rows whose blob may have a finding are joined to the findings.
        """
        blobs = materialize(versions.select(_content_hash()))
        self._update(versions, blobs)
        secrets = self._secrets_by_blob()
        candidates, clean = sift(
            _hash_versions(versions, struct("*"), keys), secrets.select("blob")
        )
        joined = spread_join(
            candidates, secrets, ["blob"], spread_by=["place"], like=blobs
        )
        return clean.select("doc.*").union(
            unwrap_with_text(
                joined, replace_spans(col("doc.text"), col("secrets"), mask)
            )
        )

    def _update(self, versions: DataFrame, blobs: DataFrame) -> None:
        """Run each rule on the `blobs` in `versions` that its current version has not scanned yet.

        A new blob that occurs in only one row needs no deduplication, so its text is scanned without a shuffle.
        """
        scanned = (
            self.entries()
            .groupBy("blob")
            .agg(flatten(collect_list("rules")).alias("seen"))
        )
        pending_rules = coalesce(
            array_except(self._versions, "seen"), self._versions
        ).alias("rules")
        is_single = ((col("count") == 1) & col("seen").isNull()).alias("is_single")
        blob_states = materialize(
            blobs.groupBy("blob")
            .count()
            .join(scanned, "blob", "left")
            .select("blob", pending_rules, is_single)
        )
        pending = blob_states.filter(size("rules") > 0).drop("is_single")
        if pending.isEmpty():
            return
        contents = prefilter_by_keys(
            versions.select(_content_hash(), "text"), pending.select("blob")
        )
        to_dedup, new_unique = sift(
            contents, blob_states.filter("NOT is_single").select("blob")
        )
        to_scan = new_unique.withColumn("rules", self._versions).union(
            to_dedup.dropDuplicates(["blob"]).join(pending, "blob")
        )
        findings = apply_text_kernel(
            partial(scan_texts, rules=self.rules), FINDINGS_SCHEMA, "text", col("rules")
        )
        with self._folder.temporary() as temp_dir:
            staging_dir = temp_dir / "entries"
            to_scan.select("blob", "rules", findings.alias("findings")).write.parquet(
                staging_dir.path
            )
            staging_dir.publish_as(
                self._folder
                / f"{_SCAN}={max(self._folder.numbers(_SCAN), default=0) + 1}"
            )

    def _secrets_by_blob(self) -> DataFrame:
        """Return the findings of the current rules per blob, omitting blobs that have none."""
        rule_position = array_position(self._versions, col("rule"))
        findings = (
            self.entries()
            .select("blob", inline("findings"))
            .withColumn("place", rule_position)
            .filter("place > 0")
        )
        kind = get(
            lit([rule.kind for rule in self.rules]).cast("array<string>"),
            (col("place") - 1).cast("int"),
        )
        sorted_findings = array_sort(
            collect_set(struct("start", "place", "end", kind.alias("kind")))
        )
        secrets = transform(
            sorted_findings,
            lambda finding: struct(
                *[finding[f].alias(f) for f in ("kind", "start", "end")]
            ),
        )
        return materialize(findings.groupBy("blob").agg(secrets.alias("secrets")))


def _content_hash() -> Column:
    return unhex(sha2(sanitize_text("text"), 256)).alias("blob")


def _hash_versions(versions: DataFrame, doc: Column, keys: Sequence[str]) -> DataFrame:
    return versions.select(
        doc.alias("doc"), xxhash64(*map(quoted, keys)).alias("place"), _content_hash()
    )
