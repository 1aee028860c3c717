"""Predefined jobs over a corpus directory that stores each table as `<name>.parquet`.

- `documents`: `doc_id`, `text` and any other columns.
- `labels`: `doc_id` and `quality` (0 or 1) for a subset of the documents.
- `benchmark`: `item_id` and `text` of the test items that must be excluded from training.
- `pages`: `page_id`, `url` and `html`.

Every job takes a SparkSession and the corpus directory, and returns a DataFrame. `sql/` contains DuckDB reference
queries for the jobs that can be expressed in SQL; the tests compare the two results.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from rowtide.llm import decontamination, near_duplicates, quality
from rowtide.llm.additive_model import AdditiveModel
from rowtide.llm.archive_reader import read_index, read_records, resolve_revisits
from rowtide.llm.fragments import tokenizer_file
from rowtide.llm.main_text import extract_main_text
from rowtide.llm.packing import pack_documents
from rowtide.llm.repeated_passages import remove_repeated_passages
from rowtide.llm.secret_ledger import SecretLedger
from rowtide.llm.secret_rules import BASE_RULES
from rowtide.llm.simhash import simhash, with_close_counts
from rowtide.llm.token_counts import token_count
from rowtide.workspace import new_scratch_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def expected_sql(job_name: str) -> str:
    """Return the reference SQL query for a job with its default parameters."""
    return (
        resources.files(__package__)
        .joinpath("sql", f"{job_name}.sql")
        .read_text(encoding="utf-8")
    )


def is_held_out() -> Column:
    """Flag the one-third holdout set, whose labels must not be used for training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def fit_on_training_labels(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> AdditiveModel:
    """Fit a quality model on the labelled rows of `docs`, excluding the holdout set."""
    return quality.fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality score and predicted label. Use the held-out rows to evaluate the model."""
    docs = read_table(spark, data_dir, "documents")
    score = quality.quality_score("text", fit_on_training_labels(spark, docs, data_dir))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= quality.QUALITY_THRESHOLD).cast("int")
    )


def fingerprints(spark: SparkSession, data_dir: str, radius: int = 3) -> DataFrame:
    """Compute each document's SimHash fingerprint and count the other documents within Hamming distance `radius`."""
    docs = read_table(spark, data_dir, "documents")
    return with_close_counts(
        docs.select("doc_id", simhash("text").alias("fingerprint")),
        radius,
        blocks=radius + 3,
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, using five-word shingles and a similarity of at least 0.8."""
    return near_duplicates.near_duplicate_classes(
        read_table(spark, data_dir, "documents")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap in words, the items it matches, and whether it is contaminated."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text of each web page, removing the site template and other boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def archived_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and digest of each payload in the directory's `.wacz` files, validated against record headers."""
    return resolve_revisits(read_records(read_index(spark, data_dir)))


def secret_findings(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Report each document's secrets as `kind:start:end`. Pass the `ledger` of a previous run to scan incrementally."""

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    findings = SecretLedger(spark, ledger or new_scratch_path(spark, "secrets")).scan(
        read_table(spark, data_dir, "documents")
    )
    return findings.select(
        "doc_id",
        *[
            size(filter_secrets(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_secrets(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences, and return each chunk's position and a checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    chunks = pack_documents(docs, tokenizer_file(PACKING_TOKENIZER, tokenizer_dir))
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed a context window of `limit` tokens."""
    counts = read_table(spark, data_dir, "documents").select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        token_count("text", tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir)).alias(
            "n_tokens"
        ),
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that also occur in an earlier document, and report the removed spans."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))
