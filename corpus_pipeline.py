"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory, which contains the
labels and the benchmark (see `rowtide.llm.jobs`). Every stage except the last preserves its input columns.
Null text is treated as an empty string, and empty input produces an empty result.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_DIR OUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from rowtide import build_session
from rowtide.llm.decontamination import drop_contaminated
from rowtide.llm.fragments import tokenizer_file
from rowtide.llm.jobs import PACKING_TOKENIZER, fit_on_training_labels, read_table
from rowtide.llm.near_duplicates import drop_near_duplicates
from rowtide.llm.packing import pack_documents
from rowtide.llm.quality import drop_low_quality
from rowtide.llm.secret_ledger import SecretLedger
from rowtide.workspace import materialize, new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a model trained on the labelled ones. Keep all rows if none are labelled."""
    return drop_low_quality(docs, fit_on_training_labels(spark, docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id in each group. Rows with a null id are always kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Each row is evaluated independently."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update `n_chars`. No rows are dropped."""
    return SecretLedger(spark, new_scratch_path(spark, "secrets")).redact(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into 1024-token sequences. Return each chunk's token ids and position."""
    return pack_documents(docs, tokenizer_file(PACKING_TOKENIZER))


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "corpus_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("out", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus_dir).write.parquet(arguments.out)
