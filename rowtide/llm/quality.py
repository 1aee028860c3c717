"""Text quality classifier: an additive model over text features, fit on a bounded sample and applied map-side."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, xxhash64

from rowtide.llm.additive_model import AdditiveModel, BoostingConfig
from rowtide.llm.quality_features import FEATURES, feature_matrix
from rowtide.llm.runtime import apply_text_kernel
from rowtide.workspace import materialize

QUALITY_THRESHOLD = 0.5


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train a model to predict `quality` (0 or 1) from text, joining `labels` to `docs` on `doc_id`.

    Samples at most `max_examples` documents, taking those with the smallest id hashes. Only the sampled ids are
    broadcast, and only their features are collected. Null ids and labels are ignored, multiple labels for an id are
    averaged, and duplicate documents count once. With no training examples, the model scores every text 0.5.
    """
    doc_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    doc_labels = materialize(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sample_key = xxhash64("doc_id").bitwiseAND((1 << 53) - 1) / (1 << 53)
    # Downsample first so the top-k input stays on the order of `max_examples`, however many rows are labelled.
    downsampled = doc_labels.filter(sample_key * doc_labels.count() < 2 * max_examples)
    sampled_labels = downsampled.orderBy(sample_key, "doc_id").limit(max_examples)
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            "label",
            apply_text_kernel(_extract_features, "array<float>", "text").alias(
                "features"
            ),
        )
        .distinct()
        .orderBy(sample_key, "doc_id", "features")
        .limit(max_examples)
        .toArrow()
    )
    matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return AdditiveModel.fit(matrix, examples["label"].to_numpy(), boosting)


def quality_score(text: Column | str, model: AdditiveModel) -> Column:
    """Return the predicted probability of label 1 for the whole text. A null text is scored as an empty string."""
    return apply_text_kernel(partial(_score_texts, model=model), "double", text)


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep rows whose text scores at least `threshold`. Each row is scored independently, regardless of its id."""
    return docs.filter(quality_score("text", model) >= threshold)


def _extract_features(texts: pa.Array) -> pa.Array:
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES)
    return pa.ListArray.from_arrays(offsets, feature_matrix(texts).ravel())


def _score_texts(texts: pa.Array, model: AdditiveModel) -> pa.Array:
    return pa.array(model.probabilities(feature_matrix(texts)))
