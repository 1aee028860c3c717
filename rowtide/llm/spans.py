"""Span-based text replacement. A span is a struct of code point offsets: `start` and an exclusive `end`."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from rowtide.llm.runtime import apply_text_kernel


def replace_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each contiguous range covered by `spans`. Texts with null or empty spans are not sent to Python."""
    has_spans = size(spans) > 0
    rewritten = apply_text_kernel(
        partial(replace_in_texts, replacement=replacement),
        "string",
        when(has_spans, text),
        spans,
    )
    return when(has_spans, rewritten).otherwise(text)


def unwrap_with_text(wrapped: DataFrame, text: Column) -> DataFrame:
    """Flatten the `doc` struct, replacing its text and updating `n_chars`, if present, where the text changed."""
    doc = col("doc").withField("text", col("text"))
    field_types = {
        field.name: field.dataType for field in wrapped.schema["doc"].dataType
    }
    if "n_chars" in field_types:
        length = when(
            col("text") != col("doc.text"),
            F.length("text").cast(field_types["n_chars"]),
        )
        doc = doc.withField("n_chars", length.otherwise(col("doc.n_chars")))
    return (
        wrapped.select("doc", text.alias("text"))
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def replace_in_texts(
    texts: pa.Array, spans: pa.Array, replacement: str = ""
) -> pa.Array:
    """Replace spans in an Arrow slice of texts. This is the kernel for `replace_spans`."""
    rewritten = [
        _replace(
            text,
            sorted((span["start"], span["end"]) for span in text_spans or ()),
            replacement,
        )
        for text, text_spans in zip(texts.to_pylist(), spans.to_pylist(), strict=True)
    ]
    return pa.array(rewritten, pa.string())


def _replace(
    text: str, sorted_spans: Iterable[tuple[int, int]], replacement: str
) -> str:
    segments, cursor = [], 0
    for start, end in sorted_spans:
        if start > cursor or not segments:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return replacement.join([*segments, text[cursor:]])
