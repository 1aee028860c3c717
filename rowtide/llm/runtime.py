"""Helpers for running vectorized kernels on slices of texts in Spark's Python workers."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from rowtide.workspace import shared_folder

# Temporary arrays take tens of times a slice's size. A slice exceeds this limit only if it is a single longer text.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096


def apply_text_kernel(
    kernel: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *extra_cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `kernel` to slices of `text` and `extra_cols` in an Arrow UDF, returning a column of `return_type`."""

    def run(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        results = [
            kernel(texts[rows], *(array[rows] for array in extra_arrays))
            for rows in iter_slices(texts, slice_bytes)
        ]
        return pa.concat_arrays(results)

    ship_package(SparkSession.active().sparkContext)
    return arrow_udf(run, return_type)(sanitize_text(text), *extra_cols)


def sanitize_text(text: Column | str) -> Column:
    """Prepare text for kernels: nulls become empty strings, and invalid UTF-8 becomes replacement characters."""
    return coalesce(make_valid_utf8(text), lit(""))


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most `slice_bytes`. A text that exceeds the limit gets its own slice."""
    offsets = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy())])
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + slice_bytes, side="right"))
            - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def release_free_memory() -> None:
    """Release freed pages to the OS, since allocators retain them and Spark reuses the worker for later jobs."""
    pa.default_memory_pool().release_unused()
    # The system pool is the C library's heap, which NumPy also uses.
    pa.system_memory_pool().release_unused()


@lru_cache(maxsize=1)
def ship_package(context: SparkContext) -> None:
    """Ship the package source to the executors once per application, so it need not be installed on them."""
    package = Path(__file__).resolve().parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in sorted(package.rglob("*.py")):
            zip_file.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    temp_dir = shared_folder(SparkSession.active()).temporary_until_exit()
    name = f"{package.name}-source.zip"
    temp_dir.write_file(name, archive.getvalue())
    context.addPyFile(f"{temp_dir.qualified_path}/{name}")
