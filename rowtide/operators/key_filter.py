"""A Bloom filter of changed keys that lets consumers flag potentially stale rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from rowtide.files import HadoopDirectory
from rowtide.model import ChangeLog
from rowtide.scaling.bloom import BLOCKS_SCHEMA, DEFAULT_BITS_PER_KEY, BloomLayout

_METADATA_FILE = "_filter.json"


def write_key_filter(
    log: ChangeLog, start: int, path: str, bits_per_key: int = DEFAULT_BITS_PER_KEY
) -> None:
    """Write a Bloom filter of the keys changed after `start`."""
    changed_keys = log.after(start).select(*log.keys)
    layout = BloomLayout.fitting(changed_keys, bits_per_key)
    layout.build(changed_keys).write.parquet(path)
    HadoopDirectory(changed_keys.sparkSession, path).write_note(
        _METADATA_FILE, asdict(layout)
    )


def mark_maybe_changed(df: DataFrame, keys: Sequence[str], path: str) -> DataFrame:
    """Add `maybe_changed` using only the stored Bloom filter. It is true for every changed key, and never null."""
    spark = df.sparkSession
    layout = BloomLayout(**HadoopDirectory(spark, path).read_note(_METADATA_FILE))
    return layout.probe(
        df, keys, spark.read.schema(BLOCKS_SCHEMA).parquet(path), "maybe_changed"
    )
