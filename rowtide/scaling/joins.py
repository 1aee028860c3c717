"""Skew joins, where many rows may match the same lookup row. Only the skewed keys are salted."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, pmod, sequence, when

from rowtide.functions.columns import quoted
from rowtide.model import SEQ
from rowtide.scaling.sampling import SAMPLES_PER_SLICE, find_skewed_groups, is_in_groups

_SALT = "_salt"


@dataclass(frozen=True)
class SaltingPlan:
    """Salting for the join keys `on`. `heavy` maps each salt count to the hashes of the skewed keys that use it.

    Rows with a skewed key are salted by the `spread_by` columns, which should distinguish them. The
    matching lookup row is replicated once per salt, or about twice per slice in total.
    """

    on: Sequence[str]
    spread_by: Sequence[str]
    heavy: Mapping[int, Sequence[int]]

    @classmethod
    def of(
        cls, rows: DataFrame, on: Sequence[str], spread_by: Sequence[str]
    ) -> SaltingPlan:
        """Build a plan by sampling `rows`. It can be reused for any DataFrame with the same skewed keys."""
        return cls(on, spread_by, _group_by_salt_count(find_skewed_groups(rows, on)))

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "left") -> DataFrame:
        """Join `rows` to `lookup`, salting the skewed keys. Supports inner, left, semi and anti joins."""
        if not self.heavy:
            return rows.join(lookup, list(self.on), how)
        salt_count = coalesce(
            *[
                when(is_in_groups(self.on, hashes), n)
                for n, hashes in self.heavy.items()
            ],
            lit(1),
        )
        salted = rows.withColumn(
            _SALT, pmod(F.hash(*map(quoted, self.spread_by)), salt_count)
        )
        # Align the join key types, because equal values of different types hash differently.
        lookup = lookup.withColumns(
            {name: col(name).try_cast(rows.schema[name].dataType) for name in self.on}
        )
        replicated_lookup = lookup.withColumn(
            _SALT, explode(sequence(lit(0), salt_count - 1))
        )
        return salted.join(replicated_lookup, [*self.on, _SALT], how).drop(_SALT)


def spread_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join using a one-off `SaltingPlan`. If `rows` is expensive to compute, pass `like` to sample it instead."""
    return SaltingPlan.of(rows if like is None else like, on, spread_by).join(
        rows, lookup, how
    )


def salted_log_join(
    changes: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join log rows like `spread_join`, for results that don't depend on how often a change is duplicated.

    Duplicates get the same salt, so a change with enough of them to fill a slice is deduplicated before the shuffle.
    """
    skewed_groups = find_skewed_groups(changes, on, [SEQ])
    seq_counts = Counter(
        seq for samples in skewed_groups.values() for (seq,) in samples
    )
    if duplicated_seqs := [
        seq for seq, count in seq_counts.items() if count > SAMPLES_PER_SLICE
    ]:
        is_duplicated = col(SEQ).isin(duplicated_seqs)
        changes = changes.filter(~is_duplicated).unionByName(
            changes.filter(is_duplicated).distinct()
        )
    return SaltingPlan(on, [SEQ], _group_by_salt_count(skewed_groups)).join(
        changes, lookup, how
    )


def _group_by_salt_count(
    skewed_groups: Mapping[int, Sequence[tuple]],
) -> dict[int, list[int]]:
    """Group skewed key hashes by slice count, rounded up to a power of two to limit the number of cases."""
    hashes_by_salt_count = defaultdict(list)
    for key_hash, samples in skewed_groups.items():
        hashes_by_salt_count[
            1 << (len(samples) // SAMPLES_PER_SLICE).bit_length()
        ].append(key_hash)
    return hashes_by_salt_count
