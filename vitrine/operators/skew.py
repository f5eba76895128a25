"""Mitigate data skew by salting hot keys to distribute their rows across tasks.

Adaptive query execution (AQE) can't split a skewed key when one side of a join comes directly from
an aggregation, or when a small input fans out to a large output. Both are common in the models.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

from vitrine.functions.arrays import bigint_array_literal
from vitrine.session import shuffle_partitions

ROWS_PER_SALT = 1_000
SALTS_PER_TASK = 4
# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
SAMPLE_FRACTION = 0.05


@dataclass(frozen=True)
class HotKeys:
    """Salt counts for hot keys, indexed by key hash. All other keys have a single salt.

    The counts affect only partitioning, so a missed or misidentified hot key never changes results.
    """

    key: Sequence[str]
    salts: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.salts)

    def own_salt(self, spread_by: Sequence[str]) -> Column:
        """Return a row's salt. It is hash-based, so it is deterministic across task retries."""
        return pmod(xxhash64(*spread_by), self._salt_count())

    def every_salt(self) -> Column:
        """Return an explode expression that replicates a row once per salt of its key."""
        return explode(sequence(lit(0), self._salt_count() - 1))

    def _salt_count(self) -> Column:
        salt_counts = map_from_arrays(
            bigint_array_literal(self.salts), bigint_array_literal(self.salts.values())
        )
        return coalesce(try_element_at(salt_counts, _key_hash(self.key)), lit(1))


def find_hot_keys(df: DataFrame, key: Sequence[str]) -> HotKeys:
    """Estimate the most frequent keys, including null, by sampling the key columns in one pass."""
    samples_per_salt = ROWS_PER_SALT * SAMPLE_FRACTION
    max_salts = SALTS_PER_TASK * shuffle_partitions(df.sparkSession)
    top_keys = (
        df.select(_key_hash(key).alias("key_hash"))
        .sample(SAMPLE_FRACTION, seed=0)
        .groupBy("key_hash")
        .count()
        .filter(col("count") > samples_per_salt)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    salt_counts = {
        key_hash: min(math.ceil(count / samples_per_salt), max_salts)
        for key_hash, count in top_keys
    }
    return HotKeys(key, salt_counts)


def _key_hash(key: Sequence[str]) -> Column:
    """Hash the key columns as strings so that int and bigint join keys hash identically."""
    return xxhash64(*(col(name).cast("string") for name in key))
