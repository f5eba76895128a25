"""Size-bounded sampling for model training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from vitrine.scratch import stage

NUM_HASH_RANKS = 2**62


def bounded_sample(
    df: DataFrame, key_columns: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample at most `max_rows` distinct rows by a hash of `key_columns`.

    Smaller inputs return all their distinct rows. The sample is deterministic and independent of
    row order and partitioning.
    """
    rank = pmod(xxhash64(*key_columns), lit(NUM_HASH_RANKS))
    sample = stage(
        df.filter(
            rank < NUM_HASH_RANKS * max_rows // max(df.count(), max_rows)
        ).distinct()
    )
    # Hash sampling may slightly exceed `max_rows`, so trim the excess.
    row_hash = xxhash64(*df.columns)
    lowest_hashes = (
        sample.select(row_hash.alias("rank")).orderBy("rank").limit(max_rows)
    )
    return sample.filter(row_hash <= lit(lowest_hashes.agg(F.max("rank")).first()[0]))
