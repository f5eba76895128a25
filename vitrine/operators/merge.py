"""Upserts and deletes on a keyed table, returning the updated contents.

Changes are deduplicated and staged first so that Spark knows their size. If they are small, it can
rewrite the large target table in one scan without shuffling it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct

from vitrine.operators.dedupe import keep_last
from vitrine.scratch import stage


def get_newer_rows(
    target: DataFrame,
    source: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Return the latest source row per key if the key is new or its version exceeds the target's.

    `target` must have one row per key. The added `is_new` column flags keys not in `target`.
    """
    version = struct(*version_cols)
    return stage(
        keep_last(source, key_cols, version_cols)
        .join(
            target.select(*key_cols, version.alias("_stored_rank")),
            list(key_cols),
            "left",
        )
        .withColumn("is_new", isnull("_stored_rank"))
        .filter(col("is_new") | (version > col("_stored_rank")))
        .drop("_stored_rank")
    )


def delete_by_key(target: DataFrame, keys: DataFrame) -> DataFrame:
    """Return `target` without the rows that match `keys`. Keys containing a null never match."""
    delete_keys = stage(keys.dropna().distinct())
    return target.join(delete_keys, keys.columns, "left_anti").select(*target.columns)


def upsert(target: DataFrame, changes: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Replace or insert whole rows by key. `changes` must have one row per key."""
    unchanged = target.join(changes.select(*key_cols), list(key_cols), "left_anti")
    return unchanged.select(*target.columns).unionByName(
        changes.select(*target.columns)
    )
