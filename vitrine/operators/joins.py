"""Equi-joins that handle skewed join keys by salting.

Null keys never match. No broadcast hints are used; Spark broadcasts a side if it is small enough.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from vitrine.operators.columns import dedupe_columns, rename_columns
from vitrine.operators.skew import find_hot_keys
from vitrine.session import run_concurrently, shuffle_partitions

# Join types for which replicating the lookup rows doesn't affect the result.
LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join `df` to a `lookup` table that has one or a few rows per key.

    Rows with a hot key, including null, are salted by the `spread_by` columns. Only the lookup
    rows for hot keys are replicated, once per salt.
    """
    if how not in LOOKUP_JOIN_TYPES:
        raise ValueError(f"how must be one of {LOOKUP_JOIN_TYPES}, got {how!r}")
    hot_keys = find_hot_keys(df, on)
    if not hot_keys:
        return df.join(lookup, list(on), how)
    salted = df.withColumn("_salt", hot_keys.own_salt(spread_by))
    replicated = lookup.withColumn("_salt", hot_keys.every_salt())
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    *,
    spread_left_by: Sequence[str],
    spread_right_by: Sequence[str],
) -> DataFrame:
    """Inner join two DataFrames that may have hot keys on either or both sides.

    Each side is salted independently, which distributes a hot key's output across tasks by
    (left salt, right salt). Overlapping non-key columns get the suffixes `_x` and `_y`.
    """
    spark = left.sparkSession
    left_hot_keys, right_hot_keys = run_concurrently(
        spark, lambda df: find_hot_keys(df, on), [left, right]
    )
    if not left_hot_keys and not right_hot_keys:
        return join_with_suffixes(left, right, on)
    left = left.withColumn("_left_salt", left_hot_keys.own_salt(spread_left_by))
    left = left.withColumn("_right_salt", right_hot_keys.every_salt())
    right = right.withColumn("_right_salt", right_hot_keys.own_salt(spread_right_by))
    right = right.withColumn("_left_salt", left_hot_keys.every_salt())
    salted_key = [*on, "_left_salt", "_right_salt"]
    # An explicit partition count stops AQE from coalescing partitions whose input looks small.
    num_partitions = shuffle_partitions(spark)
    left = left.repartition(num_partitions, *salted_key)
    right = right.repartition(num_partitions, *salted_key)
    return join_with_suffixes(left, right, salted_key).drop("_left_salt", "_right_salt")


def join_with_suffixes(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames, suffixing overlapping non-key columns with `_x` and `_y`."""
    overlapping_cols = (set(left.columns) & set(right.columns)) - set(on)
    left = rename_columns(left, {name: f"{name}_x" for name in overlapping_cols})
    right = rename_columns(right, {name: f"{name}_y" for name in overlapping_cols})
    return left.join(right, list(on))


def zip_by_position(dfs: Sequence[DataFrame], position_col: str) -> DataFrame:
    """Full outer join DataFrames on `position_col`, padding the shorter ones with nulls.

    If a column name appears in several DataFrames, the first occurrence is kept.
    """
    return dedupe_columns(
        reduce(lambda left, right: left.join(right, position_col, "full"), dfs)
    )
