"""Deduplicate to one row per key, using an explicit ordering in which nulls sort first.

These operators use aggregations rather than windows: partial aggregation before the shuffle
reduces a hot key to one row per task. Null keys form a single group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, max_by, min_by, struct

from vitrine.functions.text import fingerprint
from vitrine.operators.columns import quoted
from vitrine.operators.ordinals import add_row_ordinal
from vitrine.scratch import stage


def keep_first(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`."""
    return _keep_one_per_key(df, key_cols, order_by, min_by)


def keep_last(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row for each key, ordered by `order_by`."""
    return _keep_one_per_key(df, key_cols, order_by, max_by)


def distinct_rows(
    df: DataFrame,
    compare_cols: Sequence[str],
    order_by: Sequence[str],
    output_cols: Sequence[str],
) -> DataFrame:
    """Deduplicate rows on `compare_cols`, including their nested fields.

    Returns `order_by` and `output_cols` from the first occurrence, plus `copy_count`. Only a
    fingerprint of the compared values is shuffled, not the values themselves.
    """
    first_row = min_by(struct(*order_by, *output_cols), struct(*order_by))
    return (
        df.groupBy(fingerprint(*compare_cols))
        .agg(first_row.alias("earliest"), count("*").alias("copy_count"))
        .select("earliest.*", "copy_count")
    )


def distinct_values(
    df: DataFrame, column: str, order_by: Sequence[str], ordinal_col: str
) -> DataFrame:
    """Number a column's distinct values, including null, from 0 in order of first occurrence.

    Returns `ordinal_col`, the value and the `order_by` columns of its first occurrence.
    """
    first_rows = stage(keep_first(df.select(column, *order_by), [column], order_by))
    return add_row_ordinal(first_rows, order_by, ordinal_col).select(
        ordinal_col, column, *order_by
    )


def _keep_one_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    payload = struct(*(quoted(name) for name in df.columns if name not in key_cols))
    deduped = df.groupBy(*key_cols).agg(
        agg_func(payload, struct(*order_by)).alias("_rest")
    )
    return deduped.select(*key_cols, "_rest.*").select(*map(quoted, df.columns))
