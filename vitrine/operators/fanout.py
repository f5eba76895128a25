"""Cartesian products of a parent row's child arrays, equivalent to joining the child tables."""

import math
from collections.abc import Iterable, Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    call_function,
    col,
    count_if,
    explode,
    get,
    least,
    lit,
    sequence,
    when,
)

from vitrine.operators.profiling import summary_rows, total
from vitrine.session import shuffle_partitions

ROWS_PER_SLICE = 10_000


def product(counts: Iterable[Column]) -> Column:
    """Return the product of `counts` as a bigint."""
    return math.prod(counts, start=lit(1).cast("bigint"))


def explode_combinations(
    df: DataFrame,
    array_cols: Sequence[str],
    *,
    distribute_by: Sequence[Column | str],
    sort_by: Sequence[str],
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Explode the Cartesian product of `array_cols`, replacing each array with one element per row.

    Only the compact parent rows are shuffled and sorted, never the product. Each parent's
    combinations are indexed and split into slices to distribute a very large product across
    tasks. Within a partition, rows are ordered by `sort_by`, then by position in the first array,
    then in the second, and so on.
    """
    count, start = col("_count"), col("_start")
    slice_starts = when(count > 0, sequence(lit(0), count - 1, lit(rows_per_slice)))
    slice_indices = sequence(start, least(start + rows_per_slice, count) - 1)
    combinations = (
        df.withColumn("_count", product(map(array_size, array_cols)))
        .withColumn("_start", explode(slice_starts))
        .repartition(shuffle_partitions(df.sparkSession), *distribute_by, start)
        .sortWithinPartitions(*sort_by, start)
        .withColumn("_number", explode(slice_indices))
    )
    # Decode the combination index as a mixed-radix number whose digits are the array indices.
    elements, quotient = {}, col("_number")
    for name in reversed(array_cols):
        size = array_size(name)
        elements[name] = get(name, (quotient % size).cast("int"))
        quotient = call_function("div", quotient, size)
    return combinations.withColumns(elements).drop("_count", "_start", "_number")


def join_cardinality(
    child_counts: DataFrame, steps: Sequence[Sequence[str]]
) -> DataFrame:
    """Compute the cardinality of a chain of joins on one parent key without executing them.

    `child_counts` has one row per parent and one count column per child table. Each step lists
    the tables joined so far. Returns the one-based `step`, its `row_count` and the number of
    remaining parents as `record_count`.
    """

    def build_step_metrics(step: int, tables: Sequence[str]) -> dict[str, Column]:
        fanout = product(map(col, tables))
        return {
            "step": lit(step),
            "row_count": total(fanout),
            "record_count": count_if(fanout > 0),
        }

    return summary_rows(
        child_counts, starmap(build_step_metrics, enumerate(steps, start=1))
    )
