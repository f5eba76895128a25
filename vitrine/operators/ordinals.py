"""Global row numbering without moving the table to a single partition.

An unpartitioned window runs in a single task. Instead, the sort key is split into range buckets of
similar size. A pass over only the required columns computes each bucket's total. After one shuffle,
a window within each bucket adds its running sum to the total of the preceding buckets.

`repartitionByRange` resamples its bounds each time a plan runs, so its ranges can only be totalled
after materializing the whole table. With precomputed bounds, a row's bucket is a pure function of
its key, so both passes and any task retries agree without a checkpoint.

Bounds and totals are computed eagerly, while the numbering is lazy. Call `stage` on any input that
is expensive to compute or could change between the two.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    get,
    lit,
    row_number,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from vitrine.functions.arrays import bigint_array_literal
from vitrine.session import shuffle_partitions

MIN_RANGE_ROWS = 250
RANGES_PER_TASK = 32
# These two limit what the driver collects: about a million keys, and one total per range.
MAX_RANGES = 2**16
KEYS_PER_RANGE = 16


def add_running_offsets(
    df: DataFrame, order_by: Sequence[str], weights: Mapping[str, Column]
) -> DataFrame:
    """Add a column for each entry in `weights` with its sum over all preceding rows.

    `order_by` must uniquely identify a row, and weights must not be null.
    """
    weighted = df.withColumns({"_range": range_bucket_id(df, order_by), **weights})
    range_offsets = _compute_range_offsets(weighted, list(weights))
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = {
        name: get(bigint_array_literal(range_offsets[name]), "_range")
        + F.sum(name).over(running_window)
        - col(name)
        for name in weights
    }
    return weighted.withColumns(offsets).drop("_range")


def add_row_ordinal(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Add consecutive zero-based row numbers. `order_by` must uniquely identify a row."""
    return add_running_offsets(df, order_by, {name: lit(1)})


def head(
    df: DataFrame, order_by: Sequence[Column | str], n: int, first: int = 0
) -> DataFrame:
    """Return the first `n` rows by `order_by`, with a `position` column starting at `first`."""
    position = row_number().over(Window.orderBy(*order_by)) + (first - 1)
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def range_bucket_id(df: DataFrame, order_by: Sequence[str]) -> Column:
    """Return a bucket id below `MAX_RANGES` that splits `df` into roughly equal ranges.

    Ids are non-decreasing along `order_by`. Bounds include all sort columns, so a skewed leading
    value can span several buckets. The bounds affect only load balancing, never results.
    """
    keys = df.select(*order_by)
    json_bounds = _range_bounds(keys)
    bounds = from_json(
        lit(f"[{','.join(json_bounds)}]"), ArrayType(keys.schema.toNullable())
    )

    def advance(index: Column, step: Column) -> Column:
        is_bound_reached = get(bounds, index + step - 1) <= struct(*order_by)
        return when(is_bound_reached, index + step).otherwise(index)

    # Binary search for the number of bounds at or below the row's key. Use a single expression,
    # because a chain of projections would prevent nested schema pruning in the scan.
    steps = [2**power for power in range(len(json_bounds).bit_length(), -1, -1)]
    return aggregate(lit(steps), lit(0), advance)


def _range_bounds(keys: DataFrame) -> list[str]:
    """Return sorted, JSON-encoded boundary keys that split the rows into roughly equal ranges.

    Bounds come from a sample of about `KEYS_PER_RANGE` keys per range, regardless of table size.
    """
    row_count = keys.count()
    num_partitions = shuffle_partitions(keys.sparkSession)
    num_ranges = min(
        max(row_count // MIN_RANGE_ROWS, 2),
        RANGES_PER_TASK * num_partitions,
        MAX_RANGES,
    )
    sample_size = num_ranges * KEYS_PER_RANGE
    sample = keys.sample(sample_size / max(row_count, sample_size), seed=0).dropna()
    sorted_keys = sorted(sample.select("*", to_json(struct("*"))).collect())
    return [
        sorted_keys[len(sorted_keys) * i // num_ranges][-1]
        for i in range(1, num_ranges)
        if sorted_keys
    ]


def _compute_range_offsets(
    weighted: DataFrame, names: list[str]
) -> dict[str, list[int]]:
    """Return each weight's exclusive prefix sums across the ranges (at most `MAX_RANGES`)."""
    totals = {
        range_id: sums
        for range_id, *sums in weighted.groupBy("_range").sum(*names).collect()
    }
    zeros = [0] * len(names)
    ordered_totals = [
        totals.get(range_id, zeros) for range_id in range(max(totals, default=0))
    ]
    return {
        name: list(accumulate((sums[index] for sums in ordered_totals), initial=0))
        for index, name in enumerate(names)
    }
