"""Build SCD Type 2 validity periods without moving a key's entire history to a single task.

Rows are range-partitioned by (key, time) into segments of similar size. Windows run within a
segment or over one summary row per segment, never over all rows of a key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    zeroifnull,
)

from vitrine.functions.arrays import bigint_array_literal
from vitrine.operators.joins import many_to_many_join
from vitrine.operators.ordinals import range_bucket_id


def build_validity_periods(
    df: DataFrame, key_col: str, time_col: str, value: str
) -> DataFrame:
    """Return the rows where a key's `value` changes, using null-safe comparison.

    `key_col` and `time_col` must be non-null and together identify a row. `df` is read more than
    once. Adds `version_no` (from 1 for each key) and `valid_to` (the next change time, or null).
    """
    rows = df.withColumns(
        {"_key": col(key_col), "_time": col(time_col), "_value": struct(value)}
    )
    rows = rows.withColumn("_stretch", range_bucket_id(df, [key_col, time_col]))
    # Only a segment's first and last keys can span segments, so both broadcast tables have at
    # most two rows per segment, and `range_bucket_id` limits the number of segments.
    segment_ends = rows.groupBy("_stretch").agg(
        array(F.min("_key"), F.max("_key")).alias("keys")
    )
    boundary_keys = broadcast(segment_ends.select(explode("keys").alias("_key")))
    boundaries = broadcast(
        _segment_boundaries(_runs(rows.join(boundary_keys, "_key", "left_semi")))
    )

    changes = (
        _runs(rows)
        .join(boundaries, ["_key", "_stretch"], "left")
        .filter("_changes_before IS NULL OR _time >= _first_change")
    )
    version_no = zeroifnull("_changes_before") + row_number().over(_segment_window())
    valid_to = coalesce(lead("_time").over(_segment_window()), "_next_change")
    return changes.select(
        *df.columns, version_no.alias("version_no"), valid_to.alias("valid_to")
    )


def point_in_time_join(
    events: DataFrame, periods: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join each event to its key's periods that contain its `moment`. Stage both inputs first.

    Periods are half-open intervals [`valid_from`, `valid_to`). Both bounds and `moment` must be
    bigints within 2^60 of zero. Each period maps to at most two bins, with the bin size based on
    its length, and each event probes one bin per size. This avoids comparing a hot key's events
    against all of its periods.
    """
    sized_periods = periods.withColumn(
        "_grid", expr("least(4 * len(hex(valid_to - valid_from)), 62L)")
    )
    bin_shifts = bigint_array_literal(
        shift for (shift,) in sized_periods.select("_grid").distinct().collect()
    )
    bins_expr = "sequence(shiftright(valid_from, int(_grid)), shiftright(valid_to - 1, int(_grid)))"
    probes = events.withColumn("_grid", explode(bin_shifts))
    candidates = many_to_many_join(
        probes.withColumn("_cell", expr("shiftright(moment, int(_grid))")),
        sized_periods.withColumn("_cell", explode(expr(bins_expr))),
        [*on, "_grid", "_cell"],
        spread_left_by=events.columns,
        spread_right_by=periods.columns,
    )
    return candidates.filter("valid_from <= moment AND moment < valid_to").drop(
        "_grid", "_cell"
    )


def _segment_window() -> WindowSpec:
    return Window.partitionBy("_key", "_stretch").orderBy("_time")


def _runs(df: DataFrame) -> DataFrame:
    """Return the first row of each run of equal values within a key and segment."""
    is_unchanged = lag("_value").over(_segment_window()).eqNullSafe(col("_value"))
    return df.withColumn("_repeats", is_unchanged).filter("NOT _repeats")


def _segment_boundaries(runs: DataFrame) -> DataFrame:
    """Compute the first change, prior change count and next change for each key and segment.

    A segment's first run is not a change if it continues the previous segment's last run.
    """
    summaries = (
        runs.withColumn("_next_run", lead("_time").over(_segment_window()))
        .groupBy("_key", "_stretch")
        .agg(
            count("*").alias("runs"),
            F.min("_time").alias("first_run"),
            F.min("_next_run").alias("second_run"),
            min_by("_value", "_time").alias("first_value"),
            max_by("_value", "_time").alias("last_value"),
        )
    )
    asc_window = Window.partitionBy("_key").orderBy("_stretch")
    desc_window = Window.partitionBy("_key").orderBy(desc("_stretch"))
    preceding_window = asc_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    is_continuation = lag("last_value").over(asc_window) == col("first_value")
    return (
        summaries.withColumn("continues", is_continuation)
        .withColumn("_first_change", expr("if(continues, second_run, first_run)"))
        .withColumn("changes", expr("if(continues, runs - 1, runs)"))
        .select(
            "_key",
            "_stretch",
            "_first_change",
            coalesce(F.sum("changes").over(preceding_window), lit(0)).alias(
                "_changes_before"
            ),
            F.min("_first_change").over(following_window).alias("_next_change"),
        )
    )
