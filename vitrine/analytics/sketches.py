"""Approximate statistics for load planning. Tasks shuffle fixed-size sketches instead of values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    char_length,
    col,
    count,
    count_if,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from vitrine.functions.arrays import join_lists
from vitrine.operators.nested import unpivot_arrays
from vitrine.plans import star
from vitrine.plans.artifacts import TEXT_LEVELS

# 2**14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14
# The relative rank error is at most 1 / 10,000.
QUANTILE_ACCURACY = 10_000
# The count error is at most 3.5 / 16,384 of all occurrences.
TRACKED_VALUES = 10_000


def estimate_distinct_counts(artifacts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return non-null and approximate distinct counts of text columns, per unit and overall.

    `scope` is `unit` or `all`. The overall estimate merges the per-unit sketches.
    """
    unpivoted = artifacts.unpivot("unitcode", list(columns), "column_name", "value")
    # Hash first: the sketch would skip empty strings, which count as values here.
    value_hash = when(isnotnull("value"), xxhash64("value"))
    per_unit = unpivoted.groupBy("column_name", "unitcode").agg(
        count("value").alias("filled"),
        hll_sketch_agg(value_hash, REGISTER_BITS).alias("sketch"),
    )
    grouping_sets = [["column_name", "unitcode"], ["column_name"]]
    estimates = per_unit.groupingSets(grouping_sets, "unitcode", "column_name").agg(
        when(grouping("unitcode") == 1, "all").otherwise("unit").alias("scope"),
        F.sum("filled").alias("filled_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
    )
    return estimates.select(
        "scope", "unitcode", "column_name", "filled_count", "distinct_estimate"
    )


def text_length_quantiles(artifacts: DataFrame, permilles: Sequence[int]) -> DataFrame:
    """Estimate length quantiles per text dimension and count values publishing would truncate."""
    text_arrays = {
        table.level: table.kept_elements()["content"]
        for table in star.DIMENSIONS
        if table.level in TEXT_LEVELS
    }
    quantiles = [permille / 1000 for permille in permilles]
    per_field = (
        unpivot_arrays(artifacts, text_arrays)
        .select("field", char_length("value").alias("length"))
        .groupBy("field")
        .agg(
            count("*").alias("value_count"),
            count_if(col("length") > star.MAX_PUBLISHED_CHARS).alias("cut_count"),
            percentile_approx("length", quantiles, QUANTILE_ACCURACY).alias(
                "char_count"
            ),
        )
    )
    per_quantile = arrays_zip(lit(list(permilles)).alias("permille"), "char_count")
    return per_field.select("field", "value_count", "cut_count", inline(per_quantile))


def find_frequent_values(artifacts: DataFrame, min_share: float) -> DataFrame:
    """Find names, sets and file URLs with an estimated share of at least `min_share` per `field`."""
    arrays = {
        "name": col("name.content"),
        "setName": col("setName.content"),
        "url": join_lists("media.resources")["url"],
    }
    # At most k values can reach `min_share`, even if every count is overestimated.
    k = int(2 / min_share)
    top_k = call_function("approx_top_k", col("value"), lit(k), lit(TRACKED_VALUES))
    return (
        unpivot_arrays(artifacts, arrays)
        .groupBy("field")
        .agg(count("*").alias("total_count"), top_k.alias("top"))
        .select("field", "total_count", inline("top").alias("value", "count_estimate"))
        .filter(col("count_estimate") >= col("total_count") * min_share)
        .select("field", "value", "total_count", "count_estimate")
    )
