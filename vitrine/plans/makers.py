"""A dimension of distinct makers, and the weighted bridge table that links it to records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    count,
    nullifzero,
    posexplode,
)

from vitrine.operators.dedupe import distinct_values
from vitrine.operators.joins import lookup_join
from vitrine.plans.artifacts import Level, number_artifacts
from vitrine.plans.star import DIM_MANUFACTURER


def maker_mentions(artifacts: DataFrame) -> DataFrame:
    """Return one row per record and distinct `maker`. Each record's weights sum to 1."""
    with_makers = artifacts.withColumn(
        "makers", DIM_MANUFACTURER.kept_elements()["content"]
    )
    return (
        number_artifacts(with_makers, [Level.RECORD])
        .withColumn("weight", 1 / nullifzero(array_size(array_distinct("makers"))))
        .select("main_id", "weight", posexplode("makers").alias("position", "maker"))
        .groupBy("main_id", "maker", "weight")
        .agg(
            F.min("position").alias("position"),
            count("*").cast("int").alias("mention_count"),
        )
    )


def maker_dimension(mentions: DataFrame) -> DataFrame:
    """Return each distinct `maker` with a consecutive `maker_key` in order of first appearance."""
    makers = distinct_values(mentions, "maker", ["main_id", "position"], "maker_key")
    return makers.select("maker_key", "maker")


def maker_bridge(mentions: DataFrame, dimension: DataFrame) -> DataFrame:
    """Build the bridge table by looking up each mention's `maker_key`."""
    joined = lookup_join(mentions, dimension, ["maker"], "inner", spread_by=["main_id"])
    return joined.select("main_id", "maker_key", "maker", "mention_count", "weight")
