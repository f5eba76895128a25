"""Exact and approximate data profiles for choosing keys, types and column widths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from vitrine.analytics import sizing, sketches
from vitrine.operators.dedupe import distinct_values
from vitrine.operators.profiling import distinct_counts, null_counts
from vitrine.plans.normalized import HISTORY
from vitrine.plans.serving import FILE_ORDER, ITEM_COLUMNS, serving_items
from vitrine.queries.inputs import artifacts
from vitrine.scratch import stage

CANDIDATE_KEYS = ("id", "hash", "docsignature")
HEAD_ITEM_COUNT = 4
LENGTH_PERMILLES = (500, 900, 990, 999)
# Midpoint of the frequencies at which a key is definitely hot (0.5%) and definitely not (0.4%).
HOT_KEY_FRACTION = 0.0045


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of every table in the three models."""
    return sizing.model_shapes(artifacts(spark, data_dir))


def candidate_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether id, hash or signature is a unique key, using exact distinct counts."""
    counts = distinct_counts(artifacts(spark, data_dir).select(*CANDIDATE_KEYS))
    return counts.withColumn("is_key", expr("distinct_count = row_count"))


def serving_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and null count of each serving attribute."""
    return null_counts(serving_items(artifacts(spark, data_dir)))


def serving_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each serving attribute's distinct values, over all items and over the first four."""
    items = stage(
        serving_items(artifacts(spark, data_dir), [*ITEM_COLUMNS, *FILE_ORDER])
    )
    head_items = items.orderBy(*FILE_ORDER).limit(HEAD_ITEM_COUNT)
    overall_counts = distinct_counts(items.drop(*FILE_ORDER)).select(
        "column_name", "distinct_count"
    )
    head_counts = distinct_counts(head_items.drop(*FILE_ORDER)).selectExpr(
        "column_name", "distinct_count AS distinct_in_first"
    )
    return overall_counts.join(head_counts, "column_name")


def name_roles_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct roles in the history table, in order of first occurrence."""
    history = HISTORY.build(artifacts(spark, data_dir))
    roles = distinct_values(history, "type", ["history_id"], "position")
    return roles.withColumnRenamed("history_id", "first_history_id")


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of ids, hashes and signatures, per unit and overall."""
    return sketches.estimate_distinct_counts(artifacts(spark, data_dir), CANDIDATE_KEYS)


def approx_text_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate length quantiles of dimension text, and count the values truncated on publish."""
    return sketches.text_length_quantiles(
        artifacts(spark, data_dir), LENGTH_PERMILLES
    ).selectExpr(
        "field", "permille", "value_count", "cut_count AS over_250_count", "char_count"
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the names, sets and file URLs that are frequent enough to skew a load."""
    return sketches.find_frequent_values(artifacts(spark, data_dir), HOT_KEY_FRACTION)
