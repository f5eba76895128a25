"""Compute the models' sizes and dropped rows without building them.

An artifact's row count in a table can be derived from its nested arrays, and its fact row count is
the product of those counts, so even the fact table is sized in one scan of the catalogue.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    get,
    isnull,
    least,
    lit,
    try_divide,
    when,
)

from vitrine.functions.conditions import all_matching_labels
from vitrine.operators.columns import union_all
from vitrine.operators.fanout import join_cardinality, product
from vitrine.operators.joins import lookup_join
from vitrine.operators.ordinals import head
from vitrine.operators.profiling import summary_rows, total
from vitrine.plans import normalized, serving, star
from vitrine.plans.artifacts import Level, number_artifacts
from vitrine.schema import RECORD_ORDER
from vitrine.scratch import stage

_DIMENSIONS = [table.name for table in star.DIMENSIONS]


def model_shapes(artifacts: DataFrame) -> DataFrame:
    """Return `row_count` and `column_count` for the 18 tables, before rejection or publishing."""

    def build_shape(name: str, row_count: Column, num_cols: int) -> dict[str, Column]:
        return {
            "table_name": lit(name),
            "row_count": row_count,
            "column_count": lit(num_cols),
        }

    tables = {f"norm_{table.name}": table for table in normalized.TABLES}
    counts = artifacts.withColumns(
        {name: table.row_count() for name, table in tables.items()}
    )
    tables |= {table.name: table for table in star.DIMENSIONS}
    shapes = [
        build_shape(name, total(name), len(table.columns))
        for name, table in tables.items()
    ]
    shapes.append(build_shape(star.FACT, total("fact_rows"), len(star.FACT_SCHEMA)))

    items = serving.serving_items(artifacts, ["media_url"])
    item_shape = build_shape(serving.ITEMS, count("*"), len(serving.ITEM_COLUMNS))
    return summary_rows(_with_star_counts(counts), shapes).union(
        summary_rows(items, [item_shape])
    )


def profile_fact_joins(artifacts: DataFrame) -> DataFrame:
    """Count the rows and records left after each step of a join-based fact table build.

    The steps join the two media dimensions; the other six, one at a time; those two results; and
    finally the records themselves, which adds no rows.
    """
    media_dims = _DIMENSIONS[:2]
    other_dims = _DIMENSIONS[2:]
    _, *steps = accumulate([name] for name in other_dims)
    return join_cardinality(
        _with_star_counts(artifacts), [media_dims, *steps, _DIMENSIONS, _DIMENSIONS]
    )


def largest_fanouts(artifacts: DataFrame, n: int) -> DataFrame:
    """Return the top `n` records by fact row count, each with its `share` of the fact table."""
    counts = stage(
        _with_star_counts(artifacts).select(
            *RECORD_ORDER,
            "id",
            col(star.DIM_MEDIA.name).alias("media_rows"),
            col(star.DIM_MEDIA_RESOURCE.name).alias("resource_rows"),
            "fact_rows",
        )
    )
    share = col("fact_rows") / counts.agg(F.sum("fact_rows")).scalar()
    records_in_fact = number_artifacts(counts, [Level.RECORD]).filter("fact_rows > 0")
    fanouts = records_in_fact.select(
        "main_id", "id", "media_rows", "resource_rows", "fact_rows"
    )
    return head(fanouts, [desc("fact_rows"), "main_id"], n, first=1).withColumn(
        "share", share
    )


def find_missing_dimensions(artifacts: DataFrame) -> DataFrame:
    """Return one row per record and missing `dimension` that excludes it from the fact table."""
    missing = all_matching_labels(
        {table.name: table.row_count() == 0 for table in star.DIMENSIONS}
    )
    numbered = number_artifacts(
        artifacts.withColumn("lacking", missing), [Level.RECORD]
    )
    return numbered.select(
        "main_id", explode("lacking").alias("dimension"), "id", "unitcode"
    )


def count_unreferenced_dimension_rows(artifacts: DataFrame) -> DataFrame:
    """Return the `row_count` per `dimension` and the number of rows that no fact row references.

    A published dimension has no `main_id`, so these rows can't be traced back to their artifact.
    """

    def build_metrics(name: str) -> dict[str, Column]:
        unreachable_count = total(when(col("fact_rows") == 0, col(name)))
        return {
            "dimension": lit(name),
            "row_count": total(name),
            "unreachable_count": unreachable_count,
            "unreachable_share": try_divide(unreachable_count, total(name)),
        }

    return summary_rows(_with_star_counts(artifacts), map(build_metrics, _DIMENSIONS))


def unserved_files(artifacts: DataFrame) -> DataFrame:
    """Return normalized-model files with no serving item, each with the first matching `reason`.

    The reason is `incomplete` if the file's record or media element is missing a value,
    `undescribed` if its id has no description row, and otherwise `url_taken` (an earlier file has
    the same URL).
    """
    described = serving.get_first_descriptions(artifacts, []).withColumn(
        "is_described", lit(True)
    )
    flagged = artifacts.withColumn("is_complete", serving.SERVED_FILES.kept_flags())
    reason = (
        when(~get("is_complete", "position"), "incomplete")
        .when(isnull("is_described"), "undescribed")
        .otherwise("url_taken")
    )
    files = normalized.MEDIA_RESOURCE.build_without_keys(
        lookup_join(flagged, described, ["id"], "left", spread_by=RECORD_ORDER),
        *RECORD_ORDER,
        col("position").alias("file_position"),
        "id",
        reason.alias("reason"),
    )
    served = serving.serving_items(artifacts, serving.FILE_ORDER)
    unserved = files.join(served, served.columns, "left_anti")
    return unserved.select(*serving.FILE_ORDER, "id", "url", "reason")


def reconcile(artifacts: DataFrame) -> DataFrame:
    """Reconcile each id's source record count with its row counts in the three models."""
    model_counts = _with_star_counts(artifacts.dropna(subset="id")).select(
        "id",
        lit(1).alias("record_count"),
        normalized.MEDIA_RESOURCE.row_count().alias("normalized_files"),
        col(star.DIM_MEDIA_RESOURCE.name).alias("star_files"),
        "fact_rows",
    )
    serving_counts = serving.serving_items(artifacts, ["id"]).withColumn(
        "served_items", lit(1)
    )
    counts = union_all([model_counts, serving_counts])
    return (
        counts.groupBy("id")
        .agg(*(total(name).alias(name) for name in counts.columns if name != "id"))
        .withColumn(
            "in_all_models", least("normalized_files", "fact_rows", "served_items") > 0
        )
    )


def _with_star_counts(artifacts: DataFrame) -> DataFrame:
    """Add one row count column per dimension, named after it, and their product as `fact_rows`."""
    counts = artifacts.withColumns(
        {table.name: table.row_count() for table in star.DIMENSIONS}
    )
    return counts.withColumn("fact_rows", product(map(col, _DIMENSIONS)))
