"""Queries that build, size and load the dimension and fact tables of the star schema."""

from pyspark.sql import DataFrame, SparkSession

from vitrine.analytics import sizing
from vitrine.operators.columns import union_labelled
from vitrine.plans import positional, star
from vitrine.plans.table import ModelTable
from vitrine.queries.inputs import (
    artifacts,
    read_catalogue,
    load_landed_artifacts,
    new_warehouse,
)
from vitrine.session import run_concurrently

TOP_FANOUT_COUNT = 100


def star_main(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all records consecutively, and flag which content sections each has."""
    return star.build_record_index(read_catalogue(spark, data_dir))


def dim_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the media element dimension."""
    return star.DIM_MEDIA.build(artifacts(spark, data_dir))


def dim_media_resource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the image file dimension, linking each file to its parent media element."""
    return star.DIM_MEDIA_RESOURCE.build(artifacts(spark, data_dir))


def dim_physical_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension of materials, sizes and other physical descriptions."""
    return star.DIM_PHYSICAL_DESC.build(artifacts(spark, data_dir))


def dim_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manufacturer dimension, which includes names in any role."""
    return star.DIM_MANUFACTURER.build(artifacts(spark, data_dir))


def dim_setname(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the set membership dimension."""
    return star.DIM_SETNAME.build(artifacts(spark, data_dir))


def dim_creditline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the credit line dimension."""
    return star.DIM_CREDITLINE.build(artifacts(spark, data_dir))


def dim_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the notes dimension, with untruncated text."""
    return star.DIM_NOTES.build(artifacts(spark, data_dir))


def dim_invty_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inventory dimension: title, and the first object type, place and usage flag."""
    return star.DIM_INVTY_DESC.build(artifacts(spark, data_dir))


def publish_text_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the two long-text dimensions with truncated text, and return their union."""
    warehouse = new_warehouse(spark)
    source = artifacts(spark, data_dir)

    def publish(table: ModelTable) -> tuple[str, DataFrame]:
        warehouse.replace(table.name, star.publish(table, table.build(source)))
        return table.name, warehouse.read(table.name).withColumnRenamed(
            table.row_key, "row_id"
        )

    published = dict(run_concurrently(spark, publish, star.LONG_TEXT_DIMENSIONS))
    return union_labelled(published, "table_name")


def fact_artifact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table: each record's header with every combination of its dimension keys."""
    return star.fact_artifact(artifacts(spark, data_dir))


def fact_artifact_linked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a smaller fact table that joins each file only to its parent media element."""
    return star.linked_fact(artifacts(spark, data_dir))


def dim_media_resource_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legacy file dimension, joined by row number, and flag mismatched rows."""
    return positional.resources_by_position(artifacts(spark, data_dir))


def fact_artifact_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table for the legacy file dimension joined by row number."""
    return positional.fact_by_position(artifacts(spark, data_dir))


def fact_join_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cardinality after each dimension join, without building the fact table."""
    return sizing.profile_fact_joins(artifacts(spark, data_dir))


def fact_largest_fanouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 100 records by fact table fan-out."""
    return sizing.largest_fanouts(artifacts(spark, data_dir), TOP_FANOUT_COUNT)


def fact_missing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records that have no fact row, with their missing dimensions."""
    return sizing.find_missing_dimensions(artifacts(spark, data_dir))


def unreachable_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each dimension that the fact table does not reference."""
    return sizing.count_unreferenced_dimension_rows(artifacts(spark, data_dir))
