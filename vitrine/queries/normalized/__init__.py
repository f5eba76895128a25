"""Queries that build and load the tables of the normalized model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from vitrine.plans import normalized, positional
from vitrine.queries.inputs import (
    artifacts,
    read_catalogue,
    load_landed_artifacts,
    new_warehouse,
    get_session_database,
)

PREVIEW_ROWS = 1_500


def norm_main_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the header table, with one row per record."""
    return normalized.MAIN_TABLE.build(artifacts(spark, data_dir))


def norm_item_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of each record's accession number, credit line, source and rights."""
    return normalized.ITEM_DESCRIPTION.build(artifacts(spark, data_dir))


def item_description_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legacy item descriptions, joined by row number, and flag misaligned rows."""
    return positional.descriptions_by_position(read_catalogue(spark, data_dir))


def norm_obj_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of complete notes."""
    return normalized.OBJ_TYPE.build(artifacts(spark, data_dir))


def norm_physical_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of physical descriptions, including incomplete rows."""
    return normalized.PHYSICAL_DESCRIPTION.build(artifacts(spark, data_dir))


def norm_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of makers, owners and other names."""
    return normalized.HISTORY.build(artifacts(spark, data_dir))


def norm_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of complete media elements."""
    return normalized.MEDIA.build(artifacts(spark, data_dir))


def norm_media_resource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of image files of known size, with a foreign key to the media element."""
    return normalized.MEDIA_RESOURCE.build(artifacts(spark, data_dir))


def norm_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of each record's first location."""
    return normalized.ORIGIN.build(artifacts(spark, data_dir))


def preview_loaded_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all notes to a new table, and return a preview with the number of rows written."""
    warehouse = new_warehouse(spark)
    table = normalized.OBJ_TYPE
    rows_written = warehouse.append(
        table.name, table.build(artifacts(spark, data_dir))
    ).count()
    preview = warehouse.read(table.name).orderBy(table.primary_key).limit(PREVIEW_ROWS)
    return preview.withColumn("rows_written", lit(rows_written).cast("bigint"))
