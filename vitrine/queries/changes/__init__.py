"""Change tracking for record deliveries, and the incremental loads that apply them."""

from pyspark.sql import DataFrame, SparkSession

from vitrine.jobs import incremental, star_updates
from vitrine.plans import versions
from vitrine.plans.serving import ITEM_KEY, ITEMS
from vitrine.queries.inputs import read_catalogue, read_deliveries, new_warehouse


def record_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each record's successive versions with their validity periods."""
    return versions.build_version_history(
        read_catalogue(spark, data_dir), read_deliveries(spark, data_dir)
    )


def catalog_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivered id as new, stale, unchanged or changed."""
    return versions.build_change_report(
        read_catalogue(spark, data_dir), read_deliveries(spark, data_dir)
    )


def upsert_latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalogue and upsert the deliveries, keeping the latest version per id."""
    warehouse = new_warehouse(spark)
    incremental.store_current_records(read_catalogue(spark, data_dir), warehouse)
    incremental.merge_deliveries(read_deliveries(spark, data_dir), warehouse)
    return warehouse.read(incremental.CURRENT_RECORDS).selectExpr(
        "id",
        "unitCode AS unitcode",
        "hash",
        "lastTimeUpdated AS lasttimeupdated",
        "title",
        "delivery_id",
        "action",
    )


def append_notes_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the notes dimension and append new artifacts' notes, preserving existing keys."""
    warehouse = new_warehouse(spark)
    incremental.store_notes_dimension(read_catalogue(spark, data_dir), warehouse)
    incremental.append_new_notes(read_deliveries(spark, data_dir), warehouse)
    return warehouse.read(incremental.STABLE_NOTES)


def replace_changed_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each id's media and replace them where a delivery is newer, including deletions."""
    warehouse = new_warehouse(spark)
    incremental.store_current_media(read_catalogue(spark, data_dir), warehouse)
    incremental.replace_delivered_media(read_deliveries(spark, data_dir), warehouse)
    media = warehouse.read(incremental.CURRENT_MEDIA)
    return media.select("id", "position", "type", "guid", "thumbnail", "delivery_id")


def upsert_serving_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the serving table and upsert the items from the delivered records."""
    warehouse = new_warehouse(spark)
    incremental.store_items(read_catalogue(spark, data_dir), warehouse)
    incremental.upsert_delivered_items(read_deliveries(spark, data_dir), warehouse)
    output_columns = [
        "id",
        "title",
        "restriction_rights",
        "width",
        "height",
        "lasttimeupdated",
    ]
    return warehouse.read(ITEMS).select(*ITEM_KEY, *output_columns, "delivery_id")


def maintain_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, upsert the delivered artifacts, and count rows per artifact."""
    warehouse = new_warehouse(spark)
    star_updates.store_star(read_catalogue(spark, data_dir), warehouse)
    star_updates.update_star(read_deliveries(spark, data_dir), warehouse)
    return star_updates.rows_per_artifact(warehouse)
