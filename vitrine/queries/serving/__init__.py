"""Queries that build, load and read the keyed serving table and its two join inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from vitrine.jobs.incremental import delete_items, store_items
from vitrine.jobs.lookups import answer_at_their_time, answer_requests, record_traffic
from vitrine.plans import positional, serving
from vitrine.queries.inputs import (
    artifacts,
    read_catalogue,
    read_deliveries,
    load_landed_artifacts,
    new_warehouse,
)
from vitrine.sinks.keyed import export_documents, read_documents
from vitrine.sources.tables import read_table


def serving_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the description input: physical descriptions cross-joined with names per identifier."""
    return serving.serving_descriptions(artifacts(spark, data_dir))


def serving_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the media input: every complete image file with its media element."""
    return serving.serving_media(artifacts(spark, data_dir))


def serving_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one denormalized item per file URL, with its artifact's first description."""
    return serving.serving_items(artifacts(spark, data_dir))


def serving_items_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legacy items, which join descriptions to media by row number."""
    return positional.items_by_position(artifacts(spark, data_dir))


def export_item_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the items as JSON documents for a key-value store, and read the export back."""
    warehouse = new_warehouse(spark)
    items = serving_items(spark, data_dir)
    export_documents(items, warehouse, serving.ITEM_DOCUMENTS)
    null_count = sum(isnull(f"item.{name}").cast("int") for name in items.columns)
    return read_documents(warehouse, serving.ITEM_DOCUMENTS, items.schema).select(
        "item.identifier",
        "item.media_url",
        "document",
        "item.title",
        "item.description_y",
        "item.width",
        "item.lasttimeupdated",
        null_count.alias("null_count"),
    )


def delete_items_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the serving table, delete the requested keys, and return the remaining items."""
    warehouse = new_warehouse(spark)
    store_items(read_catalogue(spark, data_dir), warehouse)
    delete_items(read_table(spark, data_dir, "delete_requests"), warehouse)
    return warehouse.read(serving.ITEMS).select(
        *serving.ITEM_KEY, "id", "title", "width", "height"
    )


def lookup_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the serving table, and look up single items or all items for an identifier."""
    warehouse = new_warehouse(spark)
    output_columns = ["media_url", "title", "thumbnail", "width", "height"]
    store_items(read_catalogue(spark, data_dir), warehouse)
    responses = answer_requests(
        read_table(spark, data_dir, "lookup_requests"), warehouse, output_columns
    )
    return responses.select("request_id", "identifier", "found", *output_columns)


def serve_item_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the serving table, record its puts and deletes, and run point-in-time lookups."""
    warehouse = new_warehouse(spark)
    output_columns = ["media_url", "id", "title", "width", "height"]
    store_items(read_catalogue(spark, data_dir), warehouse)
    deletions = read_table(spark, data_dir, "delete_requests")
    record_traffic(read_deliveries(spark, data_dir), deletions, warehouse)
    return answer_at_their_time(
        read_table(spark, data_dir, "lookup_requests"), warehouse, output_columns
    )
