"""Queries that run each streaming job until it has processed all available input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull

from vitrine.operators.columns import union_all
from vitrine.plans.artifacts import to_artifacts
from vitrine.plans.serving import ITEM_KEY
from vitrine.queries.inputs import new_warehouse
from vitrine.sources.tables import stream_table
from vitrine.streaming import deliveries, lines


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed lines into record and quarantine tables, and count both per file."""
    warehouse = new_warehouse(spark)
    lines.ingest_lines(
        stream_table(spark, data_dir, "landed_lines"), warehouse
    ).awaitTermination()
    ingested = union_all(
        map(warehouse.read, [lines.INGESTED_RECORDS_TABLE, lines.BAD_LINES])
    )
    return ingested.groupBy("file_key").agg(
        count_if(isnull("reason")).alias("record_count"),
        count("reason").alias("bad_count"),
        F.max("lastTimeUpdated").alias("last_updated"),
    )


def stream_media_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the image files of each delivery, deduplicating redeliveries."""
    warehouse = new_warehouse(spark)
    deliveries.append_media_files(
        _stream_deliveries(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.read(deliveries.MEDIA_FILES_TABLE).select(
        *deliveries.MEDIA_FILE_KEY, "id", "label", "url", "width", "height"
    )


def stream_latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest delivered version of every artifact."""
    warehouse = new_warehouse(spark)
    deliveries.maintain_latest_records(
        _stream_deliveries(spark, data_dir), warehouse
    ).awaitTermination()
    latest = to_artifacts(warehouse.read(deliveries.LATEST_RECORDS_TABLE))
    return latest.select(
        "id", "delivery_id", "lasttimeupdated", "hash", "title", "identifier"
    )


def stream_weekly_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, late and incomplete deliveries per week and unit."""
    warehouse = new_warehouse(spark)
    deliveries.monitor_weekly_quality(
        _stream_deliveries(spark, data_dir), warehouse
    ).awaitTermination()
    return deliveries.get_weekly_quality_metrics(warehouse)


def stream_keyed_puts_and_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply delivered items and delete requests to a keyed table in event-time order."""
    warehouse = new_warehouse(spark)
    puts = _stream_deliveries(spark, data_dir)
    deletes = stream_table(spark, data_dir, "delete_requests")
    deliveries.apply_puts_and_deletes(puts, deletes, warehouse).awaitTermination()
    return warehouse.read(deliveries.LIVE_ITEMS_TABLE).select(
        *ITEM_KEY, "delivery_id", "received_at", "id", "title", "width", "height"
    )


def _stream_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "record_deliveries")
