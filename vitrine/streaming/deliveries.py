"""Streaming jobs that incrementally update tables from delivered records.

Deliveries can be duplicated and arrive arbitrarily late, so no watermark could safely evict Spark
state. These jobs keep their state in warehouse tables instead of Spark's state store, so executor
memory doesn't grow over time. Results are independent of arrival order and batch size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions.conditions import all_not_null
from vitrine.functions.times import timestamp_to_epoch, week_start
from vitrine.plans.artifacts import to_artifacts
from vitrine.plans.normalized import HEADER_COLUMNS, MEDIA_RESOURCE
from vitrine.plans.serving import ITEM_KEY, change_order, build_item_changes
from vitrine.schema import DELIVERY_ORDER
from vitrine.sinks.warehouse import Warehouse
from vitrine.streaming.batches import (
    NUM_KEY_PARTITIONS,
    KeyedTable,
    start_micro_batch_query,
    deduplicate_across_batches,
)

LATEST_RECORDS_TABLE = "latest_records"
LIVE_ITEMS_TABLE = "live_items"
MEDIA_FILES_TABLE = "delivered_media_files"
MEDIA_FILE_KEY = ("delivery_id", "media_position", "resource_position")
MEDIA_FILES_SEEN_IDS_TABLE = "delivered_media_files_seen"
BATCH_QUALITY_TABLE = "delivery_quality_by_batch"
QUALITY_SEEN_IDS_TABLE = "delivery_quality_seen"
LATE_AFTER_SECONDS = 7 * 24 * 60 * 60


def maintain_latest_records(
    deliveries_df: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    parts: int = NUM_KEY_PARTITIONS,
) -> StreamingQuery:
    """Upsert the latest delivered version of each id, as a full record, into `latest_records`."""
    table = KeyedTable(
        LATEST_RECORDS_TABLE, ["id"], ["lastTimeUpdated", *DELIVERY_ORDER], parts=parts
    )
    return table.follow(deliveries_df.filter("id IS NOT NULL"), warehouse, interval)


def append_media_files(
    deliveries_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append each delivery's complete image files to `delivered_media_files` exactly once."""
    media_files_df = MEDIA_RESOURCE.build_without_keys(
        to_artifacts(deliveries_df),
        "id",
        "delivery_id",
        col("element.parent_position").alias("media_position"),
        col("element.child_position").alias("resource_position"),
    )
    warehouse.create(MEDIA_FILES_TABLE, media_files_df.schema)

    def write_batch(batch_df: DataFrame, batch_id: int, txn: Warehouse) -> None:
        new_df = deduplicate_across_batches(
            batch_df, "delivery_id", txn, MEDIA_FILES_SEEN_IDS_TABLE
        )
        txn.append(MEDIA_FILES_TABLE, new_df, batch=batch_id)

    return start_micro_batch_query(
        media_files_df, warehouse, MEDIA_FILES_TABLE, write_batch, interval
    )


def monitor_weekly_quality(
    deliveries_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append per-batch metrics for `get_weekly_quality_metrics`, counting each delivery once.

    A delivery is late if it arrived more than a week after the record was updated, and incomplete
    if any header column is null.
    """
    received_at = col("received_at")
    is_late = (
        col("lastTimeUpdated") < timestamp_to_epoch(received_at) - LATE_AFTER_SECONDS
    )
    quality_flags_df = deliveries_df.select(
        "delivery_id",
        week_start(received_at).alias("week_start"),
        col("unitCode").alias("unitcode"),
        is_late.alias("late"),
        (~all_not_null(HEADER_COLUMNS)).alias("incomplete"),
    )
    warehouse.create(
        BATCH_QUALITY_TABLE, _aggregate_quality_metrics(quality_flags_df).schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int, txn: Warehouse) -> None:
        new_df = deduplicate_across_batches(
            batch_df, "delivery_id", txn, QUALITY_SEEN_IDS_TABLE
        )
        txn.append(
            BATCH_QUALITY_TABLE, _aggregate_quality_metrics(new_df), batch=batch_id
        )

    return start_micro_batch_query(
        quality_flags_df, warehouse, BATCH_QUALITY_TABLE, write_batch, interval
    )


def get_weekly_quality_metrics(warehouse: Warehouse) -> DataFrame:
    """Return total, late and incomplete delivery counts so far, per `week_start` and `unitcode`."""
    count_columns = ("delivery_count", "late_count", "incomplete_count")
    grouped = warehouse.read(BATCH_QUALITY_TABLE).groupBy("week_start", "unitcode")
    return grouped.agg(*(F.sum(name).alias(name) for name in count_columns))


def apply_puts_and_deletes(
    deliveries_df: DataFrame,
    delete_requests_df: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    parts: int = NUM_KEY_PARTITIONS,
) -> StreamingQuery:
    """Upsert the items of delivered records into `live_items`, and delete the requested keys.

    Changes are applied in event-time order, and deletes take precedence on equal timestamps.
    """
    changes_df = build_item_changes(to_artifacts(deliveries_df), delete_requests_df)
    table = KeyedTable(LIVE_ITEMS_TABLE, ITEM_KEY, change_order(), "deleted", parts)
    return table.follow(changes_df, warehouse, interval)


def _aggregate_quality_metrics(quality_flags_df: DataFrame) -> DataFrame:
    return quality_flags_df.groupBy("week_start", "unitcode").agg(
        count("*").alias("delivery_count"),
        count_if("late").alias("late_count"),
        count_if("incomplete").alias("incomplete_count"),
    )
