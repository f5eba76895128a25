"""Incremental jobs that apply deliveries and requests to stored tables without a full reload.

Each `store_` function performs a table's initial load. All other jobs are idempotent: reapplying
the same input, even after an interrupted run, has no further effect.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, zeroifnull

from vitrine.jobs import star_updates
from vitrine.operators.columns import add_missing_columns
from vitrine.operators.dedupe import keep_first, keep_last
from vitrine.operators.joins import lookup_join
from vitrine.operators.merge import delete_by_key, get_newer_rows, upsert
from vitrine.plans.artifacts import Level, number_artifacts, to_artifacts
from vitrine.plans.normalized import MEDIA
from vitrine.plans.serving import (
    ITEM_KEY,
    ITEMS,
    serving_items,
    build_per_artifact_items,
)
from vitrine.plans.star import DIM_NOTES
from vitrine.plans.versions import VERSION_ORDER, as_versions
from vitrine.schema import DELIVERY_ORDER, DELIVERY_SCHEMA
from vitrine.scratch import scratch_scope, stage
from vitrine.sinks.keyed import range_partition_items
from vitrine.sinks.warehouse import Warehouse
from vitrine.sources.tables import read_table

CURRENT_RECORDS = "current_records"
CURRENT_MEDIA = "current_media"
MEDIA_VERSIONS = "current_media_versions"
STABLE_NOTES = "dim_notes_stable"
NOTES_LEDGER = "dim_notes_ledger"


def store_current_records(catalogue: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite `current_records` with the latest full record for each id."""
    latest = keep_last(as_versions(catalogue), ["id"], VERSION_ORDER)
    warehouse.replace(CURRENT_RECORDS, latest.withColumn("action", lit("kept")))


@scratch_scope()
def merge_deliveries(deliveries: DataFrame, warehouse: Warehouse) -> None:
    """Upsert deliveries into `current_records`, unless they are older than the stored record.

    The `action` column records each row's origin: `kept` from the catalogue, `updated`, or
    `inserted` if its id is not in the catalogue, regardless of later redeliveries.
    """
    existing = warehouse.read(CURRENT_RECORDS)
    newer_rows = get_newer_rows(
        existing, as_versions(deliveries), ["id"], VERSION_ORDER
    )
    inserted = existing.filter("action = 'inserted'").select("id", "action")
    action = coalesce("action", expr("if(is_new, 'inserted', 'updated')"))
    changes = newer_rows.join(inserted, "id", "left").withColumn("action", action)
    warehouse.replace(CURRENT_RECORDS, upsert(existing, changes, ["id"]))


@scratch_scope()
def store_current_media(catalogue: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite `current_media` with the media rows of the latest record for each id.

    Versions are tracked in a separate table because a version may have no media rows.
    """
    latest = stage(keep_last(_media_versions(catalogue), ["id"], VERSION_ORDER))
    warehouse.replace(CURRENT_MEDIA, _media_rows(latest))
    warehouse.replace(MEDIA_VERSIONS, latest.select("id", *VERSION_ORDER))


@scratch_scope()
def replace_delivered_media(deliveries: DataFrame, warehouse: Warehouse) -> None:
    """Replace all `current_media` rows for each id that has a newer delivered version."""
    existing = warehouse.read(CURRENT_MEDIA)
    versions = warehouse.read(MEDIA_VERSIONS)
    changes = get_newer_rows(
        versions, _media_versions(deliveries), ["id"], VERSION_ORDER
    )
    unchanged = lookup_join(
        existing, changes.select("id"), ["id"], "left_anti", spread_by=["position"]
    )
    # Write versions last so that a retry after a partial failure reapplies the same deliveries.
    warehouse.replace(CURRENT_MEDIA, unchanged.unionByName(_media_rows(changes)))
    warehouse.replace(MEDIA_VERSIONS, upsert(versions, changes, ["id"]))


def store_notes_dimension(catalogue: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite `dim_notes_stable`, a notes dimension with stable surrogate keys.

    Also initializes a ledger with one row per record, because the dimension alone doesn't track
    which ids were processed or which keys were allocated to dropped notes.
    """
    numbered = number_artifacts(to_artifacts(catalogue), DIM_NOTES.keys.values())
    warehouse.replace(
        STABLE_NOTES, DIM_NOTES.build(numbered, lit(False).alias("appended"))
    )
    null_notes = lit(None).cast(numbered.schema["notes"].dataType)
    warehouse.replace(
        NOTES_LEDGER, _ledger_entries(numbered, 0, 0).withColumn("notes", null_notes)
    )


@scratch_scope()
def append_new_notes(deliveries: DataFrame, warehouse: Warehouse) -> None:
    """Append the notes from each new id's first delivery to `dim_notes_stable`.

    Surrogate keys continue the existing sequence. New records and their notes are written to the
    ledger first, and the dimension is then loaded from it, so the next run recovers from a
    failure between the two writes.
    """
    ledger = warehouse.read(NOTES_LEDGER)
    record_offset, note_offset = ledger.agg(
        count("*"), zeroifnull(F.max("notes_end"))
    ).first()
    delivered = (
        to_artifacts(deliveries)
        .select("id", "notes", *DELIVERY_ORDER)
        .dropna(subset="id")
    )
    first_deliveries = keep_first(delivered, ["id"], DELIVERY_ORDER)
    new_records = stage(
        first_deliveries.join(ledger.select("id").distinct(), "id", "left_anti")
    )
    numbered = number_artifacts(new_records, DIM_NOTES.keys.values(), DELIVERY_ORDER)
    warehouse.append(
        NOTES_LEDGER, _ledger_entries(numbered, record_offset, note_offset)
    )

    (max_main_id,) = (
        warehouse.read(STABLE_NOTES).selectExpr("coalesce(max(main_id), -1)").first()
    )
    pending = warehouse.read(NOTES_LEDGER).filter(col("main_id") > max_main_id)
    warehouse.append(
        STABLE_NOTES, DIM_NOTES.build(pending, lit(True).alias("appended"))
    )


def store_items(catalogue: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite `serving_items` with the catalogue's items."""
    _replace_items(serving_items(to_artifacts(catalogue)), warehouse)


@scratch_scope()
def upsert_delivered_items(deliveries: DataFrame, warehouse: Warehouse) -> None:
    """Upsert the items of delivered records into `serving_items`, replacing outdated rows in full.

    Delivered items also store `received_at` and `delivery_id`, which break ties in their favour.
    """
    version_cols = ["lasttimeupdated", *DELIVERY_ORDER]
    candidates = build_per_artifact_items(to_artifacts(deliveries), *DELIVERY_ORDER)
    items = keep_last(candidates, ITEM_KEY, [*version_cols, -col("file_position")])
    existing = add_missing_columns(warehouse.read(ITEMS), DELIVERY_SCHEMA)
    changes = get_newer_rows(existing, items, ITEM_KEY, version_cols)
    _replace_items(upsert(existing, changes, ITEM_KEY), warehouse)


@scratch_scope()
def delete_items(requests: DataFrame, warehouse: Warehouse) -> None:
    """Delete the rows of `serving_items` whose full key matches a request."""
    _replace_items(
        delete_by_key(warehouse.read(ITEMS), requests.select(*ITEM_KEY)), warehouse
    )


class IncrementalJob(NamedTuple):
    """An incremental job and the initial load that bootstraps it.

    Attributes:
        store: performs the initial load from the catalogue.
        stored_last: the table whose existence marks `store` as complete.
        apply: applies changes to the stored tables.
        changes: the input table that holds the changes.
    """

    store: Callable[[DataFrame, Warehouse], None]
    stored_last: str
    apply: Callable[[DataFrame, Warehouse], None]
    changes: str = "record_deliveries"

    def run(self, data_dir: str, warehouse: Warehouse) -> None:
        """Apply the changes in `data_dir`, running the initial load first if needed."""
        if not warehouse.exists(self.stored_last):
            self.store(
                read_table(warehouse.spark, data_dir, "catalog_records"), warehouse
            )
        self.apply(read_table(warehouse.spark, data_dir, self.changes), warehouse)


INCREMENTAL_JOBS = {
    "records": IncrementalJob(store_current_records, CURRENT_RECORDS, merge_deliveries),
    "media": IncrementalJob(
        store_current_media, MEDIA_VERSIONS, replace_delivered_media
    ),
    "notes": IncrementalJob(store_notes_dimension, NOTES_LEDGER, append_new_notes),
    "star": IncrementalJob(
        star_updates.store_star, star_updates.LEDGER, star_updates.update_star
    ),
    "items": IncrementalJob(store_items, ITEMS, upsert_delivered_items),
    "deletions": IncrementalJob(
        store_items, ITEMS, delete_items, changes="delete_requests"
    ),
}


def _replace_items(items: DataFrame, warehouse: Warehouse) -> None:
    warehouse.replace(ITEMS, range_partition_items(items, *ITEM_KEY))


def _media_versions(records: DataFrame) -> DataFrame:
    versions = as_versions(to_artifacts(records))
    return versions.select(
        "id", "type", MEDIA.elements().alias("media"), *VERSION_ORDER
    )


def _media_rows(versions: DataFrame) -> DataFrame:
    return MEDIA.build_without_keys(versions, "position", "delivery_id")


def _ledger_entries(
    numbered: DataFrame, record_offset: int, note_offset: int
) -> DataFrame:
    notes_start = col(Level.NOTES.start) + note_offset
    return numbered.select(
        "id",
        (col("main_id") + record_offset).alias("main_id"),
        notes_start.alias(Level.NOTES.start),
        (notes_start + Level.NOTES.numbers_used()).alias("notes_end"),
        "notes",
    )
