"""Incrementally update a stored star schema, preserving the surrogate keys of unchanged artifacts.

A ledger holds one compact row per artifact: its version, its key ranges and the positions of its
dimension rows. The fact table is rebuilt from the ledger, so it is never read or shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from vitrine.operators.columns import add_missing_columns, keep_columns, union_labelled
from vitrine.operators.dedupe import keep_last
from vitrine.operators.merge import get_newer_rows
from vitrine.plans import star
from vitrine.plans.artifacts import (
    Level,
    number_artifacts,
    number_and_stage_artifacts,
    to_artifacts,
)
from vitrine.plans.versions import VERSION_ORDER, as_versions
from vitrine.schema import DELIVERY_ORDER, DELIVERY_SCHEMA
from vitrine.scratch import scratch_scope, stage
from vitrine.session import run_concurrently
from vitrine.sinks.warehouse import Warehouse

LEDGER = "star_ledger"
# For each level, the ledger column holding the exclusive end of an artifact's key range.
_ENDS = {level: f"{level}_end" for level in Level}


@scratch_scope()
def store_star(catalogue: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the fact table and all eight dimensions, keeping `main_id` and untruncated text."""
    artifacts = add_missing_columns(to_artifacts(catalogue), DELIVERY_SCHEMA)
    _publish(_rows(number_and_stage_artifacts(artifacts)), warehouse)


@scratch_scope()
def update_star(deliveries: DataFrame, warehouse: Warehouse) -> None:
    """Replace all rows for each id that has a newer delivered version.

    New rows get the next surrogate keys in delivery order. Keys are never reused.
    """
    ledger = warehouse.read(LEDGER)
    latest = keep_last(
        as_versions(ledger).select("id", *VERSION_ORDER), ["id"], VERSION_ORDER
    )
    changes = get_newer_rows(latest, as_versions(deliveries), ["id"], VERSION_ORDER)
    if changes.isEmpty():
        return
    offsets = ledger.agg(*(zeroifnull(F.max(end)) for end in _ENDS.values())).first()
    starts = {
        level.start: col(level.start) + n
        for level, n in zip(Level, offsets, strict=True)
    }
    numbered = number_artifacts(to_artifacts(changes), Level, DELIVERY_ORDER)
    new_rows = _rows(stage(numbered.withColumns(starts)))
    stale_ids = stage(ledger.join(changes, "id", "left_semi").select("main_id"))
    unchanged = {
        name: warehouse.read(name).join(stale_ids, "main_id", "left_anti")
        for name in new_rows
    }
    _publish(
        {name: new_rows[name].unionByName(unchanged[name]) for name in new_rows},
        warehouse,
    )


def rows_per_artifact(warehouse: Warehouse) -> DataFrame:
    """Return `delivery_id`, `row_count`, `min_key` and `max_key` per table and `main_id`."""
    keys = {star.FACT: "resources_id"} | {
        table.name: table.row_key for table in star.DIMENSIONS
    }

    def compute_key_stats(name: str) -> DataFrame:
        key_bounds = F.min(keys[name]).alias("min_key"), F.max(keys[name]).alias(
            "max_key"
        )
        per_artifact = warehouse.read(name).groupBy("main_id")
        return per_artifact.agg(count("*").alias("row_count"), *key_bounds)

    return (
        union_labelled({name: compute_key_stats(name) for name in keys}, "table_name")
        .join(warehouse.read(LEDGER), "main_id", "left")
        .select(
            "table_name", "main_id", "delivery_id", "row_count", "min_key", "max_key"
        )
    )


def _rows(numbered: DataFrame) -> dict[str, DataFrame]:
    """Build the ledger and dimension rows for numbered artifacts, keyed by table name."""
    ends = {
        end: col(level.start) + level.numbers_used() for level, end in _ENDS.items()
    }
    ledger_cols = {*star.FACT_SCHEMA.names, *star.TABLE_NAMES, *VERSION_ORDER, *ends}
    ledger_cols |= {level.start for level in Level}
    ledger = keep_columns(star.with_positions(numbered).withColumns(ends), ledger_cols)
    return {LEDGER: ledger} | {
        table.name: table.build(numbered) for table in star.DIMENSIONS
    }


def _publish(tables: dict[str, DataFrame], warehouse: Warehouse) -> None:
    with warehouse.together() as model:
        run_concurrently(
            model.spark, lambda name: model.replace(name, tables[name]), tables
        )
        model.replace(star.FACT, star.expand_fact(model.read(LEDGER)))
