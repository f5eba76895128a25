"""Current-state and point-in-time lookups against the stored keyed table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    to_json,
)

from vitrine.operators.columns import alias_columns, union_all
from vitrine.operators.dedupe import keep_last
from vitrine.operators.periods import point_in_time_join, build_validity_periods
from vitrine.plans.artifacts import to_artifacts
from vitrine.plans.serving import (
    ITEM_COLUMNS,
    ITEM_KEY,
    ITEMS,
    change_order,
    build_item_changes,
    look_up,
)
from vitrine.scratch import scratch_scope, stage
from vitrine.sinks.keyed import range_partition_items, read_key_ranges
from vitrine.sinks.warehouse import Warehouse

ITEM_HISTORY = "item_history"
# Sentinel in microseconds, further from the Unix epoch than any real timestamp.
MAX_TIMESTAMP_MICROS = 2**60


def answer_requests(
    requests: DataFrame, warehouse: Warehouse, columns: Sequence[str] = ITEM_COLUMNS
) -> DataFrame:
    """Run `look_up`, reading only the files and `columns` that the requests need."""
    items = read_key_ranges(warehouse, ITEMS, requests.select("identifier"))
    return look_up(items.select(*dict.fromkeys([*ITEM_KEY, *columns])), requests)


@scratch_scope()
def record_traffic(
    deliveries: DataFrame, deletions: DataFrame, warehouse: Warehouse
) -> None:
    """Merge puts and deletes into `item_history`, keeping the last change per key and timestamp."""
    changes = build_item_changes(to_artifacts(deliveries), deletions)
    warehouse.create(ITEM_HISTORY, changes.schema)
    all_changes = union_all([warehouse.read(ITEM_HISTORY), changes])
    history = stage(keep_last(all_changes, [*ITEM_KEY, "received_at"], change_order()))
    warehouse.replace(ITEM_HISTORY, range_partition_items(history, *ITEM_KEY))


def answer_at_their_time(
    requests: DataFrame, warehouse: Warehouse, columns: Sequence[str] = ITEM_COLUMNS
) -> DataFrame:
    """Look up each request as of its `requested_at`, using the stored items and their history.

    Returns rows like those of `answer_requests`, plus the `delivery_id` that wrote each item.
    """
    # A request targets one URL or all URLs, so each period is exploded to both `scope` join keys.
    one_url = concat(lit("="), "media_url")
    all_urls = lit("*")
    join_cols = {
        "scope": coalesce(one_url, all_urls),
        "moment": _to_microseconds("requested_at"),
    }
    requests = stage(
        requests.select(
            "request_id", "identifier", *alias_columns(join_cols)
        ).distinct()
    )
    output_cols = [name for name in (*columns, "delivery_id") if name != "identifier"]
    periods = _validity_periods(requests.select("identifier"), warehouse)
    exploded = periods.withColumn("scope", explode(array(one_url, all_urls)))
    exploded = stage(
        exploded.select("identifier", "scope", "valid_from", "valid_to", *output_cols)
    )

    matches = stage(point_in_time_join(requests, exploded, ["identifier", "scope"]))
    unmatched = requests.join(
        matches.select("request_id").distinct(), "request_id", "left_anti"
    )
    found = isnotnull("valid_from").alias("found")
    return union_all([matches, unmatched]).select(
        "request_id", "identifier", found, *output_cols
    )


def _validity_periods(identifiers: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return each version of the identifiers' items, valid from its put until the next change."""
    items, history = (
        read_key_ranges(warehouse, table, identifiers)
        for table in (ITEMS, ITEM_HISTORY)
    )
    versions = union_all(
        [
            items.withColumn("valid_from", lit(-MAX_TIMESTAMP_MICROS)),
            history.withColumn("valid_from", _to_microseconds("received_at")),
        ]
    )
    keyed = versions.withColumn("item", to_json(struct(*ITEM_KEY)))
    periods = build_validity_periods(keyed, "item", "valid_from", value="valid_from")
    return periods.filter("deleted IS NOT TRUE").fillna(
        {"valid_to": MAX_TIMESTAMP_MICROS}
    )


def _to_microseconds(time_col: str) -> Column:
    """Convert a timestamp column to microseconds since the Unix epoch.

    Nulls sort just after the catalogue's items and before all other events.
    """
    epoch_micros = expr(
        f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {time_col})"
    )
    return coalesce(epoch_micros, lit(1 - MAX_TIMESTAMP_MICROS))
