"""Record versioning across the catalogue and the publisher's later deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_size,
    equal_null,
    isnull,
    struct,
    when,
)

from vitrine.functions.arrays import distinct_present, join_lists, empty_if_null
from vitrine.operators.columns import add_missing_columns, union_all
from vitrine.operators.dedupe import keep_last
from vitrine.operators.periods import build_validity_periods
from vitrine.schema import (
    DELIVERY_ORDER,
    DELIVERY_SCHEMA,
    MEDIA,
    ORIGIN_SCHEMA,
    RECORD_ORDER,
)
from vitrine.scratch import stage

# Catalogue rows have null delivery columns and nulls sort first, so they precede all deliveries.
ARRIVAL_ORDER = (*DELIVERY_ORDER, *RECORD_ORDER)
# Versions are ordered by update time, with ties broken by arrival order.
VERSION_ORDER = ("lastTimeUpdated", *ARRIVAL_ORDER)


def as_versions(records: DataFrame) -> DataFrame:
    """Keep catalogue or delivered records that have an id, adding missing `VERSION_ORDER` columns."""
    return add_missing_columns(
        records.filter("id IS NOT NULL"), [*DELIVERY_SCHEMA, *ORIGIN_SCHEMA]
    )


def build_version_history(catalogue: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history for each id, detecting changes by `hash`.

    Updates are ordered by `lastTimeUpdated`, so late-arriving deliveries are sequenced correctly.
    Among updates with the same timestamp, the last to arrive is kept.
    """
    versions = union_all(map(as_versions, (catalogue, deliveries))).selectExpr(
        "id", "hash", "title", "lastTimeUpdated AS valid_from", *ARRIVAL_ORDER
    )
    updates = keep_last(
        versions.filter("valid_from IS NOT NULL"), ["id", "valid_from"], ARRIVAL_ORDER
    )
    periods = build_validity_periods(
        stage(updates.drop(*ARRIVAL_ORDER)), "id", "valid_from", "hash"
    )
    history = periods.select(
        "id", "version_no", "hash", "title", "valid_from", "valid_to"
    )
    return history.withColumn("is_current", isnull("valid_to"))


def build_change_report(catalogue: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compare each delivered id's latest delivered version with its latest catalogue version.

    `status` is `new`, `stale` (older than the catalogue's), `same` (equal hash) or `changed`.
    """

    def get_latest_versions(records: DataFrame) -> DataFrame:
        urls = distinct_present(join_lists(f"{MEDIA}.resources")["url"]).alias("urls")
        versions = as_versions(records).select(
            "id", "hash", "title", urls, *VERSION_ORDER
        )
        return keep_last(versions, ["id"], VERSION_ORDER)

    joined = (
        get_latest_versions(deliveries)
        .alias("sent")
        .join(get_latest_versions(catalogue).alias("held"), "id", "left")
    )
    # Wrap in structs so that a null compares as the lowest value.
    is_stale = struct("sent.lastTimeUpdated") < struct("held.lastTimeUpdated")
    status = (
        when(isnull("held.file_key"), "new")
        .when(is_stale, "stale")
        .when(equal_null("sent.hash", "held.hash"), "same")
        .otherwise("changed")
    )
    catalogue_urls = empty_if_null("held.urls")
    return joined.select(
        "id",
        "sent.delivery_id",
        status.alias("status"),
        (~equal_null("sent.title", "held.title")).alias("title_changed"),
        array_size(array_except("sent.urls", catalogue_urls)).alias("urls_added"),
        array_size(array_except(catalogue_urls, "sent.urls")).alias("urls_removed"),
    )
