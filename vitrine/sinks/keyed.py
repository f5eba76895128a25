"""Tables for key-value access, and their export as JSON documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    spark_partition_id,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from vitrine.functions.conditions import any_of
from vitrine.operators.constraints import check_primary_key, require_no_violations
from vitrine.scratch import stage
from vitrine.sinks.warehouse import Warehouse

MAX_LOOKUP_RANGES = 32


def range_partition_items(items: DataFrame, hash_key: str, range_key: str) -> DataFrame:
    """Range-partition and sort items by `hash_key`, then `range_key`.

    Each file holds one range of the composite key, so a hot hash key spreads over adjacent files
    and lookups skip all other files using Parquet statistics.
    """
    return items.orderBy(hash_key, range_key)


def write_keyed_table(
    items: DataFrame, warehouse: Warehouse, table: str, hash_key: str, range_key: str
) -> None:
    """Overwrite a table with sorted items, requiring a non-null, unique composite key."""
    items = stage(items)
    require_no_violations(
        check_primary_key(items, [hash_key, range_key]), f"{table} has unusable keys"
    )
    warehouse.replace(table, range_partition_items(items, hash_key, range_key))


def read_key_ranges(warehouse: Warehouse, table: str, keys: DataFrame) -> DataFrame:
    """Read a superset of the items whose hash key is in the single-column DataFrame `keys`.

    Up to `MAX_LOOKUP_RANGES` ranges cover the keys, with one key per range for a small request.
    Predicate pushdown skips every Parquet file and row group outside these ranges.
    """
    (key_column,) = keys.columns
    partitioned_keys = (
        keys.dropna().distinct().repartitionByRange(MAX_LOOKUP_RANGES, key_column)
    )
    bounds = (
        partitioned_keys.groupBy(spark_partition_id())
        .agg(F.min(key_column), F.max(key_column))
        .collect()
    )
    range_filters = (
        col(key_column).between(lower, upper) for _, lower, upper in bounds
    )
    return warehouse.read(table).filter(any_of([lit(False), *range_filters]))


def export_documents(items: DataFrame, warehouse: Warehouse, table: str) -> None:
    """Overwrite a table with JSON Lines files, one object per item, including null fields."""
    document = to_json(struct("*"), {"ignoreNullFields": "false"})
    warehouse.replace(
        table, items.select(document.alias("document")), file_format="text"
    )


def read_documents(warehouse: Warehouse, table: str, schema: StructType) -> DataFrame:
    """Read each exported line as `document` and parse it into `item`. Fails on malformed JSON."""
    item = from_json("document", schema, {"mode": "FAILFAST"})
    return warehouse.read(table).withColumn("item", item)
