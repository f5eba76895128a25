"""Pre-load data quality checks that validate the catalogue against the data models' constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    min_by,
    octet_length,
    posexplode,
    struct,
)

from vitrine.functions.arrays import first_element, join_lists
from vitrine.functions.times import EPOCH_SECONDS_RANGE
from vitrine.operators import constraints
from vitrine.operators.columns import union_all, union_labelled
from vitrine.operators.nested import explode_non_null
from vitrine.operators.profiling import summary_rows
from vitrine.plans import full_text, normalized
from vitrine.plans.artifacts import Level, number_artifacts
from vitrine.plans.normalized import MEDIA_RESOURCE, NormalizedTable
from vitrine.schema import FREETEXT, MEDIA, RECORD_ORDER, SINGLE_VALUED_LISTS
from vitrine.session import run_concurrently

# Typical (min, max) size limits of managed key-value stores, in UTF-8 bytes, for the two parts of
# an item's composite key and for the whole item.
ITEM_BYTE_LIMITS = {
    "identifier": (1, 2_048),
    "media_url": (1, 1_024),
    "item": (1, 400 * 1_024),
}


def find_key_violations(artifacts: DataFrame) -> DataFrame:
    """Find nulls and duplicates in the three natural keys. `value_2` holds the resource URL."""
    resources = explode_non_null(artifacts, join_lists("media.resources"))
    key_dfs = {
        "main_table": artifacts.selectExpr("id AS value_1"),
        "item_description": artifacts.selectExpr("identifier AS value_1"),
        "serving_key": resources.selectExpr(
            "identifier AS value_1", "element.url AS value_2"
        ),
    }
    violations = {
        name: constraints.check_primary_key(df, df.columns)
        for name, df in key_dfs.items()
    }
    columns = ["key_name", "value_1", "value_2", "problem", "row_count"]
    return union_labelled(violations, "key_name").select(*columns)


def find_null_violations(artifacts: DataFrame) -> DataFrame:
    """Find nulls in required columns of the normalized tables that retain incomplete rows."""

    def check_nulls(table: NormalizedTable) -> DataFrame:
        position = (
            lit(0).alias("position") if table.level is Level.RECORD else "position"
        )
        df = table.build_without_keys(artifacts, *RECORD_ORDER, position)
        return constraints.check_not_null(
            df, table.may_lack, [*RECORD_ORDER, "position"]
        )

    violations = {
        table.name: check_nulls(table) for table in normalized.TABLES if table.may_lack
    }
    return union_labelled(violations, "table_name")


def find_orphan_rows(artifacts: DataFrame) -> DataFrame:
    """Find rows violating any of the seven foreign keys, with record position and `record_id`.

    All child tables of a parent are checked in a single join. Surrogate keys are generated only
    where the foreign key references one.
    """
    numbered = number_artifacts(artifacts, MEDIA_RESOURCE.keys.values())
    lineage_columns = (*RECORD_ORDER, col("id").alias("record_id"))

    def check_children(parent: NormalizedTable) -> DataFrame:
        def build_table(table: NormalizedTable) -> DataFrame:
            if parent.primary_key in parent.keys:
                return table.build(numbered, *lineage_columns)
            return table.build_without_keys(artifacts, *lineage_columns)

        children = (table for table in normalized.TABLES if table.parent is parent)
        child_rows = union_labelled(
            {table.name: build_table(table) for table in children}, "table_name"
        )
        return constraints.check_foreign_key(
            child_rows, build_table(parent), [parent.primary_key]
        )

    parents = dict.fromkeys(table.parent for table in normalized.TABLES if table.parent)
    return union_all(run_concurrently(artifacts.sparkSession, check_children, parents))


def find_overlong_texts(artifacts: DataFrame) -> DataFrame:
    """Report the lengths of notes and physical descriptions that exceed the warehouse's byte limit.

    `over_in_chars` flags texts that would also be rejected if the limit were in characters.
    """
    texts = full_text.overlong_texts(artifacts)
    violations = constraints.check_max_length(texts, "content", full_text.MAX_BYTES)
    exceeds_char_limit = col("char_count") > full_text.MAX_BYTES
    return violations.withColumn("over_in_chars", exceeds_char_limit).drop(
        "label", "content"
    )


def find_out_of_range_numbers(records: DataFrame) -> DataFrame:
    """Find timestamps outside the years 1 to 9999 and resource sizes that overflow int32."""
    position_columns = [*RECORD_ORDER, "media_position", "resource_position"]
    resources = (
        records.select(*RECORD_ORDER, col(f"{MEDIA}.resources").alias("lists"))
        .select("*", posexplode("lists").alias("media_position", "files"))
        .select("*", posexplode("files").alias("resource_position", "file"))
        .select(*position_columns, "file.*")
    )
    size_columns = MEDIA_RESOURCE.int32_columns
    invalid_sizes = constraints.check_range(
        resources, size_columns, constraints.INT32_RANGE, position_columns
    )
    invalid_timestamps = constraints.check_range(
        records, ["timestamp"], EPOCH_SECONDS_RANGE, RECORD_ORDER
    )
    columns = [
        *RECORD_ORDER,
        "column_name",
        "media_position",
        "resource_position",
        "value",
    ]
    return union_all([invalid_timestamps, invalid_sizes]).select(*columns)


def find_multi_valued_lists(records: DataFrame) -> DataFrame:
    """Find single-valued fields with multiple elements, with the `kept` value and `lost_count`."""
    array_columns = [
        col(f"{FREETEXT}.{name}.content").alias(name) for name in SINGLE_VALUED_LISTS
    ]
    first_value = first_element("contents")
    dropped_values = array_except("contents", array(first_value, lit(None)))
    return (
        records.unpivot([*RECORD_ORDER, "id"], array_columns, "field", "contents")
        .withColumn("element_count", array_size("contents"))
        .filter("element_count > 1")
        .withColumns({"kept": first_value, "lost_count": array_size(dropped_values)})
        .drop("contents")
    )


def find_shared_urls(artifacts: DataFrame) -> DataFrame:
    """Find resource URLs shared by two or more ids, with the id of the earliest such record."""
    urls = explode_non_null(
        artifacts.dropna(subset="id"), join_lists("media.resources")["url"]
    )
    per_id = urls.groupBy(col("element").alias("media_url"), "id").agg(
        count("*").alias("uses"), F.min(struct(*RECORD_ORDER)).alias("first_use")
    )
    per_url = per_id.groupBy("media_url").agg(
        count("*").alias("id_count"),
        F.sum("uses").alias("resource_count"),
        min_by("id", "first_use").alias("first_id"),
    )
    return per_url.filter("id_count > 1")


def audit_item_sizes(items: DataFrame) -> DataFrame:
    """Check serving item sizes against each `part` of `ITEM_BYTE_LIMITS`.

    Returns the allowed and observed size ranges and the number of items a store would reject.
    Total item size is the byte length of the attribute names plus the values cast to strings.
    """

    def build_size_metrics(part: str) -> dict[str, Column]:
        size, (min_bytes, max_bytes) = octet_length(part), ITEM_BYTE_LIMITS[part]
        return {
            "part": lit(part),
            "least_allowed": lit(min_bytes),
            "most_allowed": lit(max_bytes),
            "smallest": F.min(size),
            "largest": F.max(size),
            "refused_count": count_if(~size.between(min_bytes, max_bytes)),
        }

    item_text = concat_ws("", lit("".join(items.columns)), *items.columns)
    return summary_rows(
        items.withColumn("item", item_text), map(build_size_metrics, ITEM_BYTE_LIMITS)
    )
