"""Legacy table layouts that join rows by position instead of by key.

Positional joins pair unrelated rows. These layouts exist so that legacy tables can be reproduced
and compared during a migration; new work should use `normalized`, `star` and `serving`.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    greatest,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from vitrine.functions.conditions import all_not_null
from vitrine.operators.columns import fill_missing, alias_columns, rename_columns
from vitrine.operators.joins import zip_by_position
from vitrine.operators.nested import explode_array
from vitrine.operators.ordinals import add_row_ordinal, add_running_offsets
from vitrine.plans import star
from vitrine.plans.artifacts import BLANK_CREDIT_LINE, Level, number_artifacts
from vitrine.plans.normalized import ITEM_DESCRIPTION
from vitrine.plans.serving import serving_descriptions, serving_media
from vitrine.plans.star import DIM_MEDIA, DIM_MEDIA_RESOURCE
from vitrine.schema import FREETEXT, RECORD_ORDER
from vitrine.scratch import stage

# Maps item description columns to their source arrays.
_DESCRIPTION_LISTS = {
    "identifier": "identifier",
    "credit_line": "creditLine",
    "data_source": "dataSource",
    "restriction_rights": "objectRights",
}


def descriptions_by_position(records: DataFrame) -> DataFrame:
    """Build item descriptions by joining row k of each exploded array to record k.

    A single two-element array shifts the values of every later record. `row_no` is k, and
    `own_values` flags whether all four values come from the record they are joined to.
    """
    arrays = {
        name: col(f"{FREETEXT}.{source}.content")
        for name, source in _DESCRIPTION_LISTS.items()
    }
    sizes = {f"{name}_start": greatest(array_size(name), lit(1)) for name in arrays}
    projected = records.select(*RECORD_ORDER, "id", *alias_columns(arrays))
    numbered = stage(
        add_running_offsets(projected, RECORD_ORDER, {"main_id": lit(1), **sizes})
    )

    def explode_values(name: str) -> DataFrame:
        row_no = col(f"{name}_start") + zeroifnull("position")
        return explode_array(numbered, col(name)).select(
            row_no.alias("row_no"),
            col("element").alias(name),
            when(row_no == col("main_id"), True).alias(f"own_{name}"),
        )

    ids = numbered.selectExpr("main_id AS row_no", "id")
    joined = zip_by_position([ids, *map(explode_values, arrays)], "row_no")
    is_aligned = all_not_null(f"own_{name}" for name in arrays).alias("own_values")
    descriptions = joined.select("row_no", *ITEM_DESCRIPTION.columns, is_aligned)
    return descriptions.fillna(BLANK_CREDIT_LINE, "credit_line")


def resources_by_position(artifacts: DataFrame) -> DataFrame:
    """Build the resource dimension by joining resource k to media element k.

    `own_parent` flags whether that media element is the resource's actual parent.
    """
    numbered = number_artifacts(artifacts, DIM_MEDIA_RESOURCE.keys.values())
    resources = (
        replace(DIM_MEDIA_RESOURCE, needs_fields=()).build(numbered).drop("main_id")
    )
    rekeyed = rename_columns(
        resources, {"resources_id": "media_id", "media_id": "parent_id"}
    )
    media = DIM_MEDIA.build(numbered).select("media_id", "main_id")
    return rekeyed.join(media, "media_id").selectExpr(
        "media_id AS resources_id",
        "media_id",
        "main_id",
        *DIM_MEDIA_RESOURCE.fields,
        "parent_id = media_id AS own_parent",
    )


def fact_by_position(artifacts: DataFrame) -> DataFrame:
    """Build the fact table using `resources_by_position` as the resource dimension.

    A record gets one resource per media ordinal that matches a complete resource, so the array
    collected for a record is never longer than its media array.
    """
    other_dimensions = [
        table for table in star.DIMENSIONS if table is not DIM_MEDIA_RESOURCE
    ]
    numbered = number_artifacts(star.with_positions(artifacts, other_dimensions), Level)
    resource_ids = sort_array(collect_list("resources_id")).alias(
        DIM_MEDIA_RESOURCE.name
    )
    resources = resources_by_position(numbered).groupBy("main_id").agg(resource_ids)
    # The arrays already hold final keys (catalogue-wide ordinals), so the start offset is zero.
    joined = numbered.withColumn(Level.RESOURCES.start, lit(0)).join(
        stage(resources), "main_id"
    )
    return star.expand_fact(joined)


def items_by_position(artifacts: DataFrame) -> DataFrame:
    """Join served file k to description row k, as strings with blanks for missing values."""
    media = serving_media(artifacts).selectExpr("media_id AS item_id", "*")
    descriptions = add_row_ordinal(
        stage(serving_descriptions(artifacts, "first_pd_id")),
        ["first_pd_id", "pd_id", "history_id"],
        "item_id",
    )
    items = zip_by_position([media, descriptions.drop("first_pd_id")], "item_id")
    return fill_missing(items, [name for name in items.columns if name != "item_id"])
