"""Analytical reports on the data models for curators and analysts.

Most are computed from each artifact's nested arrays, so they need one scan and one aggregation.
Querying the stored tables instead would require joins and deduplicating the fact table's fan-out.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_size,
    bit_count,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    equal_null,
    expr,
    get,
    grouping_id,
    isnull,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from vitrine.functions.arrays import element_count, first_element, empty_if_null
from vitrine.operators.columns import union_all, union_labelled
from vitrine.operators.joins import lookup_join, many_to_many_join
from vitrine.operators.nested import explode_non_null
from vitrine.operators.ordinals import add_row_ordinal
from vitrine.operators.profiling import total
from vitrine.plans import normalized, star
from vitrine.plans.serving import SERVED_FILES
from vitrine.scratch import stage

# Physical description labels to pivot into columns.
PIVOT_LABELS = ("Materials", "Size", "Weight")


def makers_by_object_type(artifacts: DataFrame) -> DataFrame:
    """Count fact rows, artifacts and media per `maker` and `object_type`.

    The fact table is not built. Each mention of a maker accounts for an equal share of its record's
    fact rows; only its first mention in a record adds to the artifact and media counts.
    """
    other_dimensions = [
        table for table in star.DIMENSIONS if table is not star.DIM_MANUFACTURER
    ]
    per_record = artifacts.select(
        "object_type",
        star.fact_row_count(other_dimensions).alias("rows_per_mention"),
        star.DIM_MEDIA.row_count().alias("pictures"),
        sort_array(star.DIM_MANUFACTURER.kept_elements()["content"]).alias("makers"),
    )
    mentions = explode_non_null(
        per_record, when(col("rows_per_mention") > 0, col("makers"))
    )
    is_first_mention = ~equal_null("element", get("makers", col("position") - 1))
    return mentions.groupBy(col("element").alias("maker"), "object_type").agg(
        F.sum("rows_per_mention").alias("fact_rows"),
        count_if(is_first_mention).alias("artifact_count"),
        F.sum(when(is_first_mention, col("pictures"))).alias("media_count"),
    )


def rollup_holdings(artifacts: DataFrame) -> DataFrame:
    """Roll up inventoried artifact and media counts by unit, object type and place.

    `level` is the number of those three columns that a row is grouped by.
    """
    group_cols = ["unitcode", "object_type", "place"]
    media_count = star.DIM_MEDIA.row_count().alias("pictures")
    inventory = star.DIM_INVTY_DESC.build_without_keys(
        artifacts, "unitcode", media_count
    )
    totals = inventory.rollup(*group_cols).agg(
        (len(group_cols) - bit_count(grouping_id())).alias("level"),
        count("*").alias("artifact_count"),
        count_if(col("pictures") > 0).alias("pictured_count"),
        F.sum("pictures").alias("media_count"),
    )
    return totals.select(
        "level", *group_cols, "artifact_count", "pictured_count", "media_count"
    )


def set_coverage(artifacts: DataFrame) -> DataFrame:
    """Compute each set's share of artifacts with image files, and the files' mean megapixels.

    Files are pre-aggregated per record to avoid a fan-out when the record's sets are exploded.
    """

    def to_megapixels(file: Column) -> Column:
        width = file["width"].cast("double")
        height = file["height"]
        return when((width > 0) & (height > 0), width * height / 1e6)

    record_arrays = artifacts.select(
        transform(star.DIM_MEDIA_RESOURCE.kept_elements(), to_megapixels).alias(
            "sizes"
        ),
        star.DIM_SETNAME.kept_elements()["content"].alias("sets"),
    )
    known_sizes = array_compact("sizes")
    per_record = record_arrays.select(
        "sets",
        element_count("sizes").alias("files"),
        element_count(known_sizes).alias("sized_files"),
        aggregate(known_sizes, lit(0.0), lambda acc, x: acc + x).alias("megapixels"),
    )
    imaged_count = count_if(col("files") > 0)
    return (
        explode_non_null(per_record, array_distinct("sets"))
        .groupBy(col("element").alias("set_name"))
        .agg(
            count("*").alias("artifact_count"),
            imaged_count.alias("imaged_count"),
            (imaged_count / count("*")).alias("coverage"),
            F.sum("files").alias("file_count"),
            try_divide(F.sum("megapixels"), F.sum("sized_files")).alias(
                "mean_megapixels"
            ),
        )
    )


def top_credit_lines(artifacts: DataFrame, n: int) -> DataFrame:
    """Return the top `n` credit lines per unit by distinct id count.

    Spark also applies the rank limit before the window's shuffle, so a large unit shuffles only
    `n` rows per task.
    """
    artifacts_with_id = artifacts.dropna(subset="id")
    counts = (
        star.DIM_CREDITLINE.build_without_keys(artifacts_with_id, "unitcode", "id")
        .groupBy("unitcode", col("content").alias("credit_line"))
        .agg(count_distinct("id").alias("artifact_count"))
    )
    rank_window = Window.partitionBy("unitcode").orderBy(
        desc("artifact_count"), "credit_line"
    )
    position = row_number().over(rank_window).alias("position")
    ranked = counts.select("unitcode", position, "credit_line", "artifact_count")
    return ranked.filter(col("position") <= n)


def origins_by_rights(artifacts: DataFrame) -> DataFrame:
    """Count distinct ids and distinct pictures per country of origin and reuse rights.

    An id is counted under every combination of the countries and rights found in its records.
    """
    id_groups = stage(
        many_to_many_join(
            normalized.ORIGIN.build(artifacts).select("id", "location").distinct(),
            artifacts.select("id", "restriction_rights").dropna(subset="id").distinct(),
            ["id"],
            spread_left_by=["location"],
            spread_right_by=["restriction_rights"],
        )
    )
    group_pictures = many_to_many_join(
        id_groups,
        stage(_pictures_per_id(artifacts)),
        ["id"],
        spread_left_by=["location", "restriction_rights"],
        spread_right_by=["shared_guid"],
    )
    return (
        union_all([id_groups.withColumn("artifacts", lit(1)), group_pictures])
        .groupBy("location", "restriction_rights")
        .agg(
            F.sum("artifacts").alias("artifact_count"),
            (total("own_pictures") + count_distinct("shared_guid")).alias(
                "media_count"
            ),
        )
    )


def largest_images(artifacts: DataFrame) -> DataFrame:
    """Return each id's largest file by area and its `file_count`. Ties go to the earliest file."""
    files = SERVED_FILES.build(artifacts, "id").withColumnRenamed("media_url", "url")
    # The product of two bigints needs 38 digits.
    area = col("width").cast("decimal(19, 0)") * col("height").cast("decimal(19, 0)")
    file_struct = struct("resource_id", "label", "url", "width", "height", "thumbnail")
    largest_file = max_by(file_struct, struct(area, -col("resource_id")))
    return (
        files.filter("width > 0 AND height > 0")
        .groupBy("id")
        .agg(largest_file.alias("file"), count("*").alias("file_count"))
        .select("id", "file.*", "file_count")
    )


def pivot_physical_descriptions(artifacts: DataFrame, *columns: str) -> DataFrame:
    """Pivot each record's first description per `PIVOT_LABELS` label and add `other_count`."""

    def get_first_description(label: str) -> Column:
        return first_element(
            F.filter("complete", lambda entry: entry["label"] == label)
        )["content"]

    records = artifacts.select(
        *columns, star.DIM_PHYSICAL_DESC.kept_elements().alias("complete")
    )
    pivot_cols = {label.lower(): get_first_description(label) for label in PIVOT_LABELS}
    other_count = element_count("complete") - array_size(
        array_compact(array(*pivot_cols))
    )
    return (
        records.withColumns(pivot_cols)
        .withColumn("other_count", other_count)
        .drop("complete")
    )


def build_detail_pages(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Denormalize the loaded tables into one row per item, with child rows as ordered arrays.

    Child rows are aggregated before the join to their parent to avoid a fan-out. A page holds all
    children of its identifier and id, so they must fit in one row; if they might not, use
    `paginate_details`.
    """
    by_identifier = _collect_ordered_lists(
        "identifier", **_children_by_identifier(tables)
    )
    units = tables["main_table"].select("id", lit(0), "unitcode")
    by_id = _collect_ordered_lists("id", units=units, **_children_by_id(tables))
    items = tables["item_description"].select("identifier", "id", "credit_line")
    pages = lookup_join(items, by_id, ["id"], "left", spread_by=["identifier"])
    array_cols = ["notes", "physical", "names", "file_urls", "locations"]
    return pages.join(by_identifier, "identifier", "left").select(
        *items.columns,
        first_element("units").alias("unitcode"),
        *(empty_if_null(name).alias(name) for name in array_cols),
    )


def paginate_details(tables: Mapping[str, DataFrame], page_size: int) -> DataFrame:
    """Paginate the arrays of `build_detail_pages` to bound row and task size for hot keys.

    Returns `list_name`, its `owner` (an identifier, or an id for files and locations), a 1-based
    `page`, and at most `page_size` ordered `entries`.
    """
    child_tables = _children_by_identifier(tables) | _children_by_id(tables)
    keys = ["list_name", "owner"]
    renamed = {
        name: df.toDF("owner", "place", "text") for name, df in child_tables.items()
    }
    children = stage(union_labelled(renamed, "list_name").dropna(subset="owner"))
    # Only locations can tie on `place`, so use their text as the tiebreaker.
    sortable = children.withColumn("tie", expr("if(list_name = 'locations', text, '')"))
    numbered = stage(
        add_row_ordinal(sortable, [*keys, "place", "tie"], "number").drop(
            "place", "tie"
        )
    )
    min_ordinals = numbered.groupBy(*keys).agg(F.min("number").alias("first"))
    return (
        lookup_join(numbered, min_ordinals, keys, "inner", spread_by=["number"])
        .groupBy(*keys, expr(f"(number - first) div {page_size:d} + 1 AS page"))
        .agg(
            sort_array(collect_list(struct("number", "text")))["text"].alias("entries")
        )
    )


def _children_by_identifier(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "notes": tables["obj_type"].select(
            "identifier", "obj_id", "object_description"
        ),
        "physical": tables["physical_description"].select(
            "identifier", "pd_id", "description"
        ),
        "names": tables["history"].select("identifier", "history_id", "description"),
    }


def _children_by_id(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    files = tables["media_resource"].join(
        tables["media"].select("media_id", "id"), "media_id"
    )
    return {
        "file_urls": files.select("id", "resource_id", "url"),
        "locations": tables["origin"].select("id", lit(0), "location"),
    }


def _pictures_per_id(artifacts: DataFrame) -> DataFrame:
    """Return, per id, one row with its `own_pictures` count and one row per `shared_guid`.

    A picture unique to one id can't be double-counted in a group. Nearly all pictures are unique,
    so they are pre-aggregated to one count per id; only shared pictures are joined individually.
    """
    pictures = stage(
        normalized.MEDIA.build_without_keys(artifacts).select("id", "guid").distinct()
    )
    shared_guids = pictures.groupBy("guid").count().filter("count > 1")
    shared_lookup = shared_guids.selectExpr("guid", "guid AS shared_guid")
    return (
        lookup_join(pictures, shared_lookup, ["guid"], "left", spread_by=["id"])
        .groupBy("id", "shared_guid")
        .agg(count_if(isnull("shared_guid")).alias("own_pictures"))
    )


def _collect_ordered_lists(key: str, **child_tables: DataFrame) -> DataFrame:
    """Collect each (key, order, text) DataFrame into an ordered array per key, in one shuffle."""
    entries = union_all(
        df.toDF(key, "place", "text").select(key, struct("place", "text").alias(name))
        for name, df in child_tables.items()
    )
    agg_exprs = (
        sort_array(collect_list(name))["text"].alias(name) for name in child_tables
    )
    return entries.dropna(subset=key).groupBy(key).agg(*agg_exprs)
