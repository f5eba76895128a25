"""The flattened view of catalogue records that all three models are built from.

An artifact is one record: its header, the first value of each array expected to be single-valued,
and the arrays that become child tables. The models use positional surrogate keys. Records, and the
elements of each array, are assigned catalogue-wide ordinals in record order before any filtering,
and a null or empty array consumes one ordinal.
"""

from collections.abc import Collection, Iterable, Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_size, col, greatest, lit

from vitrine.functions.arrays import (
    first_element,
    first_element_field,
    flatten_nested_arrays,
    select_fields,
)
from vitrine.functions.text import default_if_null
from vitrine.functions.times import epoch_to_timestamp
from vitrine.operators.ordinals import add_running_offsets
from vitrine.schema import (
    FREETEXT,
    INDEXED,
    MEDIA,
    MEDIA_FIELDS,
    RECORD_ORDER,
    RECORD_SCHEMA,
)
from vitrine.scratch import stage

# Placeholder that the models store for a missing credit line.
BLANK_CREDIT_LINE = " "


class Level(StrEnum):
    """The grain at which ordinals are assigned: records, or the elements of the named array."""

    RECORD = "record"
    NOTES = "notes"
    PHYSICAL = "physicalDescription"
    NAMES = "name"
    SETS = "setName"
    CREDITS = "creditLine"
    MEDIA = "media"
    RESOURCES = "resources"

    @property
    def start(self) -> str:
        """The name of the start offset column that `number_artifacts` adds for this level."""
        return "main_id" if self is Level.RECORD else f"{self}_start"

    def numbers_used(self) -> Column:
        """Return the number of ordinals an artifact consumes at this level.

        Array sizes are taken from one short field so that the scan can prune long text fields.
        """

        def size_or_one(array: Column | str) -> Column:
            return greatest(array_size(array), lit(1))

        match self:
            case Level.RECORD:
                return lit(1)
            case Level.MEDIA:
                return size_or_one("media.type")
            case Level.RESOURCES:
                total = aggregate(
                    "media.resources", lit(0), lambda acc, x: acc + size_or_one(x)
                )
                return greatest(total, lit(1))
            case _:
                return size_or_one(f"{self}.label")

    def elements(self, fields: Collection[str] = ()) -> Column:
        """Return an artifact's elements in ordinal order, each with at least `fields`.

        The record level yields a single-element array. Resources can also include fields of their
        parent media element, and carry its index as `parent_position`.
        """
        match self:
            case Level.RECORD:
                return F.array(lit(0))
            case Level.MEDIA:
                return select_fields("media", fields)
            case Level.RESOURCES:
                media_fields = [name for name in fields if name in MEDIA_FIELDS]
                resource_fields = [name for name in fields if name not in MEDIA_FIELDS]
                return flatten_nested_arrays(
                    "media", "resources", media_fields, resource_fields
                )
            case _:
                return col(self.value)


TEXT_LEVELS = (Level.NOTES, Level.PHYSICAL, Level.NAMES, Level.SETS, Level.CREDITS)


def to_artifacts(records: DataFrame) -> DataFrame:
    """Flatten records, preserving columns outside the record schema, such as source metadata."""

    def first_content(name: str) -> Column:
        return first_element_field(f"{FREETEXT}.{name}", "content")

    first_country = first_element_field(f"{INDEXED}.geoLocation", "L2")
    return records.select(
        *(name for name in records.columns if name not in RECORD_SCHEMA.names),
        "id",
        col("unitCode").alias("unitcode"),
        "type",
        "url",
        "hash",
        col("docSignature").alias("docsignature"),
        epoch_to_timestamp(col("timestamp")).alias("timestamp"),
        col("lastTimeUpdated").alias("lasttimeupdated"),
        "title",
        first_content("identifier").alias("identifier"),
        default_if_null(first_content("creditLine"), BLANK_CREDIT_LINE).alias(
            "credit_line"
        ),
        first_content("dataSource").alias("data_source"),
        first_content("objectRights").alias("restriction_rights"),
        first_country["type"].alias("location_type"),
        first_country["content"].alias("location"),
        first_element(f"{INDEXED}.object_type").alias("object_type"),
        first_element(f"{INDEXED}.place").alias("place"),
        first_element(f"{INDEXED}.usage_flag").alias("usage_flag"),
        *(f"{FREETEXT}.{level}" for level in TEXT_LEVELS),
        MEDIA,
    )


def number_artifacts(
    artifacts: DataFrame,
    levels: Iterable[Level],
    order_by: Sequence[str] = RECORD_ORDER,
) -> DataFrame:
    """Add each level's `start` offset in a single shuffle, skipping levels that already have one."""
    missing = [level for level in levels if level.start not in artifacts.columns]
    if not missing:
        return artifacts
    return add_running_offsets(
        artifacts, order_by, {level.start: level.numbers_used() for level in missing}
    )


def number_and_stage_artifacts(
    artifacts: DataFrame, levels: Iterable[Level] = Level
) -> DataFrame:
    """Number and stage the artifacts so that all tables in a load share one shuffle."""
    numbered = number_artifacts(artifacts, levels)
    return artifacts if numbered is artifacts else stage(numbered)
