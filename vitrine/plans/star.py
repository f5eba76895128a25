"""The star schema: eight dimensions and a factless fact table.

A dimension has one row per occurrence, not per distinct value. The fact table holds the cross
product of each artifact's dimension rows, so an artifact missing any dimension has no fact rows.
All dimension rows come from the artifact's own arrays, so building the fact table needs no joins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, get, isnotnull
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampNTZType

from vitrine.functions.text import truncate_text
from vitrine.operators.columns import conform_to_schema
from vitrine.operators.fanout import explode_combinations, product
from vitrine.operators.nested import flatten_struct
from vitrine.operators.skew import find_hot_keys
from vitrine.plans.artifacts import Level, number_artifacts
from vitrine.plans.table import ModelTable, lowercase_aliases
from vitrine.schema import RECORD_ORDER, struct_of

# Long texts are truncated to this length in the published dimensions.
MAX_PUBLISHED_CHARS = 250


def _text_dimension(name: str, key: str, level: Level) -> ModelTable:
    keys = {key: level, "main_id": Level.RECORD}
    return ModelTable(name, level, keys, fields=lowercase_aliases("label", "content"))


DIM_MEDIA = ModelTable(
    "dim_media",
    Level.MEDIA,
    keys={"media_id": Level.MEDIA, "main_id": Level.RECORD},
    fields=lowercase_aliases("thumbnail", "idsId", "guid", "type"),
)
DIM_MEDIA_RESOURCE = ModelTable(
    "dim_media_resource",
    Level.RESOURCES,
    keys={
        "resources_id": Level.RESOURCES,
        "media_id": Level.MEDIA,
        "main_id": Level.RECORD,
    },
    fields=lowercase_aliases("width", "height", "label", "url", "dimensions"),
    types={"width": DoubleType(), "height": DoubleType()},
    needs_fields=tuple(DIM_MEDIA.fields.values()),
)
DIM_PHYSICAL_DESC = _text_dimension("dim_physical_desc", "phys_desc_id", Level.PHYSICAL)
DIM_MANUFACTURER = _text_dimension("dim_manufacturer", "manufacturer_id", Level.NAMES)
DIM_SETNAME = _text_dimension("dim_setname", "setname_id", Level.SETS)
DIM_CREDITLINE = _text_dimension("dim_creditline", "creditline_id", Level.CREDITS)
DIM_NOTES = _text_dimension("dim_notes", "notes_id", Level.NOTES)
DIM_INVTY_DESC = ModelTable(
    "dim_invty_desc",
    Level.RECORD,
    keys={"invty_desc_id": Level.RECORD, "main_id": Level.RECORD},
    inherited=("title", "object_type", "place", "usage_flag"),
)

DIMENSIONS = (
    DIM_MEDIA,
    DIM_MEDIA_RESOURCE,
    DIM_PHYSICAL_DESC,
    DIM_MANUFACTURER,
    DIM_SETNAME,
    DIM_CREDITLINE,
    DIM_NOTES,
    DIM_INVTY_DESC,
)
LONG_TEXT_DIMENSIONS = (DIM_NOTES, DIM_PHYSICAL_DESC)

FACT = "fact_artifact"
TABLE_NAMES = (*(dimension.name for dimension in DIMENSIONS), FACT)
FACT_SCHEMA = struct_of(
    id=StringType(),
    main_id=LongType(),
    url=StringType(),
    hash=StringType(),
    docsignature=StringType(),
    timestamp=TimestampNTZType(),
    lasttimeupdated=DoubleType(),
    title=StringType(),
    **{dimension.row_key: LongType() for dimension in DIMENSIONS},
)


def build_record_index(records: DataFrame) -> DataFrame:
    """Return each record's `main_id`, source position, id, title and three section presence flags."""

    def has_section(section: str, probe_field: str) -> Column:
        # The second check is redundant, but referencing one field lets the scan prune the others.
        return isnotnull(section) | array_size(f"{section}.{probe_field}").eqNullSafe(0)

    index = flatten_struct(records, "content").select(
        *RECORD_ORDER,
        "id",
        "title",
        has_section("freetext", "identifier.label").alias("has_freetext"),
        has_section("descriptiveNonRepeating", "online_media.media.type").alias(
            "has_descriptive"
        ),
        has_section("indexedStructured", "usage_flag").alias("has_indexed"),
    )
    return number_artifacts(index, [Level.RECORD]).select("main_id", *index.columns)


def publish(dimension: ModelTable, df: DataFrame) -> DataFrame:
    """Prepare a dimension for the warehouse by truncating long texts and dropping `main_id`."""
    if dimension in LONG_TEXT_DIMENSIONS:
        df = df.withColumn("content", truncate_text("content", MAX_PUBLISHED_CHARS))
    return df.drop("main_id")


def build_published_tables(artifacts: DataFrame) -> dict[str, DataFrame]:
    """Build the fact table and the eight published dimensions, keyed by name.

    See `expand_fact` for the fact table's layout. Each table reads only the columns it needs. Pass
    artifacts from `number_and_stage_artifacts` to avoid repeating the shuffle for every table.
    """
    numbered = number_artifacts(with_positions(artifacts), Level)
    dimensions = {
        table.name: publish(table, table.build(numbered)) for table in DIMENSIONS
    }
    return {FACT: expand_fact(numbered)} | dimensions


def fact_artifact(artifacts: DataFrame) -> DataFrame:
    """Build the fact table, pairing each media row with all of its artifact's resources."""
    return expand_fact(number_artifacts(with_positions(artifacts), Level))


def linked_fact(artifacts: DataFrame) -> DataFrame:
    """Build only the fact rows that pair a resource with its parent media element."""
    other_dimensions = [
        dimension for dimension in DIMENSIONS if dimension is not DIM_MEDIA
    ]
    parent_positions = Level.RESOURCES.elements()["parent_position"]
    indexed = with_positions(artifacts, other_dimensions).withColumn(
        "holders", parent_positions
    )
    combinations = _explode_dimensions(
        number_artifacts(indexed, Level), other_dimensions
    )
    media_position = get("holders", DIM_MEDIA_RESOURCE.name)
    return _to_fact_rows(combinations.withColumn(DIM_MEDIA.name, media_position))


def with_positions(
    artifacts: DataFrame, dimensions: Sequence[ModelTable] = DIMENSIONS
) -> DataFrame:
    """Add a column named after each dimension, holding the positions of its valid elements.

    Reducing the arrays to positions before numbering keeps text out of the fact table's shuffles.
    """
    return artifacts.withColumns(
        {table.name: table.kept_positions() for table in dimensions}
    )


def expand_fact(numbered: DataFrame) -> DataFrame:
    """Explode numbered artifacts from `with_positions` into one fact row per combination.

    The output is partitioned by `id` and sorted by `main_id`, `invty_desc_id` and `notes_id`, ready
    to be written. A skewed id with many records or combinations is split across several tasks.
    """
    return _to_fact_rows(_explode_dimensions(numbered, DIMENSIONS))


def fact_row_count(dimensions: Sequence[ModelTable] = DIMENSIONS) -> Column:
    """Return the number of fact rows an artifact produces."""
    return product(dimension.row_count() for dimension in dimensions)


def _explode_dimensions(
    numbered: DataFrame, dimensions: Sequence[ModelTable]
) -> DataFrame:
    # `invty_desc_id` equals `main_id`, so exploding the notes first yields the full sort order.
    notes_first = sorted(
        dimensions, key=lambda dimension: dimension.level is not Level.NOTES
    )
    return explode_combinations(
        numbered,
        [dimension.name for dimension in notes_first],
        distribute_by=["id", find_hot_keys(numbered, ["id"]).own_salt(["main_id"])],
        sort_by=["main_id"],
    )


def _to_fact_rows(combinations: DataFrame) -> DataFrame:
    keys = {
        table.row_key: col(table.level.start) + col(table.name) for table in DIMENSIONS
    }
    return conform_to_schema(
        combinations.withColumns(keys).select(FACT_SCHEMA.names), FACT_SCHEMA
    )
