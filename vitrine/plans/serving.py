"""The serving model: one wide item per media file, keyed on `identifier` and `media_url`.

An item is a file joined to the first description row for its record's id. Description rows are the
cross product of physical descriptions and names, so `serving_items` takes the first element of
each array before joining rather than building that product and discarding nearly all of it.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit, min_by, struct, when

from vitrine.functions.arrays import first_element, first_element_field
from vitrine.functions.text import strip_apostrophes
from vitrine.operators.columns import keep_columns, alias_columns, union_all
from vitrine.operators.dedupe import keep_first
from vitrine.operators.joins import lookup_join, many_to_many_join
from vitrine.operators.nested import explode_non_null, flatten_struct
from vitrine.operators.ordinals import add_running_offsets
from vitrine.plans.artifacts import Level, number_artifacts
from vitrine.plans.normalized import HISTORY, OBJ_TYPE, PHYSICAL_DESCRIPTION
from vitrine.plans.table import ModelTable
from vitrine.schema import DELIVERY_ORDER, RECORD_ORDER
from vitrine.scratch import stage

# A file is served if it and its media element are complete, and its record has an id and a type.
SERVED_FILES = ModelTable(
    "served_files",
    Level.RESOURCES,
    keys={"resource_id": Level.RESOURCES},
    fields={
        "thumbnail": "thumbnail",
        "idsid": "idsId",
        "guid": "guid",
        "content": "content",
        "label": "label",
        "media_url": "url",
        "width": "width",
        "height": "height",
    },
    needs_columns=("id", "type"),
    needs_fields=("type",),
)

# The four column groups of a description row. `type_x` is the record's type; `type_y` is a name's
# role and `description_y` is the name itself.
_HEADER_COLUMNS = (
    "id",
    "unitcode",
    "type_x",
    "url",
    "hash",
    "docsignature",
    "lasttimeupdated",
    "title",
    "identifier",
    "credit_line",
    "data_source",
    "restriction_rights",
)
_NOTE_COLUMNS = ("obj_id", "object_description_type")
_PHYSICAL_COLUMNS = ("pd_id", "description_type")
_NAME_COLUMNS = ("history_id", "type_y", "description_y")
DESCRIPTION_COLUMNS = (
    *_HEADER_COLUMNS,
    *_NOTE_COLUMNS,
    *_PHYSICAL_COLUMNS,
    *_NAME_COLUMNS,
)
# Maps each description table to the column holding the position of an artifact's first row in it.
_FIRST_POSITION_COLUMNS = {
    OBJ_TYPE: "note_at",
    PHYSICAL_DESCRIPTION: "physical_at",
    HISTORY: "name_at",
}

ITEMS = "serving_items"
ITEM_DOCUMENTS = "item_documents"
ITEM_KEY = ("identifier", "media_url")
ITEM_COLUMNS = tuple(
    dict.fromkeys([*ITEM_KEY, "id", *SERVED_FILES.fields, *DESCRIPTION_COLUMNS])
)
# The sort order of files across the catalogue.
FILE_ORDER = (*RECORD_ORDER, "file_position")


def serving_media(artifacts: DataFrame) -> DataFrame:
    """Return every served file with a consecutive `media_id`.

    For compatibility with existing consumers, the media element's ordinal is named `resources_id`.
    """
    counts = {
        "files_before": SERVED_FILES.row_count(),
        "media_before": Level.MEDIA.numbers_used(),
    }
    with_offsets = add_running_offsets(artifacts, RECORD_ORDER, counts)
    return explode_non_null(with_offsets, SERVED_FILES.kept_elements()).select(
        expr("files_before + position AS media_id"),
        expr("media_before + element.parent_position AS resources_id"),
        "id",
        *alias_columns(SERVED_FILES.values(col("element"))),
    )


def serving_descriptions(artifacts: DataFrame, *extra_columns: str) -> DataFrame:
    """Cross join each identifier's physical descriptions and names, with its first header and note.

    Pass `first_pd_id` in `extra_columns` to get a key that sorts identifiers by earliest record.
    """
    numbered = _add_per_artifact_descriptions(artifacts, DESCRIPTION_COLUMNS)
    headers = _first_per_identifier(
        numbered, [*_HEADER_COLUMNS, *_NOTE_COLUMNS, "pd_id"]
    ).drop(*RECORD_ORDER)
    physical = lookup_join(
        PHYSICAL_DESCRIPTION.build(numbered).drop("description"),
        headers.withColumnRenamed("pd_id", "first_pd_id"),
        ["identifier"],
        "inner",
        spread_by=["pd_id"],
    )
    names = HISTORY.build(numbered).select(
        "identifier",
        "history_id",
        col("type").alias("type_y"),
        strip_apostrophes("description").alias("description_y"),
    )
    return many_to_many_join(
        stage(physical),
        names,
        ["identifier"],
        spread_left_by=["pd_id"],
        spread_right_by=["history_id"],
    ).select(*DESCRIPTION_COLUMNS, *extra_columns)


def get_first_descriptions(artifacts: DataFrame, columns: Collection[str]) -> DataFrame:
    """Return the first description row per `id`, with the description columns in `columns`."""
    by_identifier = _first_per_identifier(
        _add_per_artifact_descriptions(artifacts, columns), {"id", *columns}
    )
    return keep_first(by_identifier, ["id"], RECORD_ORDER).drop(*RECORD_ORDER)


def serving_items(
    artifacts: DataFrame, columns: Sequence[str] = ITEM_COLUMNS
) -> DataFrame:
    """Build items deduplicated by URL, keeping the earliest file whose id has a description.

    `columns` may be any of `ITEM_COLUMNS` and `FILE_ORDER`. Unneeded columns are pruned before the
    shuffles, and only the arrays whose keys are requested are numbered.
    """
    required_columns = {"media_url", *FILE_ORDER, *columns}
    files = artifacts.dropna(subset="id").select(
        "id", *RECORD_ORDER, _file_list(required_columns)
    )
    descriptions = get_first_descriptions(artifacts, columns)
    joined = lookup_join(files, descriptions, ["id"], "inner", spread_by=RECORD_ORDER)
    candidates = keep_columns(_explode_files(joined), required_columns)
    return keep_first(candidates, ["media_url"], FILE_ORDER).select(*columns)


def build_per_artifact_items(artifacts: DataFrame, *extra_columns: str) -> DataFrame:
    """Build candidate items, treating each artifact as a single-record catalogue.

    Rows are processed independently, so this also works on a stream. Duplicate URLs within an
    artifact are not removed; the candidate with the lowest `file_position` takes precedence.
    """
    zero_offsets = {
        table.level.start: lit(0).cast("bigint") for table in _FIRST_POSITION_COLUMNS
    }
    descriptions = (
        _add_per_artifact_descriptions(
            artifacts.withColumns(zero_offsets), DESCRIPTION_COLUMNS
        )
        .dropna(subset=["note_at", "name_at"])
        .select(*DESCRIPTION_COLUMNS, _file_list(ITEM_COLUMNS), *extra_columns)
    )
    return _explode_files(descriptions).select(
        *ITEM_COLUMNS, "file_position", *extra_columns
    )


def build_item_changes(
    delivered_artifacts: DataFrame, delete_requests: DataFrame
) -> DataFrame:
    """Union item upserts and deletes into a change feed with `deleted` and `received_at` columns."""
    upserts = build_per_artifact_items(delivered_artifacts, *DELIVERY_ORDER).withColumn(
        "deleted", lit(False)
    )
    deletes = delete_requests.dropna(subset=ITEM_KEY).selectExpr(
        *ITEM_KEY, "requested_at AS received_at", "true AS deleted"
    )
    return union_all([upserts, deletes])


def change_order() -> list[Column | str]:
    """Return the order for applying `build_item_changes` rows: by time, with deletes last on ties."""
    return ["received_at", "deleted", "delivery_id", -col("file_position")]


def look_up(items: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up items by full key, or by `identifier` alone when a request's `media_url` is null.

    Returns `request_id`, `found` and the item columns; an unmatched request yields one row with all
    item columns null except `identifier`. The two request types are joined separately, since one
    join on `identifier` would pair every full-key request with all items of a hot identifier.
    """
    requests = stage(requests.select("request_id", *ITEM_KEY).distinct())
    items = items.withColumn("found", lit(True))
    salt_columns = ["request_id"]

    by_key = requests.filter("media_url IS NOT NULL")
    key_results = lookup_join(by_key, items, ITEM_KEY, "left", spread_by=salt_columns)

    by_identifier = requests.filter("media_url IS NULL").drop("media_url")
    identifier_matches = many_to_many_join(
        by_identifier,
        items,
        ["identifier"],
        spread_left_by=salt_columns,
        spread_right_by=["media_url"],
    )
    identifiers = items.select("identifier").distinct()
    unmatched = lookup_join(
        by_identifier, identifiers, ["identifier"], "left_anti", spread_by=salt_columns
    )

    results = union_all([key_results, identifier_matches, unmatched])
    return results.withColumns(
        {"found": isnotnull("found"), "media_url": when(col("found"), col("media_url"))}
    )


def _file_list(columns: Collection[str]) -> Column:
    """Build the `files` array of an artifact's served files, with the file fields in `columns`."""

    def to_struct(element: Column, position: Column) -> Column:
        values = SERVED_FILES.values(element).items()
        selected = (value.alias(name) for name, value in values if name in columns)
        return struct(position.alias("file_position"), *selected)

    return SERVED_FILES.map_kept(to_struct).alias("files")


def _explode_files(df: DataFrame) -> DataFrame:
    return flatten_struct(explode_non_null(df, col("files")), "element")


def _add_per_artifact_descriptions(
    artifacts: DataFrame, columns: Collection[str]
) -> DataFrame:
    """Add description columns derived from each artifact alone, plus any keys in `columns`."""

    def first_row(table: ModelTable, *fields: str) -> Column:
        def to_struct(element: Column, position: Column) -> Column:
            return struct(
                position.alias("at"), *(element[name].alias(name) for name in fields)
            )

        return first_element(table.map_kept(to_struct))

    # Extract the first elements before numbering to keep the full text arrays out of the shuffle.
    first_values = {
        "own_note": first_row(OBJ_TYPE, "label"),
        "own_name": first_row(HISTORY, "label", "content"),
        "description_type": first_element_field("physicalDescription", "label"),
    }
    position_columns = {
        table: name
        for table, name in _FIRST_POSITION_COLUMNS.items()
        if table.row_key in columns
    }
    numbered = number_artifacts(
        artifacts.withColumns(first_values), [table.level for table in position_columns]
    )
    values = {
        "type_x": col("type"),
        "title": strip_apostrophes("title"),
        "credit_line": strip_apostrophes("credit_line"),
        "note_at": col("own_note.at"),
        "object_description_type": col("own_note.label"),
        "physical_at": lit(0),
        "name_at": col("own_name.at"),
        "type_y": col("own_name.label"),
        "description_y": strip_apostrophes("own_name.content"),
    }
    keys = {
        table.row_key: col(table.level.start) + col(name)
        for table, name in position_columns.items()
    }
    return numbered.withColumns(values).withColumns(keys)


def _first_per_identifier(
    descriptions: DataFrame, columns: Collection[str]
) -> DataFrame:
    """Return `columns` of the first description row for each identifier with a note and a name.

    Each column group comes from the identifier's earliest record that has it. The `RECORD_ORDER`
    columns come from its earliest record overall.
    """
    sort_key = struct(*RECORD_ORDER)

    def requested_columns(group: Sequence[str]) -> list[str]:
        return [name for name in group if name in columns]

    def first_non_null(position: str, group: Sequence[str]) -> Column:
        return min_by(
            struct(position, *requested_columns(group)),
            when(isnotnull(position), sort_key),
        )

    header = struct(
        *RECORD_ORDER,
        *requested_columns(_HEADER_COLUMNS),
        *requested_columns(_PHYSICAL_COLUMNS),
    )
    return (
        descriptions.dropna(subset="identifier")
        .groupBy("identifier")
        .agg(
            min_by(header, sort_key).alias("header"),
            first_non_null("note_at", _NOTE_COLUMNS).alias("first_note"),
            first_non_null("name_at", _NAME_COLUMNS).alias("first_name"),
        )
        .dropna(subset=["first_note", "first_name"])
        .select("header.*", "first_note.*", "first_name.*")
        .drop("note_at", "name_at")
    )
