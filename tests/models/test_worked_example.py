"""Check every model against hand-computed surrogate keys for three records.

The first is fully populated and has one media resource with a null width. The second is sparse.
The third has a note without a label, a resource URL shared with the first, a resource without
`dimensions`, and a first location without a country.
"""

from datetime import datetime

import pytest

from tests.made_up import entries, file, picture, record
from tests.support import rows
from vitrine.plans import normalized, positional, serving, star

CAP_RECORD = record(
    0,
    title="Pilot's cap",
    creditLine=entries("Credit", "O'Dell gift"),
    notes=entries("Summary", "n0", "n1"),
    physicalDescription=entries("Materials", "Wool", "Felt"),
    media=[picture(0, file("u0"), file("u1", width=None)), picture(1, file("u2"))],
)
BOLT_RECORD = record(
    1,
    creditLine=None,
    notes=[],
    name=None,
    setName=None,
    media=None,
    geoLocation=None,
    place=[],
)
GLIDER_RECORD = record(
    2,
    notes=entries(None, "no label") + entries("Summary", "n2"),
    name=entries("Owner", "Club", "School"),
    media=[picture(2, file("u2"), file("u3", dimensions=None))],
    geoLocation=[{"L2": None}, {"L2": {"type": "Country", "content": "Japan"}}],
)


@pytest.fixture(scope="module")
def example(artifacts):
    return artifacts([CAP_RECORD, BOLT_RECORD, GLIDER_RECORD])


@pytest.mark.parametrize(
    ("tables", "keys"),
    [
        ([normalized.OBJ_TYPE, star.DIM_NOTES], [0, 1, 4]),
        ([normalized.PHYSICAL_DESCRIPTION, star.DIM_PHYSICAL_DESC], [0, 1, 2, 3]),
        ([normalized.HISTORY, star.DIM_MANUFACTURER], [0, 2, 3]),
        ([normalized.MEDIA, star.DIM_MEDIA], [0, 1, 3]),
        ([star.DIM_SETNAME, star.DIM_CREDITLINE, star.DIM_INVTY_DESC], [0, 2]),
    ],
)
def test_dropped_elements_and_empty_arrays_leave_surrogate_key_gaps(
    example, tables, keys
):
    for table in tables:
        assert rows(table.build(example), table.row_key) == keys


@pytest.mark.parametrize(
    "table", [*normalized.TABLES, *star.DIMENSIONS], ids=lambda t: t.name
)
def test_table_matches_declared_schema(example, table):
    assert table.build(example).schema.toNullable() == table.schema


def test_record_grain_tables_have_expected_values(example):
    timestamps = rows(normalized.MAIN_TABLE.build(example), "timestamp")
    assert timestamps == [datetime(2022, 4, 15, 5, 20)] * 3
    credit_lines = rows(
        normalized.ITEM_DESCRIPTION.build(example), "identifier", "credit_line"
    )
    assert credit_lines == [("A-0", "O'Dell gift"), ("A-1", " "), ("A-2", "Purchase")]
    assert rows(normalized.ORIGIN.build(example)) == [("id-0", "Country", "Peru")]


def test_resources_have_resource_and_media_keys(example):
    resource_keys = rows(
        normalized.MEDIA_RESOURCE.build(example), "resource_id", "media_id"
    )
    assert resource_keys == [(0, 0), (2, 1), (4, 3), (5, 3)]
    assert (
        rows(star.DIM_MEDIA_RESOURCE.build(example), "resources_id", "media_id")
        == resource_keys[:3]
    )
    assert rows(
        positional.resources_by_position(example), "resources_id", "media_id"
    ) == [(0, 0)]


@pytest.mark.parametrize(
    ("fact", "rows_per_record"),
    [
        (star.fact_artifact, {0: 16, 2: 2}),
        (star.linked_fact, {0: 8, 2: 2}),
        (positional.fact_by_position, {0: 8}),
    ],
)
def test_fact_row_count_per_record_is_product_of_dimension_counts(
    example, fact, rows_per_record
):
    assert dict(rows(fact(example).groupBy("main_id").count())) == rows_per_record


def test_serving_items_deduplicates_urls_and_strips_apostrophes(example):
    columns = [
        "media_url",
        "obj_id",
        "pd_id",
        "history_id",
        "title",
        "credit_line",
        "description_y",
    ]
    assert rows(serving.serving_items(example), *columns) == [
        ("u0", 0, 0, 0, "Pilots cap", "ODell gift", "Kits Works"),
        ("u2", 0, 0, 0, "Pilots cap", "ODell gift", "Kits Works"),
        ("u3", 4, 3, 2, "Title 2", "Purchase", "Club"),
    ]


def test_extra_identifier_shifts_only_positional_descriptions(artifacts, catalogue):
    records = [record(0, identifier=entries("No", "A-0", "extra")), BOLT_RECORD]
    descriptions = rows(
        normalized.ITEM_DESCRIPTION.build(artifacts(records)), "id", "identifier"
    )
    assert descriptions == [("id-0", "A-0"), ("id-1", "A-1")]
    positional_df = positional.descriptions_by_position(catalogue(records))
    assert rows(positional_df, "row_no", "id", "identifier", "own_values") == [
        (0, "id-0", "A-0", True),
        (1, "id-1", "extra", False),
        (2, None, "A-1", False),
    ]
