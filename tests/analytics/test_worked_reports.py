"""Check audits, sizes, reports and versions of synthetic records against hand-computed results."""

import pytest

from tests.made_up import (
    make_catalogue_rows,
    make_delivery,
    entries,
    file,
    picture,
    record,
    write_tables,
)
from tests.support import LARGE_DATA_CONF, largest_task_share, rows, settings
from vitrine.analytics.reports import paginate_details
from vitrine.plans import normalized
from vitrine.queries.registry import discover_queries

# An area of LARGE_INT * LARGE_INT overflows a 64-bit integer.
LARGE_INT = 2**40
EDITED, LATER = 1_640_000_000, 1_700_000_000
MAKER_NAME = "Kit's Works"
RECORDS = [
    # Media 0 and 1, files 0 to 2, and 2 x 3 x 3 x 3 x 2 = 108 fact rows.
    record(
        1,
        notes=entries("Note", "a", "b"),
        name=entries("Maker", "Kit", "Kit", "Lee"),
        physicalDescription=entries("Materials", "Wool", "Felt")
        + entries("Size", "Small"),
        media=[
            picture(
                "p", file("u1"), file("big", width=LARGE_INT + 1, height=LARGE_INT - 1)
            ),
            picture("q", file("bigger", width=LARGE_INT, height=LARGE_INT)),
        ],
    ),
    # Null unit, three credit lines (so three fact rows), and a picture shared with record 1.
    record(
        2,
        unitCode=None,
        creditLine=entries("Credit", "Gift", "Loan", "Gift"),
        media=[picture("p", file("u1"))],
    ),
    # Duplicates the keys of record 1, with an invalid header, no notes and an incomplete picture.
    record(
        1,
        hash=None,
        timestamp=10**13,
        notes=[],
        media=[picture("r", file("u3"), guid=None)],
    ),
    record(4, identifier=None, physicalDescription=[]),
]
DELIVERIES = [
    make_delivery(1, record(1, lastTimeUpdated=LATER, hash="new", title="Renamed")),
    make_delivery(2, record(2, lastTimeUpdated=1, hash="old")),
    *[make_delivery(3, record(4))] * 2,
    make_delivery(4, record(5)),
]
QUERIES = discover_queries()


def test_unserved_files_reports_each_reason(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, catalog_records=make_catalogue_rows([*RECORDS, record(5, type=None)])
    )
    assert rows(
        QUERIES["unserved_files"](spark, input_dir), "line_no", "url", "reason"
    ) == [
        (2, "u1", "url_taken"),
        (3, "u3", "incomplete"),
        (4, "u-4", "undescribed"),
        (5, "u-5", "incomplete"),
    ]


def test_reports_text_one_byte_over_max_length(spark, tmp_path):
    notes = entries("Note", "é" * 5_000, "é" * 5_000 + "x")
    input_dir = write_tables(
        tmp_path, catalog_records=make_catalogue_rows([record(1, notes=notes)])
    )
    violations = rows(QUERIES["check_max_length"](spark, input_dir))
    assert violations == [("dim_notes", 1, 0, 5_001, 10_001, False)]


def test_rejects_items_just_outside_store_size_limits(spark, tmp_path):
    records = [
        record(
            1,
            identifier=entries("No", "é" * 1_024),
            media=[picture(1, file("u" * 1_024))],
        ),
        record(
            2, identifier=entries("No", "é" * 1_024 + "x"), media=[picture(2, file(""))]
        ),
        record(3, title="t" * 400 * 1_024, media=[picture(3, file("u" * 1_025))]),
    ]
    input_dir = write_tables(tmp_path, catalog_records=make_catalogue_rows(records))
    sizes_df = QUERIES["check_item_sizes"](spark, input_dir)
    rejected_counts = dict(rows(sizes_df, "part", "refused_count"))
    assert rejected_counts == {"identifier": 1, "media_url": 2, "item": 1}
    assert rows(sizes_df.filter("part != 'item'"), "smallest", "largest") == [
        (0, 1_025),
        (3, 2_049),
    ]


def test_hot_item_pagination_is_distributed_across_tasks(spark, artifacts):
    df = artifacts(
        [record(1, notes=entries("Note", f"{n}a", f"{n}b")) for n in range(2_001)]
    )
    with settings(spark, LARGE_DATA_CONF):
        pages_df = paginate_details(
            {table.name: table.build(df) for table in normalized.TABLES}, 50
        )
        assert largest_task_share(pages_df) < 0.2
    notes = rows(pages_df.filter("list_name = 'notes'"), "page", "entries")
    texts = [f"{n}{letter}" for n in range(2_001) for letter in "ab"]
    assert notes == [
        (page + 1, texts[50 * page : 50 * page + 50]) for page in range(81)
    ]
