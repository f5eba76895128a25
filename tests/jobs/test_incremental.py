"""Test crash recovery and idempotency: each job fails at a write, is retried, then is rerun."""

import pytest

from tests.made_up import make_delivery, entries, file, picture, record, make_request
from tests.support import SimulatedCrash, rows, crash_before_commit
from vitrine.jobs import incremental, star_updates
from vitrine.plans.serving import ITEM_COLUMNS, ITEMS

NEWER, OLDER = 1_700_000_000, 1


@pytest.fixture
def held(catalogue):
    return catalogue([record(1), record(2), record(3, notes=[])])


@pytest.fixture
def sent(frame):
    new_delivery = make_delivery(
        3, record(4, notes=entries(None, "dropped") + entries("Note", "kept"))
    )
    deliveries = [
        make_delivery(1, record(1, title="Newer", lastTimeUpdated=NEWER, media=[])),
        make_delivery(2, record(2, title="Older", lastTimeUpdated=OLDER)),
        new_delivery,
        new_delivery,
    ]
    return frame("record_deliveries", deliveries)


def interrupt_and_rerun(job, changes_df, warehouse, stop_at):
    rows_before = rows(warehouse.read(stop_at))
    with crash_before_commit(stop_at), pytest.raises(SimulatedCrash):
        job(changes_df, warehouse)
    assert rows(warehouse.read(stop_at)) == rows_before
    job(changes_df, warehouse)
    job(changes_df, warehouse)


def test_only_newer_records_are_merged(held, sent, warehouse):
    incremental.store_current_records(held, warehouse)
    interrupt_and_rerun(
        incremental.merge_deliveries, sent, warehouse, incremental.CURRENT_RECORDS
    )
    assert rows(
        warehouse.read(incremental.CURRENT_RECORDS), "id", "title", "action"
    ) == [
        ("id-1", "Newer", "updated"),
        ("id-2", "Title 2", "kept"),
        ("id-3", "Title 3", "kept"),
        ("id-4", "Title 4", "inserted"),
    ]


def test_id_not_in_catalogue_keeps_inserted_action_after_update(
    held, sent, frame, warehouse
):
    incremental.store_current_records(held, warehouse)
    updates = [
        make_delivery(n, record(n, title="Again", lastTimeUpdated=NEWER + 1))
        for n in (1, 4)
    ]
    for batch_df in (sent, frame("record_deliveries", updates)):
        incremental.merge_deliveries(batch_df, warehouse)
    changed_df = warehouse.read(incremental.CURRENT_RECORDS).filter("title = 'Again'")
    assert rows(changed_df, "id", "action") == [
        ("id-1", "updated"),
        ("id-4", "inserted"),
    ]


@pytest.mark.parametrize(
    "stop_at", [incremental.CURRENT_MEDIA, incremental.MEDIA_VERSIONS]
)
def test_late_delivery_does_not_restore_deleted_media(
    frame, held, sent, warehouse, stop_at
):
    incremental.store_current_media(held, warehouse)
    interrupt_and_rerun(incremental.replace_delivered_media, sent, warehouse, stop_at)
    late_df = frame(
        "record_deliveries",
        [make_delivery(9, record(1, lastTimeUpdated=NEWER - 1), hours=9)],
    )
    incremental.replace_delivered_media(late_df, warehouse)
    actual = rows(warehouse.read(incremental.CURRENT_MEDIA), "id", "delivery_id")
    assert actual == [("id-2", None), ("id-3", None), ("id-4", 3)]


@pytest.mark.parametrize(
    "stop_at", [incremental.NOTES_LEDGER, incremental.STABLE_NOTES]
)
def test_appended_notes_skip_consumed_surrogate_keys(held, sent, warehouse, stop_at):
    incremental.store_notes_dimension(held, warehouse)
    interrupt_and_rerun(incremental.append_new_notes, sent, warehouse, stop_at)
    actual = rows(
        warehouse.read(incremental.STABLE_NOTES), "notes_id", "main_id", "appended"
    )
    assert actual == [(0, 0, False), (1, 1, False), (4, 3, True)]


def test_upsert_replaces_entire_item_and_prefers_delivery_on_tie(
    frame, held, warehouse
):
    tied_record = record(
        1,
        title=None,
        media=[picture(1, file("u-1", width=7), file("u-1"), file("u-2"))],
    )
    deliveries = [
        make_delivery(1, tied_record),
        make_delivery(2, record(2, title="Older", lastTimeUpdated=OLDER)),
    ]
    incremental.store_items(held, warehouse)
    changes_df = frame("record_deliveries", deliveries)
    interrupt_and_rerun(
        incremental.upsert_delivered_items, changes_df, warehouse, ITEMS
    )
    assert rows(warehouse.read(ITEMS), "identifier", "media_url", "title", "width") == [
        ("A-1", "u-1", None, 7),
        ("A-1", "u-2", None, 40),
        ("A-2", "u-2", "Title 2", 40),
    ]


def test_delete_leaves_other_items_unchanged(frame, held, warehouse):
    requests = [
        make_request(1, "A-1", "u-1"),
        make_request(2, "A-2", None),
        make_request(3, "a-2", "u-2"),
    ]
    incremental.store_items(held, warehouse)
    _, second_item = rows(warehouse.read(ITEMS), *ITEM_COLUMNS)
    interrupt_and_rerun(
        incremental.delete_items, frame("delete_requests", requests), warehouse, ITEMS
    )
    assert rows(warehouse.read(ITEMS)) == [second_item]


def test_star_schema_preserves_unaffected_keys_and_never_reuses_keys(
    held, sent, frame, warehouse
):
    star_updates.store_star(held, warehouse)
    interrupt_and_rerun(star_updates.update_star, sent, warehouse, "fact_artifact")
    notes = rows(warehouse.read("dim_notes"), "notes_id", "main_id", "content")
    assert notes == [(1, 1, "note 2"), (3, 3, "note 1"), (5, 4, "kept")]

    next_batch_df = frame(
        "record_deliveries", [make_delivery(9, record(4, lastTimeUpdated=NEWER))]
    )
    star_updates.update_star(next_batch_df, warehouse)
    facts = rows(warehouse.read("fact_artifact"), "id", "main_id", "notes_id")
    assert facts == [("id-2", 1, 1), ("id-4", 5, 6)]
