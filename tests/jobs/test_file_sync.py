import pytest

from tests import made_up
from tests.made_up import to_json_lines, record
from tests.support import SimulatedCrash, rows, crash_before_commit, write_tree
from vitrine.jobs import file_sync
from vitrine.sources.files import list_files


def test_incoming_files_replace_their_records_idempotently(
    spark, frame, warehouse, tmp_path
):
    # The malformed lines are intentional test data.
    existing = {
        "a.txt": [record(1), "old junk"],
        "b.txt": [record(2)],
        "c.txt": [record(3)],
    }
    lines = [line for key in existing for line in made_up.lines(existing[key], key)]
    file_sync.store_landed_lines(frame("landed_lines", lines), warehouse)
    file_contents = {
        "a.txt": b"junk\n" + to_json_lines([record(4)]),
        "b.txt": b"",
        "d.txt": b"{}",
    }
    landing_dir = write_tree(tmp_path / "landing", file_contents)
    incoming_files = list_files(spark, landing_dir)

    with crash_before_commit(file_sync.FILES_TABLE), pytest.raises(SimulatedCrash):
        file_sync.apply_arrived_files(incoming_files, landing_dir, warehouse)
    file_sync.apply_arrived_files(incoming_files, landing_dir, warehouse)
    committed_dirs = warehouse.folders(file_sync.RECORDS_TABLE)
    file_sync.apply_arrived_files(incoming_files, landing_dir, warehouse)

    assert warehouse.folders(file_sync.RECORDS_TABLE) == committed_dirs
    assert rows(warehouse.read(file_sync.BAD_LINES), "line") == ["junk"]
    assert rows(
        file_sync.synced_records(warehouse), "file_key", "id", "file_status"
    ) == [
        ("a.txt", "id-4", "replaced"),
        ("c.txt", "id-3", "stale"),
        ("d.txt", None, "new"),
    ]
