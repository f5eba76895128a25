import pytest

from tests import made_up
from tests.support import read_tree, rows, write_tree
from vitrine.jobs.landing import LandingRule, land_files, refresh_landing

RULE = LandingRule(prefix="catalog/tech", unit_folder="tech")
# Synthetic test files; one intentionally contains invalid UTF-8.
SOURCE_FILES = {
    "catalog/tech/a.txt": b"loses to the greater key",
    "catalog/tech_archive/tech/a.txt": b"caf\xe9",
    "catalog/tech/_empty": b"",
    "catalog/tech/index.txt": b"a.txt",
    "catalog/tech/drafts/b.txt": b"another folder",
    "mirror/catalog/tech/c.txt": b"another prefix",
}
EXPECTED_LANDED_FILES = {"metadata/a.txt": b"caf\xe9", "metadata/_empty": b""}


@pytest.fixture(params=["folder", "table"])
def source(request, frame, tmp_path):
    if request.param == "folder":
        return write_tree(tmp_path / "source", SOURCE_FILES)
    return frame("source_objects", made_up.make_object_rows(SOURCE_FILES))


def test_lands_only_files_matching_unit_rule(spark, source, tmp_path):
    landed_df = land_files(spark, source, str(tmp_path / "landing"), RULE)
    assert read_tree(tmp_path / "landing") == EXPECTED_LANDED_FILES
    assert rows(landed_df) == [
        ("metadata/_empty", "catalog/tech/_empty", 0),
        ("metadata/a.txt", "catalog/tech_archive/tech/a.txt", 4),
    ]


def test_refresh_overwrites_files_without_deleting_any(spark, source, tmp_path):
    existing = {
        "metadata/a.txt": b"older",
        "metadata/z.txt": b"z",
        ".drafts/stopped": b"half",
    }
    manifest_df = refresh_landing(
        spark, source, write_tree(tmp_path / "landing", existing), RULE
    )
    assert read_tree(tmp_path / "landing") == existing | EXPECTED_LANDED_FILES
    assert rows(manifest_df) == [
        ("metadata/_empty", "new", 0),
        ("metadata/a.txt", "replaced", 4),
        ("metadata/z.txt", "stale", 1),
    ]


def test_missing_source_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        land_files(spark, str(tmp_path / "misspelt"), str(tmp_path / "landing"), RULE)
