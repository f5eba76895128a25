from dataclasses import replace

import pytest

from tests.made_up import to_json_lines, record
from tests.support import SimulatedCrash, rows, crash_before_commit, write_tree
from vitrine.jobs.landing import LandingRule
from vitrine.jobs.weekly import WeeklyRun
from vitrine.operators.constraints import ConstraintViolation

# Synthetic test files: one has no trailing newline, and one has a line of invalid UTF-8.
SOURCE_FILES = {
    "tech/a.txt": to_json_lines([record(1), record(2)]).rstrip(),
    "tech/b.txt": to_json_lines([record(3)]) + b'{"title": "caf\xe9"}\n',
    "tech/b.txt.bak": to_json_lines([record(4)]),
}


@pytest.fixture
def run(spark, tmp_path):
    source = write_tree(tmp_path / "source", SOURCE_FILES)
    rule = LandingRule(prefix="", unit_folder="tech")
    return WeeklyRun(
        spark, source, f"{tmp_path}/landing", f"{tmp_path}/output", rule, "week-1"
    )


def test_run_resumes_incomplete_stages_after_two_crashes(run):
    with crash_before_commit("artifacts"), pytest.raises(SimulatedCrash):
        run.run()
    with pytest.raises(RuntimeError, match="must finish landing"):
        run.run_stage("serving")
    with crash_before_commit("dim_notes"), pytest.raises(SimulatedCrash):
        run.run()
    committed_dirs = run.warehouse.folders("serving_items")

    counts = {name: count for _, name, count in rows(run.run())}
    assert counts.pop("bad_lines") == 1
    assert list(counts.values()) == [3] * 20
    assert run.warehouse.folders("serving_items") == committed_dirs
    bad_lines = rows(run.warehouse.read("bad_lines"), "file_key", "line_no", "reason")
    assert bad_lines == [("metadata/b.txt", 2, "not_utf8")]


def test_next_weekly_run_loads_replaced_and_stale_files(run, tmp_path):
    run.run_stage("landing")
    source = write_tree(tmp_path / "next", {"tech/a.txt": to_json_lines([record(5)])})
    next_run = replace(run, source=source, run_id="week-2")
    next_run.run_stage("landing")
    next_run.run_stage("serving")
    assert rows(run.warehouse.read("serving_items"), "id") == ["id-3", "id-5"]
    assert not run.warehouse.exists("main_table")


def test_strict_run_fails_on_bad_line_without_writing_tables(run):
    with pytest.raises(ConstraintViolation, match="not_utf8"):
        replace(run, strict=True).run()
    assert run.warehouse.tables() == []
