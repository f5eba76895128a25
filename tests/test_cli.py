import pytest

from tests.made_up import to_json_lines, record
from tests.support import assert_matches_sql, settings, write_tree
from vitrine import cli
from vitrine.jobs.incremental import STABLE_NOTES
from vitrine.queries.registry import discover_queries
from vitrine.sinks.database import URL_SETTING
from vitrine.streaming.deliveries import get_weekly_quality_metrics


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Run a CLI command in the test Spark session and return its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args, **options):
        flags = (
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        )
        cli.main([*args, *flags])
        return capsys.readouterr().out

    return run_command


def test_queries_command_lists_all_queries_with_descriptions(run):
    listed = dict(line.split(maxsplit=1) for line in run("queries").splitlines())
    assert listed.keys() == discover_queries().keys()


def test_query_command_prints_or_saves_full_result(run, dirty_tables, warehouse):
    assert "docsignature" in run("query", "candidate_key_counts", data=dirty_tables)
    run("query", "norm_origin", data=dirty_tables, save_to=warehouse.root)
    assert_matches_sql(warehouse.read("norm_origin"), "norm_origin", dirty_tables)


def test_update_command_loads_catalogue_only_once(run, dirty_tables, warehouse):
    for _ in range(2):
        run("update", "notes", data=dirty_tables, warehouse=warehouse.root)
    assert_matches_sql(
        warehouse.read(STABLE_NOTES), "append_notes_dimension", dirty_tables
    )
    assert warehouse.folders(STABLE_NOTES)[0] in run("tables", warehouse=warehouse.root)
    assert run("tables", "--superseded", warehouse=warehouse.root) == ""


def test_stream_command_processes_available_data_and_stops(
    run, dirty_tables, warehouse
):
    run("stream", "quality", data=dirty_tables, warehouse=warehouse.root)
    assert_matches_sql(
        get_weekly_quality_metrics(warehouse), "stream_weekly_quality", dirty_tables
    )


def test_end_to_end_from_source_files_to_sql_export_and_database(
    spark, run, tmp_path, warehouse
):
    source = write_tree(tmp_path / "source", {"tech/a.txt": to_json_lines([record(1)])})
    run_options = {"warehouse": warehouse.root, "run_id": "week-1"}
    path_options = {
        "source": source,
        "landing": tmp_path / "landing",
        "unit_folder": "tech",
    }
    for stage in ("landing", "star", "serving"):
        run("weekly", stage=stage, **run_options, **path_options)

    statement = (
        "SELECT title, content FROM fact_artifact JOIN dim_notes USING (notes_id)"
    )
    assert "|Title 1| note 1|" in run("sql", statement, warehouse=warehouse.root)

    export_path = run("export", warehouse=warehouse.root).strip()
    assert spark.read.json(export_path).first()["media_url"] == "u-1"

    spark._jvm.System.setProperty("derby.stream.error.file", f"{tmp_path}/derby.log")
    with settings(spark, {URL_SETTING: "jdbc:derby:memory:cli;create=true"}):
        assert "main_table: 1 rows" in run(
            "database", "normalized", "--strict", **run_options
        )
