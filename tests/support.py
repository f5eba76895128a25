"""Helpers for comparing results, inspecting plans and interrupting jobs."""

from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from vitrine.filesystems import SharedPath
from vitrine.queries.equivalent_sql import load_equivalent_sql
from vitrine.sources.tables import INPUT_SCHEMAS

# Make joins and aggregations shuffle as they would on large inputs.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


class SimulatedCrash(Exception):
    """Raised to simulate an application crash in the middle of a job."""


def run_sql(sql, data_dir) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(sql))


def assert_matches_sql(df, query_name, data_dir):
    """Assert that column names, types and rows (in any order) match the query's equivalent SQL."""
    actual = df.toArrow()
    expected = run_sql(load_equivalent_sql(query_name), data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or actual_row == tuple(
            map(_approx_if_float, expected_row)
        )


def rows(df, *columns):
    """Collect sorted rows as tuples, or as scalars if exactly one column is requested."""
    collected = (df.select(*columns) if columns else df).collect()
    ordered = sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] if len(columns) == 1 else tuple(row) for row in ordered]


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def largest_task_share(df):
    """Return the fraction of rows in the largest output partition."""
    counts = rows(df.groupBy(spark_partition_id()).count(), "count")
    return max(counts) / sum(counts)


def read_stored_files(warehouse, table):
    """Return the rows of each of a table's Parquet files, in storage order."""
    folders = (
        Path(folder.removeprefix("file:")) for folder in warehouse.folders(table)
    )
    return [
        pq.read_table(path).to_pylist()
        for folder in folders
        for path in folder.glob("*.parquet")
    ]


def write_tree(folder, files):
    for key, content in files.items():
        (folder / key).parent.mkdir(parents=True, exist_ok=True)
        (folder / key).write_bytes(content)
    return str(folder)


def read_tree(folder):
    files = (path for path in folder.rglob("*") if path.is_file())
    return {path.relative_to(folder).as_posix(): path.read_bytes() for path in files}


def crash_before_commit(table):
    """Simulate a crash after a warehouse table's data files are written but before the commit."""
    write_text = SharedPath.write_text

    def write_or_crash(path, text):
        if f"/{table}/" in path.uri:
            raise SimulatedCrash(table)
        write_text(path, text)

    return patch.object(SharedPath, "write_text", write_or_crash)


@contextmanager
def settings(spark, overrides):
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sorted_rows(table):
    """Sort rows by their non-float values first, since floats can vary with summation order."""

    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)]), repr(row)

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-12, abs=0) if isinstance(value, float) else value
