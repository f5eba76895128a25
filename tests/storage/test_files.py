import hashlib

import pytest
from pyspark.errors import PythonException

from tests import made_up
from tests.support import largest_task_share, read_tree, rows, settings, write_tree
from vitrine.sinks import files as file_sinks
from vitrine.sinks.files import LINES_PER_CHUNK, copy_files, write_files, write_lines
from vitrine.sources.files import compute_file_checksums, list_files, read_lines

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Synthetic file names and contents that Spark's built-in file sources would skip or alter.
EDGE_CASE_FILES = {
    "top/_a.txt": b"one\n\nthree\r\nfour",
    "top/.b": b"\n",
    "top/deep/er/c d%20[1].gz": b"caf\xe9\n" + b"x" * 40 + b"\nend\n",
    "topmost/empty": b"",
    "other/e": b"e\n",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tree(tmp_path_factory.mktemp("files") / "with space", EDGE_CASE_FILES)


@pytest.fixture(scope="module")
def manifest(spark, folder):
    return list_files(spark, folder)


@pytest.fixture
def default_batches(spark):
    """Use Spark's default Arrow batch size, ignoring any value set by an earlier operator."""
    with settings(spark, {ARROW_BATCH_BYTES_CONF: "64m"}):
        spark.conf.unset(ARROW_BATCH_BYTES_CONF)
        yield


def test_every_file_is_listed_with_its_size(manifest):
    assert dict(rows(manifest)) == {
        key: len(body) for key, body in EDGE_CASE_FILES.items()
    }


@pytest.mark.parametrize("prefix", ["top", "top/deep/e"])
def test_list_files_filters_by_literal_prefix(spark, folder, prefix):
    file_keys = rows(list_files(spark, folder, prefix), "file_key")
    assert file_keys == sorted(key for key in EDGE_CASE_FILES if key.startswith(prefix))


def test_list_files_returns_empty_for_missing_folder(spark, tmp_path):
    assert rows(list_files(spark, str(tmp_path / "missing"))) == []


@pytest.mark.parametrize("split_bytes", [1, 4, 5, 1_000])
def test_read_lines_is_independent_of_split_size(folder, manifest, split_bytes):
    lines_df = read_lines(manifest, folder, split_bytes)
    assert rows(lines_df.withColumn("line", lines_df["line"].cast("binary"))) == sorted(
        (key, line_no, line)
        for key, body in EDGE_CASE_FILES.items()
        if body
        for line_no, line in enumerate(body.removesuffix(b"\n").split(b"\n"), start=1)
    )


def test_large_file_is_split_across_tasks(spark, tmp_path):
    folder = write_tree(tmp_path, {"large.txt": (b"x" * 999 + b"\n") * 20_000})
    lines_df = read_lines(list_files(spark, folder), folder)
    assert rows(lines_df, "line_no") == list(range(1, 20_001))
    assert largest_task_share(lines_df) < 0.8


def test_checksums_match_md5_of_file_contents(folder, manifest):
    expected = {
        key: hashlib.md5(body).hexdigest() for key, body in EDGE_CASE_FILES.items()
    }
    assert (
        dict(rows(compute_file_checksums(manifest, folder), "file_key", "md5"))
        == expected
    )


def test_copy_files_preserves_contents_and_leaves_no_temp_files(
    folder, manifest, tmp_path
):
    copy_files(
        manifest.selectExpr("*", "file_key AS source_key"), folder, str(tmp_path)
    )
    assert read_tree(tmp_path) == EDGE_CASE_FILES


def test_write_lines_orders_by_line_number_across_chunks(frame, tmp_path):
    texts = {
        "x/short.txt": ["é", "", "c"],
        "long.txt": list(map(str, range(12 * LINES_PER_CHUNK))),
    }
    lines = [line for key in texts for line in made_up.lines(texts[key], key)]
    result = write_lines(frame("landed_lines", lines[::-1]), str(tmp_path))
    bodies = {key: "\n".join([*texts[key], ""]).encode() for key in texts}
    assert read_tree(tmp_path) == bodies
    assert dict(rows(result)) == {key: len(body) for key, body in bodies.items()}


@pytest.mark.parametrize("key", ["../escaped", "/escaped"])
def test_write_files_rejects_path_traversal(spark, tmp_path, key):
    files_df = spark.sql("SELECT :key AS file_key, X'00' AS body", {"key": key})
    with pytest.raises(PythonException, match="inside the folder"):
        write_files(files_df, str(tmp_path / "inner"))
    assert read_tree(tmp_path) == {}


@pytest.mark.usefixtures("default_batches")
def test_write_files_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    original_write_bodies = file_sinks._write_bodies

    def write_with_batch_sizes(root, batches):
        annotated = (
            batch.set_column(0, "held", [len(batch)] * len(batch)) for batch in batches
        )
        return original_write_bodies(root, annotated)

    monkeypatch.setattr(file_sinks, "_write_bodies", write_with_batch_sizes)
    files_df = spark.range(40, numPartitions=1).selectExpr(
        "0L AS held",
        "string(id) AS file_key",
        f"binary(repeat(char(id), {2**20})) AS body",
    )
    assert max(rows(write_files(files_df, str(tmp_path)), "held")) <= 4
    assert read_tree(tmp_path) == {str(n): bytes([n]) * 2**20 for n in range(40)}


@pytest.mark.usefixtures("default_batches")
def test_write_files_handles_file_larger_than_batch_size(frame, tmp_path):
    bodies = EDGE_CASE_FILES | {"large": bytes(range(256)) * 40_000}
    files_df = frame("source_objects", made_up.make_object_rows(bodies))
    result = write_files(
        files_df.selectExpr("object_key AS file_key", "body"), str(tmp_path)
    )
    assert read_tree(tmp_path) == bodies
    assert dict(rows(result)) == {key: len(body) for key, body in bodies.items()}


@pytest.mark.usefixtures("default_batches")
@pytest.mark.parametrize("own_size", [None, "1m"])
def test_write_files_preserves_session_batch_size(spark, tmp_path, own_size):
    if own_size:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, own_size)
    write_files(spark.sql("SELECT 'a' AS file_key, X'00' AS body"), str(tmp_path))
    assert spark.conf.get(ARROW_BATCH_BYTES_CONF, None) == own_size
    with pytest.raises(PythonException, match="inside the folder"):
        write_files(spark.sql("SELECT '..' AS file_key, X'00' AS body"), str(tmp_path))
    assert spark.conf.get(ARROW_BATCH_BYTES_CONF, None) == own_size
