"""Write plain files with exact names from the executors.

Each file is written to a staging path and then moved into place, so readers never see a partial
file and task retries are idempotent. Each function blocks until all files are written.
"""

import posixpath
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    floor,
    lit,
    sort_array,
    struct,
)

from vitrine.filesystems import SharedPath, open_arrow_folder
from vitrine.functions.text import fingerprint
from vitrine.scratch import create_scratch_folder, stage
from vitrine.session import arrow_batches_of, register_module_by_value
from vitrine.sources.files import Batches, estimate_workload

# Temporary files left by an interrupted run stay here, separate from the published files.
STAGING_DIR = ".drafts"
# Small writes are bound by storage latency, so each task runs several concurrently.
WRITES_PER_TASK = 4
# A Python worker uses several times the batch size in memory, and Spark's default is 64 MB.
BATCH_BYTES = 4 * 2**20
BLOCK_BYTES = 8 * 2**20
BUFFER_BYTES = 2**16
LINES_PER_CHUNK = 2_048


class FileWriter:
    """Publishes files atomically to one folder from within a task."""

    def __init__(self, root: str):
        self._folder = open_arrow_folder(root)
        self._subfolders: set[str] = set()

    def publish(self, key: str, blocks: Iterable[bytes]) -> int:
        """Write one file and return its size in bytes."""
        if {"", ".", ".."} & set(key.split("/")):
            raise ValueError(f"{key!r} does not name a file inside the folder")
        staging_key = self._with_parent(f"{STAGING_DIR}/{uuid4().hex}")
        with self._folder.open_output_stream(staging_key, None, BUFFER_BYTES) as stream:
            size = sum(stream.write(block) for block in blocks)
        self._folder.move(staging_key, self._with_parent(key))
        return size

    def _with_parent(self, key: str) -> str:
        """Create the key's parent folder if this writer hasn't already, and return the key."""
        if (parent := posixpath.dirname(key)) and parent not in self._subfolders:
            self._folder.create_dir(parent)
            self._subfolders.add(parent)
        return key


def write_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each row's `body` to its `file_key`; return the other columns and `size_bytes`.

    Tasks process batches of a few megabytes regardless of partition size. A body is never split.
    """
    write_fn = partial(_write_bodies, SharedPath(files.sparkSession, folder).uri)
    with arrow_batches_of(files.sparkSession, BATCH_BYTES):
        return _execute_write(files, write_fn, reported=files.drop("body"))


def copy_files(files: DataFrame, source_folder: str, folder: str) -> DataFrame:
    """Stream each row's `source_key` to its `file_key`, and recompute `size_bytes`."""
    spark = files.sparkSession
    copy_fn = partial(
        _copy_files, SharedPath(spark, source_folder).uri, SharedPath(spark, folder).uri
    )
    repartitioned_df = files.repartition(
        estimate_workload(files).tasks, "file_key"
    ).drop("size_bytes")
    return _execute_write(repartitioned_df, copy_fn, reported=repartitioned_df)


def write_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Write each `file_key`'s lines in `line_no` order, each followed by a line feed.

    Chunks with a bounded line count are built and written in parallel, regardless of file size.
    A single writer per file then only concatenates their bytes. Returns the manifest.
    """
    spark = lines.sparkSession
    line = struct("line_no", concat("line", lit("\n")).alias("text"))
    body = array_join(sort_array(collect_list(line))["text"], "").cast("binary")
    chunk_id = floor(col("line_no") / LINES_PER_CHUNK)
    chunks = (
        lines.groupBy(col("file_key").alias("target_key"), chunk_id.alias("piece"))
        .agg(body.alias("body"))
        .withColumn("file_key", F.hex(fingerprint("target_key", "piece")))
    )
    scratch_folder = create_scratch_folder(spark, "pieces")
    chunk_manifest = write_files(chunks, scratch_folder)
    sorted_chunks = (
        chunk_manifest.selectExpr(
            "target_key AS file_key", "file_key AS source_key", "piece"
        )
        .repartition(estimate_workload(chunk_manifest).tasks, "file_key")
        .sortWithinPartitions("file_key", "piece")
    )
    concat_fn = partial(
        _concatenate_files, scratch_folder, SharedPath(spark, folder).uri
    )
    return _execute_write(sorted_chunks, concat_fn, reported=lines.select("file_key"))


def _execute_write(
    files: DataFrame, write_fn: Callable[[Batches], Batches], reported: DataFrame
) -> DataFrame:
    """Write eagerly and stage the manifest so that later actions don't repeat the write."""
    return stage(
        files.mapInArrow(
            write_fn, reported.schema.toNullable().add("size_bytes", "long")
        )
    )


def _write_bodies(root: str, batches: Batches) -> Batches:
    writer = FileWriter(root)

    def write_file(key: pa.Scalar, body: pa.Scalar) -> int:
        return writer.publish(key.as_py(), [body.as_buffer()])

    with ThreadPoolExecutor(WRITES_PER_TASK) as pool:
        for batch in batches:
            sizes = pa.array(
                pool.map(write_file, batch["file_key"], batch["body"]), pa.int64()
            )
            yield batch.drop_columns("body").append_column("size_bytes", sizes)


def _copy_files(source_root: str, root: str, batches: Batches) -> Batches:
    source = open_arrow_folder(source_root)
    writer = FileWriter(root)

    def copy_file(row: dict[str, str]) -> int:
        return writer.publish(row["file_key"], _read_blocks(source, row["source_key"]))

    with ThreadPoolExecutor(WRITES_PER_TASK) as pool:
        for batch in batches:
            sizes = pa.array(pool.map(copy_file, batch.to_pylist()), pa.int64())
            yield batch.append_column("size_bytes", sizes)


def _concatenate_files(source_root: str, root: str, batches: Batches) -> Batches:
    source = open_arrow_folder(source_root)
    writer = FileWriter(root)
    rows = (row for batch in batches for row in batch.to_pylist())
    for key, chunks in groupby(rows, itemgetter("file_key")):
        blocks = (
            block
            for chunk in chunks
            for block in _read_blocks(source, chunk["source_key"])
        )
        yield pa.record_batch(
            {"file_key": [key], "size_bytes": [writer.publish(key, blocks)]}
        )


def _read_blocks(folder: fs.FileSystem, key: str) -> Iterator[bytes]:
    with folder.open_input_stream(key, compression=None) as stream:
        while block := stream.read(BLOCK_BYTES):
            yield block


register_module_by_value(__name__)
