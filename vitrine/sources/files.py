"""List and read plain files on the executors.

Spark's built-in file sources skip empty files and names that start with '_' or '.', and don't expose
line numbers. A landing folder needs all three, so these readers work from a manifest: a
DataFrame with each file's `file_key`, relative to the folder, and its `size_bytes`.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    col,
    count,
    explode,
    is_valid_utf8,
    lit,
    octet_length,
    replace,
    sequence,
    when,
)

from vitrine.filesystems import SharedPath, open_arrow_folder
from vitrine.operators.columns import union_all
from vitrine.operators.profiling import total
from vitrine.scratch import stage
from vitrine.session import register_module_by_value, shuffle_partitions

BYTES_PER_TASK = 512 * 2**20
# Opening a file takes about as long as reading this many bytes.
OPEN_COST_BYTES = 2**20
SPLITS_PER_TASK = 8
MAX_SPLIT_BYTES = 64 * 2**20
BLOCK_BYTES = 2**20

Batches = Iterator[pa.RecordBatch]


class Workload(NamedTuple):
    """The task count and split size for processing a set of files."""

    tasks: int
    split_bytes: int


def list_files(spark: SparkSession, folder: str, prefix: str = "") -> DataFrame:
    """Return a manifest of files whose key starts with `prefix`; empty if the folder is missing.

    The tree is traversed breadth-first, with each level's subfolders distributed across tasks.
    """
    root = SharedPath(spark, folder)
    entries = spark.sql("SELECT '' AS file_key, bigint(NULL) AS size_bytes")
    levels = [entries]
    num_subfolders = int(root.exists())
    while num_subfolders:
        num_tasks = min(num_subfolders, shuffle_partitions(spark))
        pending_folders = entries.filter("size_bytes IS NULL").repartition(
            num_tasks, "file_key"
        )
        entries = stage(
            pending_folders.mapInArrow(
                partial(_list_folder_entries, root.uri, prefix), entries.schema
            )
        )
        num_subfolders = entries.filter("size_bytes IS NULL").count()
        levels.append(entries)
    return union_all(levels).filter("size_bytes IS NOT NULL")


def estimate_workload(manifest: DataFrame) -> Workload:
    """Estimate the workload from file sizes, since Spark only sees the manifest's own size."""
    num_files, total_bytes = manifest.agg(count("*"), total("size_bytes")).first()
    num_cores = manifest.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        (total_bytes + num_files * OPEN_COST_BYTES) // BYTES_PER_TASK, num_cores
    )
    split_bytes = total_bytes // (num_tasks * SPLITS_PER_TASK)
    return Workload(num_tasks, min(max(split_bytes, OPEN_COST_BYTES), MAX_SPLIT_BYTES))


def compute_file_checksums(manifest: DataFrame, folder: str) -> DataFrame:
    """Read every file and add its actual `size_bytes` and `md5` to the manifest's columns."""
    root = SharedPath(manifest.sparkSession, folder).uri
    files = manifest.repartition(estimate_workload(manifest).tasks, "file_key").drop(
        "size_bytes"
    )
    schema = files.schema.toNullable().add("size_bytes", "long").add("md5", "string")
    return files.mapInArrow(partial(_compute_checksums, root), schema)


def read_lines(
    manifest: DataFrame, folder: str, split_bytes: int | None = None
) -> DataFrame:
    """Split files on line feeds into rows of `file_key`, 1-based `line_no`, and `line`.

    The trailing line feed is optional, and invalid UTF-8 bytes are preserved. Large files are read
    in parallel splits; a first pass counts lines to find each split's starting line number.
    """
    root = SharedPath(manifest.sparkSession, folder).uri
    workload = estimate_workload(manifest)
    split_bytes = split_bytes or workload.split_bytes
    offsets = sequence(lit(0), col("size_bytes") - 1, lit(split_bytes))
    splits = manifest.filter("size_bytes > 0").select(
        "file_key", explode(offsets).alias("start")
    )

    count_fn = partial(_count_previous_split_lines, root, split_bytes)
    lines_before = F.sum("lines").over(Window.partitionBy("file_key").orderBy("start"))
    remaining_splits = (
        splits.filter("start > 0")
        .repartition(workload.tasks, "file_key", "start")
        .mapInArrow(count_fn, "file_key string, start bigint, lines bigint")
        .select("file_key", "start", lines_before.alias("lines_before"))
    )
    first_splits = splits.filter("start = 0").withColumn("lines_before", lit(0))

    read_fn = partial(_read_splits, root, split_bytes)
    return (
        first_splits.unionByName(remaining_splits)
        .repartition(workload.tasks, "file_key", "start")
        .mapInArrow(read_fn, "file_key string, line_no bigint, line binary")
        .withColumn("line", col("line").cast("string"))
    )


def profile_text(objects: DataFrame) -> DataFrame:
    """Decode each object's full `body` as UTF-8 and compute encoding and line statistics.

    Replaces `body` with `valid_utf8`, `char_count` (null unless valid), `ends_with_newline` and
    `line_count`.
    """
    text = col("body").cast("string")
    size = octet_length("body")
    is_valid = is_valid_utf8(text)
    ends_with_newline = text.endswith("\n")
    newline_count = size - octet_length(replace(text, lit("\n")))
    has_unterminated_line = (size > 0) & ~ends_with_newline
    metrics = {
        "valid_utf8": is_valid,
        "char_count": when(is_valid, char_length(text).cast("bigint")),
        "ends_with_newline": ends_with_newline,
        "line_count": newline_count + has_unterminated_line.cast("bigint"),
    }
    return objects.withColumns(metrics).drop("body")


def _list_folder_entries(root: str, prefix: str, batches: Batches) -> Batches:
    """List each folder's entries that can match the prefix. Subfolders have a null size."""

    def can_match(entry: fs.FileInfo) -> bool:
        is_prefix_ancestor = not entry.is_file and prefix.startswith(f"{entry.path}/")
        return is_prefix_ancestor or entry.path.startswith(prefix)

    folder = open_arrow_folder(root)
    for batch in batches:
        for key in batch["file_key"].to_pylist():
            if entries := list(
                filter(can_match, folder.get_file_info(fs.FileSelector(key)))
            ):
                keys = [entry.path for entry in entries]
                sizes = pa.array([entry.size for entry in entries], pa.int64())
                yield pa.record_batch({"file_key": keys, "size_bytes": sizes})


def _compute_checksums(root: str, batches: Batches) -> Batches:
    folder = open_arrow_folder(root)
    for batch in batches:
        sizes, digests = [], []
        for key in batch["file_key"].to_pylist():
            with folder.open_input_file(key) as file:
                sizes.append(file.size())
                digests.append(hashlib.file_digest(file, "md5").hexdigest())
        batch_with_sizes = batch.append_column(
            "size_bytes", pa.array(sizes, pa.int64())
        )
        yield batch_with_sizes.append_column("md5", pa.array(digests, pa.string()))


def _count_previous_split_lines(
    root: str, split_bytes: int, batches: Batches
) -> Batches:
    folder = open_arrow_folder(root)
    for batch in batches:
        counts = [
            len(
                _read_lines_in_range(
                    folder, split["file_key"], split["start"] - split_bytes, split_bytes
                )
            )
            for split in batch.to_pylist()
        ]
        yield batch.append_column("lines", pa.array(counts, pa.int64()))


def _read_splits(root: str, split_bytes: int, batches: Batches) -> Batches:
    folder = open_arrow_folder(root)
    for batch in batches:
        for split in batch.to_pylist():
            if lines := _read_lines_in_range(
                folder, split["file_key"], split["start"], split_bytes
            ):
                first_line_no = split["lines_before"] + 1
                keys = [split["file_key"]] * len(lines)
                line_numbers = range(first_line_no, first_line_no + len(lines))
                yield pa.record_batch(
                    {"file_key": keys, "line_no": line_numbers, "line": lines}
                )


def _read_lines_in_range(
    folder: fs.FileSystem, key: str, start: int, length: int
) -> list[bytes]:
    """Read the complete lines that start within a byte range."""
    with folder.open_input_file(key) as file:
        if start:
            # A line that spans the start offset belongs to an earlier split.
            file.seek(start - 1)
            _, _, data = file.read(length + 1).partition(b"\n")
        else:
            data = file.read(length)
        if not data:
            return []
        chunks = [data]
        while not chunks[-1].endswith(b"\n") and (block := file.read(BLOCK_BYTES)):
            rest_of_line, line_feed, _ = block.partition(b"\n")
            chunks.append(rest_of_line + line_feed)
    return b"".join(chunks).removesuffix(b"\n").split(b"\n")


register_module_by_value(__name__)
