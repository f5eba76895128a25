"""Named tables in a shared folder, with atomic overwrites and appends.

Spark's overwrite mode deletes a table before writing the new one, so a failure in between loses
the data. Here every write goes to a new subfolder of ordinary files, and becomes visible only
once a versioned commit marker lists it among the table's subfolders:

    <root>/<table>/00000002-<id>/         the data files of one write
    <root>/<table>/_markers/00000002      the table snapshot after that write

Nothing is deleted; `superseded` lists the subfolders that a retention policy may remove.
Concurrent writes to the same table are not supported.
"""

import json
import posixpath
from bisect import bisect_left
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitrine.filesystems import SharedPath
from vitrine.operators.columns import conform_to_schema

COMMIT_MARKERS_DIR = "_markers"
RELEASES_DIR = "_releases"
PARTITION_COLUMN = "stored_part"
# Number of subfolders in one size tier that are compacted into one of the next tier. This keeps
# both the subfolder count and write amplification logarithmic in the number of appends.
MERGE_FANOUT = 16


class _CommitMarker(NamedTuple):
    """A table snapshot after one write. `folders` are relative to the table folder."""

    schema: StructType
    folders: Sequence[str] = ()
    file_format: str = "parquet"
    is_partitioned: bool = False
    appends: int = 0
    last_batch: Sequence[int | str | None] = (None, None)
    release: str | None = None


class Warehouse:
    """Manages the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, *, release: str | None = None):
        self.spark = spark
        self.root = SharedPath(spark, root).uri
        self._release = release

    @contextmanager
    def together(self) -> Iterator[Self]:
        """Yield a warehouse whose writes to all tables commit atomically if the block succeeds."""
        release = uuid4().hex
        yield type(self)(self.spark, self.root, release=release)
        self._path(RELEASES_DIR, release).write_text("")

    def tables(self) -> list[str]:
        """List the names of all tables."""
        candidates = (
            marker.split("/")[-3] for marker in self._marker_path("*", 1).matches()
        )
        return sorted(filter(self.exists, candidates))

    def exists(self, table: str) -> bool:
        """Return whether the table has a committed write."""
        return self._current(table) is not None

    def read(
        self, table: str, partition_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Read a snapshot of the table or selected partitions, isolated from later writes."""
        if not (marker := self._current(table)):
            raise FileNotFoundError(f"no table {table} in {self.root}")
        folders = [
            name
            for name in marker.folders
            if partition_ids is None or _parse_partition_id(name) in partition_ids
        ]
        return self._scan(table, marker, folders)

    def create_views(self) -> None:
        """Register each table's current snapshot as a temporary view with the same name."""
        for table in self.tables():
            self.read(table).createOrReplaceTempView(table)

    def create(self, table: str, schema: StructType, *, reset: bool = False) -> None:
        """Create an empty table with `schema`. An existing table is kept unless `reset` is set."""
        if reset or not self.exists(table):
            self._finish(table, _CommitMarker(schema))

    def replace(
        self,
        table: str,
        df: DataFrame,
        *,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the table's rows and schema. `df` may itself read from the table."""
        last_batch = (self._current(table) or _CommitMarker(df.schema)).last_batch
        folder = self._write(table, df, file_format, partition_by)
        marker = _CommitMarker(df.schema, [folder], file_format, bool(partition_by))
        self._finish(table, marker._replace(last_batch=last_batch))

    def replace_parts(
        self,
        table: str,
        df: DataFrame,
        partition_expr: Column,
        partition_ids: Collection[int],
    ) -> None:
        """Overwrite only the partitions whose integer `partition_expr` is in `partition_ids`.

        The table must already exist and must only be written through this method.
        """
        marker = self._current(table)
        partitioned_df = conform_to_schema(df, marker.schema).withColumn(
            PARTITION_COLUMN, partition_expr
        )
        folder = self._write(
            table,
            partitioned_df.hint("rebalance", PARTITION_COLUMN),
            marker.file_format,
            [PARTITION_COLUMN],
        )
        new_partitions = map(
            posixpath.basename,
            self._path(table, folder, f"{PARTITION_COLUMN}=*").matches(),
        )
        unchanged_folders = [
            name
            for name in marker.folders
            if _parse_partition_id(name) not in partition_ids
        ]
        self._finish(
            table,
            marker._replace(
                folders=unchanged_folders + [f"{folder}/{x}" for x in new_partitions]
            ),
        )

    def append(
        self, table: str, df: DataFrame, *, batch: int | None = None
    ) -> DataFrame:
        """Append rows by column name, cast to the table's schema; create the table if missing.

        The write is skipped if `batch` matches the last committed batch ID, so retrying after a
        failure is idempotent. Returns the appended rows as stored.
        """
        marker = self._current(table) or _CommitMarker(df.schema.toNullable())
        if marker.is_partitioned:
            raise ValueError(f"the partitioned table {table} can only be replaced")
        last_batch_id, folder = marker.last_batch
        if batch is None or batch != last_batch_id:
            folder = self._write(
                table, conform_to_schema(df, marker.schema), marker.file_format
            )
            new_marker = marker._replace(
                folders=[*marker.folders, folder],
                appends=marker.appends + 1,
                last_batch=marker.last_batch if batch is None else (batch, folder),
            )
            self._finish(table, self._merge_appends(table, new_marker))
        return self._scan(table, marker, [folder])

    def folders(self, table: str) -> list[str]:
        """List the subfolders in the table's current snapshot."""
        marker = self._current(table)
        return (
            [f"{self.root}/{table}/{name}" for name in marker.folders] if marker else []
        )

    def parts(self, table: str) -> set[int]:
        """Return the IDs of the non-empty partitions of a table written with `replace_parts`."""
        return set(map(_parse_partition_id, self.folders(table)))

    def superseded(self, table: str) -> list[str]:
        """List the subfolders replaced by a later write or orphaned by an interrupted one."""
        if not (marker := self._current(table)):
            return []
        referenced = {name.partition("/")[0] for name in marker.folders}
        latest_version = max(referenced, default="")[:8]
        referenced.add(marker.last_batch[1])
        names = map(posixpath.basename, self._path(table, "[0-9]*").matches())
        unreferenced = (
            name
            for name in names
            if name not in referenced and name[:8] <= latest_version
        )
        return sorted(f"{self.root}/{table}/{name}" for name in unreferenced)

    def _merge_appends(self, table: str, marker: _CommitMarker) -> _CommitMarker:
        append_count = marker.appends
        while append_count % MERGE_FANOUT == 0:
            small_files_df = self._scan(table, marker, marker.folders[-MERGE_FANOUT:])
            compacted_folder = self._write(
                table, small_files_df.hint("rebalance"), marker.file_format
            )
            marker = marker._replace(
                folders=[*marker.folders[:-MERGE_FANOUT], compacted_folder]
            )
            append_count //= MERGE_FANOUT
        return marker

    def _scan(
        self, table: str, marker: _CommitMarker, folders: Sequence[str]
    ) -> DataFrame:
        paths = [f"{self.root}/{table}/{name}" for name in folders]
        return self.spark.read.load(paths, marker.file_format, marker.schema)

    def _write(
        self,
        table: str,
        df: DataFrame,
        file_format: str,
        partition_by: Sequence[str] = (),
    ) -> str:
        """Write to a uniquely named subfolder to avoid conflicts with files from failed writes."""
        folder = f"{self._marker_count(table) + 1:08d}-{uuid4().hex[:12]}"
        path = f"{self.root}/{table}/{folder}"
        df.write.save(path, file_format, partitionBy=list(partition_by) or None)
        return folder

    def _finish(self, table: str, marker: _CommitMarker) -> None:
        overrides = {
            "schema": marker.schema.toNullable().jsonValue(),
            "release": self._release,
        }
        path = self._marker_path(table, self._marker_count(table) + 1)
        path.write_text(json.dumps(marker._asdict() | overrides))

    def _current(self, table: str) -> _CommitMarker | None:
        """Return the latest visible marker, skipping other uncommitted `together` transactions."""
        for version in range(self._marker_count(table), 0, -1):
            marker = _CommitMarker(
                **json.loads(self._marker_path(table, version).read_text())
            )
            is_autocommit_or_own = marker.release in (None, self._release)
            if (
                is_autocommit_or_own
                or self._path(RELEASES_DIR, marker.release).exists()
            ):
                return marker._replace(schema=StructType.fromJson(marker.schema))
        return None

    def _marker_count(self, table: str) -> int:
        """Count markers by binary search, since listing gets slower the longer a stream runs."""

        def is_next_missing(version: int) -> bool:
            return not self._marker_path(table, version + 1).exists()

        upper_bound = 1
        while not is_next_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, key=is_next_missing)

    def _marker_path(self, table: str, version: int) -> SharedPath:
        return self._path(table, COMMIT_MARKERS_DIR, f"{version:08d}")

    def _path(self, *segments: str) -> SharedPath:
        return SharedPath(self.spark, "/".join([self.root, *segments]))


def _parse_partition_id(folder: str) -> int:
    return int(folder.rpartition("=")[2])
