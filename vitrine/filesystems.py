"""Shared storage access: Hadoop's client for metadata operations, Arrow's for I/O inside tasks."""

import re
from urllib.parse import quote
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import SparkSession

from vitrine.session import register_module_by_value

URI = re.compile(
    r"(?P<scheme>[a-z][a-z0-9]*):(?://(?P<authority>[^/]*))?(?P<path>/.*)?", re.DOTALL
)
# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_arrow_folder(uri: str) -> fs.SubTreeFileSystem:
    """Return an Arrow filesystem rooted at a fully qualified folder URI."""
    scheme, authority, path = URI.fullmatch(uri).groups("")
    if scheme == "file":
        return fs.SubTreeFileSystem(path, fs.LocalFileSystem())
    filesystem, root = fs.FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(path)}"
    )
    return fs.SubTreeFileSystem(root, filesystem)


class SharedPath:
    """A path resolved with the same configuration and credentials as Spark's readers and writers."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._filesystem = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves identically on every node."""
        return self._filesystem.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._filesystem.exists(self._path)

    def matches(self) -> list[str]:
        """Expand this path as a glob and return the matching paths."""
        statuses = self._filesystem.globStatus(self._path) or []
        return [status.getPath().toString() for status in statuses]

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._filesystem.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file atomically."""
        temp_path = self._path.suffix(".draft")
        stream = self._filesystem.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._filesystem.rename(temp_path, self._path):
            raise OSError(f"could not create {self.uri}")


class TemporaryFolder(SharedPath):
    """A folder created on initialization and deleted on application exit, if not removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self._filesystem.mkdirs(self._path)
        self._filesystem.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._filesystem.delete(self._path, True)
        self._filesystem.cancelDeleteOnExit(self._path)


register_module_by_value(__name__)
