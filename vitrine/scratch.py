"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

They are written as Parquet, so they survive the loss of any executor, later steps read only the
columns they need, and Spark knows their true size when it chooses a join strategy.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from vitrine.filesystems import TemporaryFolder
from vitrine.session import is_local

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder that lasts until the scratch scope or application ends."""
    folder = TemporaryFolder(spark, _shared_root(spark), f"vitrine-{purpose}")
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return folder.uri


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet and read it back, truncating its lineage."""
    folder = create_scratch_folder(df.sparkSession, "stage")
    df.write.mode("append").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch folders created inside the block on exit.

    Use for work that persists its results elsewhere before exiting, such as a load or micro-batch.
    """
    scoped_folders: list[TemporaryFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def _shared_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    if (
        root := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="vitrine-"))
    return context.getCheckpointDir()
