"""Spark session configuration and execution helpers."""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Recommended defaults. Results don't depend on them, so the library also runs in a custom session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A refresh generates more classes than the default codegen cache holds, and reuses many.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Loading ICU case mappings takes seconds per JVM; the built-in mappings are sufficient here.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording the Python call site of every column costs more than planning a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_ACTIONS = 10
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, use the one set by spark-submit."""
    builder = SparkSession.builder.appName("vitrine").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def arrow_batches_of(spark: SparkSession, size_bytes: int) -> Iterator[None]:
    """Limit Arrow batches to about `size_bytes` for actions in the block, without splitting rows.

    Has no effect if the session already sets `ARROW_BATCH_SETTING`.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is not None:
        yield
        return
    spark.conf.set(ARROW_BATCH_SETTING, size_bytes)
    try:
        yield
    finally:
        spark.conf.unset(ARROW_BATCH_SETTING)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive per-row work if it has fewer partitions than cores.

    A large table already has enough partitions and is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def run_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run an independent Spark action per item concurrently, so stragglers overlap other jobs."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors don't need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
