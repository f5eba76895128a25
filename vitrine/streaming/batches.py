"""Shared utilities for streaming jobs: restartable micro-batches and their target tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from vitrine.operators.columns import union_all
from vitrine.operators.dedupe import keep_last
from vitrine.scratch import scratch_scope, stage
from vitrine.sinks.warehouse import Warehouse

NUM_KEY_PARTITIONS = 32
NUM_ID_PARTITIONS = 256
IDS_PER_RANGE = 2**16


def start_micro_batch_query(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    write_batch: Callable[[DataFrame, int, Warehouse], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch, its id and the warehouse to `write_batch`.

    Each batch's writes commit atomically, and progress is checkpointed in the warehouse. A restart
    replays at most the last batch, with the same batch id. With an `interval` such as '5 minutes'
    the query runs indefinitely; without one it stops after processing all available input.
    """

    def write_batch_atomically(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(), warehouse.together() as txn:
            write_batch(batch_df, batch_id, txn)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(write_batch_atomically)
        .option("checkpointLocation", f"{warehouse.root}/progress/{job_name}")
        .trigger(**trigger)
        .start()
    )


@dataclass(frozen=True)
class KeyedTable:
    """A warehouse table that stores the row with the highest `version` for each key.

    The table is hash-partitioned by key into `parts` partitions, and an upsert rewrites only the
    affected ones. Upserts are idempotent and independent of arrival order.

    If a key's latest row has `deleted_flag` set, the key is removed from the table. The row is kept
    as a tombstone in `<name>_deletions`, so a late-arriving older row can't reinsert the key.
    """

    name: str
    key: Sequence[str]
    version: Sequence[Column | str]
    deleted_flag: str | None = None
    parts: int = NUM_KEY_PARTITIONS

    def follow(
        self, stream_df: DataFrame, warehouse: Warehouse, interval: str | None
    ) -> StreamingQuery:
        """Upsert every micro-batch of a stream, creating the table if it is missing.

        Raises:
            ValueError: the existing table has a different number of partitions.
        """
        for table in self._tables():
            if any(
                partition_id not in self._part_numbers()
                for partition_id in warehouse.parts(table)
            ):
                raise ValueError(f"{table} is not divided into {self.parts} parts")
            warehouse.create(table, stream_df.schema)
        return start_micro_batch_query(
            stream_df,
            warehouse,
            self.name,
            lambda df, _, txn: self._upsert(df, txn),
            interval,
        )

    def _upsert(self, batch_df: DataFrame, warehouse: Warehouse) -> None:
        updates_df = stage(keep_last(batch_df, self.key, self.version))
        partition_expr = self._part_numbers().start + pmod(
            xxhash64(*self.key), lit(self.parts)
        )
        partition_ids = _collect_partition_ids(updates_df, partition_expr)
        existing_dfs = (
            warehouse.read(table, partition_ids) for table in self._tables()
        )
        latest_df = keep_last(
            union_all([updates_df, *existing_dfs]), self.key, self.version
        )
        latest_df = stage(latest_df) if self.deleted_flag else latest_df
        for table, condition in self._tables().items():
            warehouse.replace_parts(
                table, latest_df.filter(condition), partition_expr, partition_ids
            )

    def _part_numbers(self) -> range:
        """Return partition ids unique to this value of `parts`, so changing it is detectable."""
        return range(self.parts**2, self.parts**2 + self.parts)

    def _tables(self) -> dict[str, Column]:
        if not self.deleted_flag:
            return {self.name: lit(True)}
        is_deleted = col(self.deleted_flag)
        return {self.name: ~is_deleted, f"{self.name}_deletions": is_deleted}


def deduplicate_across_batches(
    batch_df: DataFrame, id_column: str, warehouse: Warehouse, state_table: str
) -> DataFrame:
    """Return the distinct rows whose integer id isn't in `state_table`, and record their ids there.

    Ids are partitioned by range, so a batch reads and rewrites only the affected partitions: a late
    id costs one extra partition, however long the stream has run. Null ids are never recorded.
    """
    distinct_df = stage(batch_df.distinct())
    ids_df = distinct_df.select(id_column).dropna()
    partition_expr = pmod(floor(col(id_column) / IDS_PER_RANGE), lit(NUM_ID_PARTITIONS))
    partition_ids = _collect_partition_ids(ids_df, partition_expr)
    warehouse.create(state_table, ids_df.schema)
    seen_ids_df = warehouse.read(state_table, partition_ids)
    warehouse.replace_parts(
        state_table, ids_df.union(seen_ids_df).distinct(), partition_expr, partition_ids
    )
    return distinct_df.join(seen_ids_df, id_column, "left_anti")


def _collect_partition_ids(df: DataFrame, partition_expr: Column) -> set[int]:
    return {
        partition_id
        for (partition_id,) in df.select(partition_expr).distinct().collect()
    }
