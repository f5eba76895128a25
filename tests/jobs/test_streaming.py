"""Test streaming jobs with dirty, out-of-order rows in multiple batches and a mid-run failure."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up
from tests.made_up import make_delivery, record, make_request
from tests.support import assert_matches_sql, rows, crash_before_commit
from vitrine.queries import streams
from vitrine.sources.tables import stream_table
from vitrine.streaming import deliveries, lines
from vitrine.streaming.batches import IDS_PER_RANGE, deduplicate_across_batches

STREAMED_TABLES = ("landed_lines", "record_deliveries", "delete_requests")
NUM_PARTS = 3


@pytest.fixture
def arrive(dirty_tables, tmp_path):
    """Provide a function that writes one part file per streamed table and returns the input dir."""

    def write_part(part):
        for name in STREAMED_TABLES:
            table = pq.read_table(f"{dirty_tables}/{name}.parquet")
            shuffled_indices = random.Random(6).sample(range(len(table)), len(table))
            table_dir = tmp_path / "input" / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            # Spark ignores names starting with '_', so it never reads a partially written file.
            pq.write_table(
                table.take(shuffled_indices[part::NUM_PARTS]), table_dir / "_arriving"
            )
            (table_dir / "_arriving").rename(table_dir / f"{part}.parquet")
        return str(tmp_path / "input")

    return write_part


@pytest.mark.parametrize(
    ("query", "last_written"),
    [
        (streams.stream_ingest_lines, lines.BAD_LINES),
        (streams.stream_media_files, deliveries.MEDIA_FILES_TABLE),
        (streams.stream_latest_records, deliveries.LATEST_RECORDS_TABLE),
        (streams.stream_weekly_quality, deliveries.BATCH_QUALITY_TABLE),
        (
            streams.stream_keyed_puts_and_deletes,
            f"{deliveries.LIVE_ITEMS_TABLE}_deletions",
        ),
    ],
)
def test_output_is_exactly_once_across_batches_and_restarts(
    spark, dirty_tables, warehouse, arrive, monkeypatch, query, last_written
):
    monkeypatch.setattr(streams, "new_warehouse", lambda _: warehouse)
    monkeypatch.setattr("vitrine.sinks.warehouse.MERGE_FANOUT", 2)
    query(spark, arrive(0))
    with crash_before_commit(last_written), pytest.raises(StreamingQueryException):
        query(spark, arrive(1))
    assert_matches_sql(query(spark, arrive(2)), query.__name__, dirty_tables)


def test_stream_with_trigger_interval_processes_new_files_while_running(
    spark, dirty_tables, warehouse, arrive
):
    source = stream_table(spark, arrive(0), "record_deliveries")
    query = deliveries.monitor_weekly_quality(
        source, warehouse, interval="100 milliseconds"
    )
    try:
        for part in range(1, NUM_PARTS):
            query.processAllAvailable()
            arrive(part)
        # The first call may return based on a listing that started before the last file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        deliveries.get_weekly_quality_metrics(warehouse),
        "stream_weekly_quality",
        dirty_tables,
    )


def test_view_has_one_row_per_live_key_and_unchanged_partitions_are_kept(
    spark, warehouse, tmp_path
):
    def run_batch(batch_id, parts=32, **rows_by_table):
        for table in ("record_deliveries", "delete_requests"):
            (table_dir := tmp_path / f"{table}.parquet").mkdir(exist_ok=True)
            made_up.write_table(
                table_dir / f"{batch_id}.parquet", table, rows_by_table.get(table, [])
            )
        sources = (
            stream_table(spark, str(tmp_path), table) for table in STREAMED_TABLES[1:]
        )
        deliveries.apply_puts_and_deletes(
            *sources, warehouse, parts=parts
        ).awaitTermination()
        return set(warehouse.folders(deliveries.LIVE_ITEMS_TABLE))

    initial_dirs = run_batch(
        0, record_deliveries=[make_delivery(n, record(n), hours=2) for n in range(40)]
    )
    run_batch(1, delete_requests=[make_request(1, "A-1", "u-1", hours=3)])
    late = make_delivery(41, record(1), hours=1)
    newer = make_delivery(42, record(2, title="New"), hours=4)
    final_dirs = run_batch(2, record_deliveries=[late, newer])

    warehouse.create_views()
    expected = ["New", *(f"Title {n}" for n in range(40) if n not in (1, 2))]
    assert rows(spark.sql("SELECT title FROM live_items"), "title") == sorted(expected)
    assert len(initial_dirs) > 10 and len(initial_dirs - final_dirs) <= 2
    with pytest.raises(ValueError, match="64 parts"):
        run_batch(3, parts=64)


def test_deduplicating_late_id_scans_its_range_instead_of_full_history(
    spark, warehouse
):
    history_df = spark.range(0, 50 * IDS_PER_RANGE, IDS_PER_RANGE // 2)
    assert (
        deduplicate_across_batches(history_df, "id", warehouse, "seen").count() == 100
    )
    for new_id in range(50 * IDS_PER_RANGE, 50 * IDS_PER_RANGE + 3):
        state_files = set(warehouse.read("seen").inputFiles())
        batch_df = spark.sql(f"VALUES (0L), ({new_id}), ({new_id}) AS t(id)")
        deduplicated_df = deduplicate_across_batches(batch_df, "id", warehouse, "seen")
        assert rows(deduplicated_df, "id") == [new_id]
        assert (
            len(state_files) >= 50
            and len(state_files & set(deduplicated_df.inputFiles())) <= 2
        )
