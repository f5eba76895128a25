"""Streaming ingestion of raw JSON lines."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructType

from vitrine.schema import ORIGIN_SCHEMA, RECORD_SCHEMA, struct_of
from vitrine.session import ensure_min_partitions
from vitrine.sinks.warehouse import Warehouse
from vitrine.sources.json_lines import parse_lines, shard_lines
from vitrine.streaming.batches import start_micro_batch_query

INGESTED_RECORDS_TABLE = "ingested_records"
BAD_LINES = "ingested_bad_lines"
_ERROR_SCHEMA = struct_of(reason=StringType(), line=StringType())


def ingest_lines(
    lines: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append each non-blank line, exactly once, to `ingested_records` or `ingested_bad_lines`."""
    warehouse.create(
        INGESTED_RECORDS_TABLE, StructType([*ORIGIN_SCHEMA, *RECORD_SCHEMA])
    )
    warehouse.create(BAD_LINES, StructType([*ORIGIN_SCHEMA, *_ERROR_SCHEMA]))

    def write_batch(batch_df: DataFrame, batch_id: int, txn: Warehouse) -> None:
        parsed = parse_lines(ensure_min_partitions(batch_df), RECORD_SCHEMA)
        txn.append(INGESTED_RECORDS_TABLE, parsed.records, batch=batch_id)
        txn.append(BAD_LINES, parsed.bad_lines, batch=batch_id)

    return start_micro_batch_query(
        shard_lines(lines), warehouse, INGESTED_RECORDS_TABLE, write_batch, interval
    )
