"""Input tables, each stored as a Parquet file or folder named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from vitrine.schema import DELIVERY_SCHEMA, ORIGIN_SCHEMA, RECORD_SCHEMA, struct_of

_OBJECT_SCHEMA = struct_of(
    object_key=StringType(), last_modified=TimestampNTZType(), body=BinaryType()
)
_REQUEST_SCHEMA = struct_of(
    request_id=LongType(),
    requested_at=TimestampNTZType(),
    identifier=StringType(),
    media_url=StringType(),
)
INPUT_SCHEMAS = {
    "source_objects": _OBJECT_SCHEMA,
    "landed_lines": StructType([*ORIGIN_SCHEMA, *struct_of(line=StringType())]),
    "catalog_records": StructType([*ORIGIN_SCHEMA, *RECORD_SCHEMA]),
    "record_deliveries": StructType([*DELIVERY_SCHEMA, *RECORD_SCHEMA]),
    "delete_requests": _REQUEST_SCHEMA,
    "lookup_requests": _REQUEST_SCHEMA,
}
DEFAULT_BATCH_BYTES = 256 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Read a table as a file stream, with about `batch_bytes` per micro-batch."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The stream reader treats a plain path as a folder; a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
