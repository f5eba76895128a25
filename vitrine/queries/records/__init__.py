"""Queries that reshape, preview and deduplicate catalogue records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vitrine.functions.arrays import element_count
from vitrine.operators.dedupe import distinct_rows, keep_first
from vitrine.operators.nested import explode_array, flatten_deep
from vitrine.operators.ordinals import head
from vitrine.queries.inputs import artifacts, read_catalogue
from vitrine.schema import FREETEXT, LABELLED_LISTS, RECORD_ORDER, RECORD_SCHEMA

HEAD_ROWS = 5


def head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records in file order."""
    records = artifacts(spark, data_dir).select(
        *RECORD_ORDER, "id", "unitcode", "title"
    )
    return head(records, RECORD_ORDER, HEAD_ROWS)


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested structs into columns named by field path, leaving arrays intact."""
    flattened = flatten_deep(read_catalogue(spark, data_dir), separator="_")
    return flattened.toDF(*map(str.lower, flattened.columns)).select(
        *RECORD_ORDER,
        "id",
        "title",
        "content_freetext_name",
        "content_freetext_notes",
        "content_indexedstructured_object_type",
        "content_indexedstructured_place",
        "content_indexedstructured_usage_flag",
    )


def freetext_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the eight labelled arrays into long format; an empty array yields one null row."""
    freetext = read_catalogue(spark, data_dir).select(
        *RECORD_ORDER, "id", f"{FREETEXT}.*"
    )
    unpivoted = freetext.unpivot(
        [*RECORD_ORDER, "id"], list(LABELLED_LISTS), "field", "entries"
    )
    entries = explode_array(unpivoted, col("entries"))
    return entries.select(*RECORD_ORDER, "id", "field", "position", "element.*")


def distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on all record fields, including nested ones; keep the earliest with a count."""
    return distinct_rows(
        read_catalogue(spark, data_dir),
        RECORD_SCHEMA.names,
        RECORD_ORDER,
        ["id", "hash", "title"],
    )


def first_record_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by id, keeping the first record in file order."""
    records = artifacts(spark, data_dir).select(
        "id",
        *RECORD_ORDER,
        "unitcode",
        "hash",
        "lasttimeupdated",
        "title",
        element_count("media.type").alias("media_count"),
    )
    return keep_first(records, ["id"], RECORD_ORDER)
