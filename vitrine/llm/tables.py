"""The text tables, each stored as a Parquet file or folder named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from vitrine.session import ensure_min_partitions

TEXT_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full table with its declared schema."""
    return spark.read.schema(TEXT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents with enough partitions to use every core."""
    return ensure_min_partitions(read_text_table(spark, data_dir, "documents"))
