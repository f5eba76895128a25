"""Data quality checks for rows that a load would reject or drop."""

from pyspark.sql import DataFrame, SparkSession

from vitrine.analytics import audits, sizing
from vitrine.plans.serving import serving_items
from vitrine.queries.inputs import artifacts, read_catalogue
from vitrine.schema import RECORD_ORDER


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate ids, accession numbers and serving keys."""
    return audits.find_key_violations(artifacts(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in the required columns of the normalized model."""
    return audits.find_null_violations(artifacts(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all seven foreign keys; orphan rows are files whose media element is incomplete."""
    return audits.find_orphan_rows(artifacts(spark, data_dir)).selectExpr(
        "resource_id", "media_id", "url", *RECORD_ORDER, "record_id AS id"
    )


def check_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find notes and physical descriptions that exceed the warehouse's maximum text length."""
    return audits.find_overlong_texts(artifacts(spark, data_dir))


def check_type_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timestamps and file sizes that are out of range for their declared column types."""
    return audits.find_out_of_range_numbers(read_catalogue(spark, data_dir))


def check_single_valued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find multi-valued arrays where the models keep only the first element."""
    return audits.find_multi_valued_lists(read_catalogue(spark, data_dir))


def check_item_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the serving items whose key or body exceeds a key-value store's size limits."""
    return audits.audit_item_sizes(serving_items(artifacts(spark, data_dir)))


def shared_media_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find file URLs shared by multiple ids; the serving table keeps each for only one id."""
    return audits.find_shared_urls(artifacts(spark, data_dir))


def unserved_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the image files silently dropped from the serving table, with the reason for each."""
    return sizing.unserved_files(artifacts(spark, data_dir))


def reconcile_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts per id across the normalized, star and serving models."""
    return sizing.reconcile(artifacts(spark, data_dir))
