"""Input tables and scratch storage for the named queries."""

from pyspark.sql import DataFrame, SparkSession

from vitrine.jobs.intake import take_in
from vitrine.plans.artifacts import to_artifacts
from vitrine.scratch import create_scratch_folder
from vitrine.session import ensure_min_partitions
from vitrine.sinks.database import URL_SETTING, Database
from vitrine.sinks.warehouse import Warehouse
from vitrine.sources.tables import read_table


def read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the nested records of all units, with their source `file_key` and `line_no`."""
    return read_table(spark, data_dir, "catalog_records")


def artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalogue and flatten it into the artifacts that the models are built from."""
    return to_artifacts(read_catalogue(spark, data_dir))


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records that the publisher delivered after the initial catalogue."""
    return read_table(spark, data_dir, "record_deliveries")


def landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the landing folder."""
    return read_table(spark, data_dir, "landed_lines")


def load_landed_records(data_dir: str, warehouse: Warehouse) -> DataFrame:
    """Parse the landed lines into records, quarantining invalid lines in the warehouse."""
    return take_in(
        ensure_min_partitions(landed_lines(warehouse.spark, data_dir)), warehouse
    )


def load_landed_artifacts(data_dir: str, warehouse: Warehouse) -> DataFrame:
    """Load the landed records and flatten them into artifacts for building the models."""
    return to_artifacts(load_landed_records(data_dir, warehouse))


def get_session_database(spark: SparkSession) -> Database:
    """Return the session's configured database, falling back to an embedded scratch database."""
    is_configured = spark.conf.get(URL_SETTING, None) is not None
    return Database.from_session(spark) if is_configured else Database.embedded(spark)


def new_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse that lasts until the scratch scope or application ends."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))
