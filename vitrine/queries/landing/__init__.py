"""Queries for the publisher's source files, the landing folder and the weekly refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from vitrine.jobs import file_sync
from vitrine.jobs.landing import LandingRule, land_files, plan_landing, refresh_landing
from vitrine.jobs.weekly import WeeklyRun
from vitrine.queries.inputs import landed_lines, new_warehouse
from vitrine.scratch import create_scratch_folder
from vitrine.session import ensure_min_partitions
from vitrine.sinks.files import write_lines
from vitrine.sources.files import profile_text, compute_file_checksums
from vitrine.sources.tables import read_table

TECH_UNIT_RULE = LandingRule(prefix="metadata/catalog/tech", unit_folder="tech")


def list_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files under the source prefix, with their size and target landing key."""
    landing_plan = plan_landing(_read_source_objects(spark, data_dir), TECH_UNIT_RULE)
    size = octet_length("body").cast("bigint").alias("size_bytes")
    return landing_plan.select(
        "object_key", "folder", "name", size, "selected", "target_key"
    )


def decode_text_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each source file to detect invalid encodings and missing trailing newlines."""
    return profile_text(
        _read_source_objects(spark, data_dir).select("object_key", "body")
    )


def land_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy one unit's files into an empty landing folder, and checksum the copies."""
    landing_dir = create_scratch_folder(spark, "landing")
    landed = land_files(
        spark, _read_source_objects(spark, data_dir), landing_dir, TECH_UNIT_RULE
    )
    return compute_file_checksums(landed, landing_dir).withColumnRenamed(
        "file_key", "target_key"
    )


def reland_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh an existing landing folder, and classify its files as new, replaced or stale."""
    landing_dir = create_scratch_folder(spark, "landing")
    write_lines(landed_lines(spark, data_dir), landing_dir)
    files = refresh_landing(
        spark, _read_source_objects(spark, data_dir), landing_dir, TECH_UNIT_RULE
    )
    return compute_file_checksums(files, landing_dir).withColumnRenamed(
        "file_key", "target_key"
    )


def weekly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the files, rebuild all three models, and report the rows written per stage."""
    root = create_scratch_folder(spark, "weekly")
    source = _read_source_objects(spark, data_dir)
    return WeeklyRun(
        spark, source, f"{root}/landing", f"{root}/output", TECH_UNIT_RULE, "first"
    ).run()


def _read_source_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_objects")
