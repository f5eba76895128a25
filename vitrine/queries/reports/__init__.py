"""Reports on the collection."""

from pyspark.sql import DataFrame, SparkSession

from vitrine.analytics import reports
from vitrine.plans import normalized
from vitrine.queries.inputs import artifacts
from vitrine.schema import RECORD_ORDER

CREDIT_LINES_PER_UNIT = 5
ENTRIES_PER_PAGE = 100


def artifacts_by_maker_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows, artifacts and images per maker and object type."""
    return reports.makers_by_object_type(artifacts(spark, data_dir))


def holdings_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up holdings and image counts by unit, object type and place."""
    return reports.rollup_holdings(artifacts(spark, data_dir))


def set_image_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report image coverage and image size for each set."""
    return reports.set_coverage(artifacts(spark, data_dir))


def top_credit_lines_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each unit's top five credit lines by artifact count."""
    return reports.top_credit_lines(artifacts(spark, data_dir), CREDIT_LINES_PER_UNIT)


def origin_rights_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count artifacts and images by country of origin and reuse rights."""
    return reports.origins_by_rights(artifacts(spark, data_dir))


def largest_image_per_artifact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artifact's largest image file by pixel count."""
    return reports.largest_images(artifacts(spark, data_dir))


def physical_description_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each record's materials, size and weight into separate columns."""
    return reports.pivot_physical_descriptions(
        artifacts(spark, data_dir), *RECORD_ORDER, "id"
    )
