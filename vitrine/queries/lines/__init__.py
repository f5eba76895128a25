"""Queries that parse the raw lines of landed files into typed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.arrays import element_count
from vitrine.functions.paths import matches_prefix_regex
from vitrine.jobs.inferred import describe_inferred, load_inferred
from vitrine.queries.inputs import landed_lines, load_landed_records, new_warehouse
from vitrine.schema import MEDIA
from vitrine.session import ensure_min_partitions
from vitrine.sources.json_shape import profile_json_paths

# Permissive text file pattern: it also matches 'a_txt' and 'a.txt.bak'.
LOOSE_TEXT_PATTERN = ".*.txt"


def load_inferred_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed lines with a schema inferred from all of them; describe each field path."""
    warehouse = new_warehouse(spark)
    load_inferred(ensure_min_partitions(landed_lines(spark, data_dir)), warehouse)
    return describe_inferred(warehouse)
