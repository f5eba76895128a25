"""Copy one unit's files, unchanged, from the publisher's store into a landing folder.

The store is either a folder or a DataFrame with each file's `object_key` and `body`. Landing
overwrites files of the same name and never deletes any, so a rerun completes an interrupted run.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, when

from vitrine.filesystems import SharedPath
from vitrine.functions.paths import file_name, parent_folder, target_path
from vitrine.operators.dedupe import keep_last
from vitrine.scratch import stage
from vitrine.sinks.files import STAGING_DIR, copy_files, write_files
from vitrine.sources.files import list_files

# The publisher's per-folder index file, which contains no records.
INDEX_FILE = "index.txt"


@dataclass(frozen=True)
class LandingRule:
    """Selects the files under a literal `prefix` whose parent folder is named `unit_folder`."""

    prefix: str
    unit_folder: str
    target_folder: str = "metadata"


def plan_landing(objects: DataFrame, rule: LandingRule) -> DataFrame:
    """Return the objects under the prefix, adding `folder`, `name`, `selected` and `target_key`."""
    selected = col("folder").eqNullSafe(rule.unit_folder) & ~col("name").isin(
        INDEX_FILE, ""
    )
    return (
        objects.filter(col("object_key").startswith(rule.prefix))
        .withColumns(
            {"folder": parent_folder("object_key"), "name": file_name("object_key")}
        )
        .withColumn("selected", selected)
        .withColumn(
            "target_key", when(selected, target_path(rule.target_folder, "name"))
        )
    )


def land_files(
    spark: SparkSession, source: DataFrame | str, landing_dir: str, rule: LandingRule
) -> DataFrame:
    """Copy the selected files, deduplicating by file name and keeping the greatest source key.

    Returns the `file_key`, `source_key` and `size_bytes` of each copied file.

    Raises:
        FileNotFoundError: the source folder is missing. This must not be mistaken for an empty
            catalogue.
    """
    if isinstance(source, str):
        if not SharedPath(spark, source).exists():
            raise FileNotFoundError(f"no source folder {source}")
        objects = list_files(spark, source, rule.prefix).withColumnRenamed(
            "file_key", "object_key"
        )
        return copy_files(
            _deduplicate_by_file_key(_select_source_files(objects, rule, "size_bytes")),
            source,
            landing_dir,
        )
    # Deduplicate on keys alone, which avoids shuffling file bodies as long as duplicates are few.
    keys = _select_source_files(source, rule)
    duplicate_keys = stage(
        keys.join(_deduplicate_by_file_key(keys), "source_key", "left_anti").select(
            "source_key"
        )
    )
    files = _select_source_files(source, rule, "body").join(
        duplicate_keys, "source_key", "left_anti"
    )
    return write_files(files.select(*keys.columns, "body"), landing_dir)


def refresh_landing(
    spark: SparkSession, source: DataFrame | str, landing_dir: str, rule: LandingRule
) -> DataFrame:
    """Copy the selected files into the landing folder and return a manifest of all its files.

    A file's `status` is `new`, `replaced`, or `stale` if it already existed and wasn't recopied.
    """
    existing = list_files(spark, landing_dir).filter(
        ~col("file_key").startswith(f"{STAGING_DIR}/")
    )
    landed = land_files(spark, source, landing_dir, rule)
    status = (
        when(isnull("old_size"), "new")
        .when(isnull("source_key"), "stale")
        .otherwise("replaced")
    )
    files = existing.withColumnRenamed("size_bytes", "old_size").join(
        landed, "file_key", "full"
    )
    size = coalesce("size_bytes", "old_size")
    return files.select("file_key", status.alias("status"), size.alias("size_bytes"))


def _select_source_files(
    objects: DataFrame, rule: LandingRule, *extra_cols: str
) -> DataFrame:
    selected = plan_landing(objects, rule).filter("selected")
    return selected.selectExpr(
        "target_key AS file_key", "object_key AS source_key", *extra_cols
    )


def _deduplicate_by_file_key(files: DataFrame) -> DataFrame:
    return keep_last(files, ["file_key"], ["source_key"])
