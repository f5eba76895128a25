"""Curation queries: record linkage, name variants, type prediction, themes and duplicates."""

from pyspark.sql import DataFrame, SparkSession

from vitrine.analytics import duplicates, grouping, object_types, themes
from vitrine.queries.inputs import artifacts
from vitrine.scratch import create_scratch_folder


def linked_record_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group records linked by a shared id, accession number or image."""
    return grouping.group_linked_records(artifacts(spark, data_dir))


def maker_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each name's spelling variants and select the most frequent as canonical."""
    return grouping.group_spelling_variants(artifacts(spark, data_dir))


def predict_object_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the descriptions, save it, and predict each record's object type."""
    model_path = f"{create_scratch_folder(spark, 'model')}/object_types"
    return object_types.train_and_predict(artifacts(spark, data_dir), model_path).drop(
        "id"
    )


def cluster_artifact_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the records into themes, each labelled with its top terms."""
    return themes.find_themes(artifacts(spark, data_dir))


def match_duplicate_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pairs of ids that probably describe the same artifact."""
    return duplicates.match_duplicates(artifacts(spark, data_dir))
