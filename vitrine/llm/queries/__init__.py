"""Named queries that run the text operators over whole tables. Each takes `(spark, data_dir)`.

Each query returns a compact summary of an operator's output, such as digests instead of full texts.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    transform,
)

from vitrine.llm.bpe import BytePairTokenizer
from vitrine.llm.decontamination.leaks import find_leaks, split_items
from vitrine.llm.main_text import extract_main_text
from vitrine.llm.near_duplicates.groups import group_near_duplicates
from vitrine.llm.near_duplicates.similarity import SimilarityConfig
from vitrine.llm.personal_data import BASE_KINDS, find_personal_data
from vitrine.llm.quality import TEXT_METRICS, apply_quality_rules
from vitrine.llm.tables import read_documents, read_text_table
from vitrine.llm.toxicity.classifier import train_toxicity_model
from vitrine.llm.warc.reader import read_archives, resolve_revisits
from vitrine.llm.warc.writer import write_archives
from vitrine.scratch import create_scratch_folder, stage
from vitrine.session import ensure_min_partitions

TOXICITY_THRESHOLD = 0.7

# DuckDB reference queries for the results that can be expressed in SQL.
_SQL_DIR = Path(__file__).parent
QUALITY_VERDICTS_SQL = (_SQL_DIR / "quality_verdicts.sql").read_text(encoding="utf-8")
NEAR_DUPLICATE_GROUPS_SQL = (_SQL_DIR / "near_duplicate_groups.sql").read_text(
    encoding="utf-8"
)
ARCHIVE_ROUND_TRIP_SQL = (_SQL_DIR / "archive_round_trip.sql").read_text(
    encoding="utf-8"
)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it is kept after boilerplate removal."""
    results = apply_quality_rules(read_documents(spark, data_dir))
    return results.select(
        "doc_id", *TEXT_METRICS, "base_failed", "kept", "depleted", "n_removed_lines"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, dropping markup, navigation and ads."""
    pages = extract_main_text(
        ensure_min_partitions(read_text_table(spark, data_dir, "pages"))
    )
    return pages.selectExpr(
        "page_id", "url", "text", "bigint(char_length(text)) AS n_chars"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out a third of the documents from training."""
    documents = read_documents(spark, data_dir)
    labels = read_text_table(spark, data_dir, "labels")
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
    model = train_toxicity_model(
        documents.filter(~is_held_out), labels.filter(~is_held_out)
    )
    scores = documents.select(
        "doc_id", is_held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scores.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    with_spans = read_documents(spark, data_dir).withColumn(
        "spans", find_personal_data("text")
    )
    return with_spans.select(
        "doc_id",
        *(
            array_size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates, linked at a similarity of 85 percent."""
    return group_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(percent=85)
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back, and return each payload's size and digest."""
    archive_dir = create_scratch_folder(spark, "archives")
    write_archives(read_text_table(spark, data_dir, "pages"), archive_dir)
    with_payload_stats = read_archives(spark, archive_dir).withColumns(
        {"bytes": length("payload").cast("bigint"), "digest": sha2("payload", 256)}
    )
    records = stage(with_payload_stats.drop("url", "header", "payload"))
    return resolve_revisits(records, ["page_id", "bytes", "digest"]).selectExpr(
        "page_id",
        "coalesce(original.bytes, bytes) AS payload_bytes",
        "coalesce(original.digest, digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and top BM25 score."""
    items = split_items(read_text_table(spark, data_dir, "benchmark"))
    return find_leaks(read_documents(spark, data_dir), items).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "array_join(leaks.item_id, ',') AS items",
        "coalesce(array_max(leaks.score), 0D) AS score",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    round_trip = BytePairTokenizer(spark).round_trip("text").alias("coded")
    return (
        read_documents(spark, data_dir)
        .select("doc_id", round_trip)
        .selectExpr(
            "doc_id",
            "bigint(size(coded.ids)) AS n_tokens",
            "sha2(array_join(coded.ids, ','), 256) AS ids_sha256",
            "sha2(coded.decoded, 256) AS decoded_sha256",
        )
    )
