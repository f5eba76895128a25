"""From raw documents to token ids: clean, deduplicate, decontaminate, mask and encode.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the output of the previous stage and
`sf_dir` is the input table directory. Every stage except the last preserves its input columns.
"""

from argparse import ArgumentParser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from vitrine.llm.batches import sanitize_text
from vitrine.llm.bpe import BytePairTokenizer
from vitrine.llm.decontamination.leaks import find_leaks, split_items
from vitrine.llm.near_duplicates.groups import drop_near_duplicates
from vitrine.llm.personal_data import mask_personal_data
from vitrine.llm.quality import apply_quality_rules
from vitrine.llm.tables import read_text_table
from vitrine.scratch import create_scratch_folder, scratch_scope
from vitrine.session import build_session, ensure_min_partitions


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines and drop null, short, repetitive or boilerplate-heavy documents."""
    valid_df = apply_quality_rules(_pack_rows(docs, "doc_id", "source", "text")).filter(
        "kept"
    )
    cleaned_df = valid_df.select(
        col("row").withField("text", col("clean_text")).alias("row")
    )
    return _with_text(cleaned_df.select("row.*"), col("text"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id of each group of near duplicates. Texts without words all stay."""
    return drop_near_duplicates(ensure_min_partitions(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null texts are kept."""
    items = split_items(read_text_table(spark, sf_dir, "benchmark"))
    return (
        find_leaks(_pack_rows(docs, "text"), items)
        .filter("size(leaks) = 0")
        .select("row.*")
    )


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped; null text becomes an empty string."""
    return _with_text(ensure_min_partitions(docs), mask_personal_data("text"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into `token_ids` and flag whether decoding reproduces its text."""
    round_trip_col = BytePairTokenizer(spark).round_trip("text").alias("coded")
    return (
        ensure_min_partitions(docs)
        .select(
            "doc_id",
            "lang",
            "source",
            sanitize_text("text").alias("text"),
            round_trip_col,
        )
        .selectExpr(
            "doc_id",
            "lang",
            "source",
            "coded.ids AS token_ids",
            "bigint(size(coded.ids)) AS n_tokens",
            "coded.decoded = text AS decodes_exactly",
        )
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_people),
    ("tokenization", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_text_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        stage_dir = create_scratch_folder(spark, stage_name)
        with scratch_scope():
            stage_fn(spark, docs, sf_dir).write.mode("append").parquet(stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


def _pack_rows(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Pack each row into a `row` struct so an operator's output columns can't overwrite it."""
    return ensure_min_partitions(docs).select(*required_cols, struct("*").alias("row"))


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    return docs.withColumn("text", text).withColumn(
        "n_chars", length("text").cast("bigint")
    )


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder of the input tables")
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)
