"""Predict an object type for records that lack one and are therefore excluded from the fact table.

The model is a sparse variant of complement naive Bayes (Rennie et al., 2003), which handles class
imbalance well. It is stored as a table of weights per token and label, and prediction is a join, so
there is no limit on vocabulary size or label count. Weights are integers, which makes the result
deterministic regardless of partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    log,
    min_by,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from vitrine.functions.arrays import bigint_array_literal
from vitrine.functions.text import words
from vitrine.operators.joins import lookup_join
from vitrine.operators.profiling import total
from vitrine.schema import RECORD_ORDER
from vitrine.scratch import stage
from vitrine.session import ensure_min_partitions

HELD_OUT_SHARE = 0.2
SPLIT_BUCKETS = 1_000
WEIGHT_SCALE = 10**6
# A token that occurs with a label barely more often than expected is uninformative.
MIN_TOKEN_WEIGHT = 0.01
# Sentinel token whose model row holds the majority label, the fallback when no tokens match.
NO_TOKEN = ""


def train_and_predict(artifacts: DataFrame, model_path: str) -> DataFrame:
    """Train on the catalogue, save the model at a new `model_path`, and predict for every record.

    Records flagged `held_out` are excluded from training and can be used for evaluation. To
    classify new records, use `predict(build_examples(...), spark.read.parquet(model_path))`.
    """
    examples = mark_holdout(stage(build_examples(ensure_min_partitions(artifacts))))
    train(examples.filter("NOT held_out")).write.parquet(model_path)
    return predict(examples, artifacts.sparkSession.read.parquet(model_path))


def build_examples(artifacts: DataFrame) -> DataFrame:
    """Build one example per record with its position, `id`, `label` (object type) and `tokens`."""
    tokens = concat(
        _prefix_tokens("title", words("title")),
        words("notes.content"),
        _prefix_tokens("physical", words("physicalDescription.content")),
    )
    label = col("object_type").alias("label")
    return artifacts.select(
        *RECORD_ORDER, "id", label, array_distinct(tokens).alias("tokens")
    )


def mark_holdout(examples: DataFrame) -> DataFrame:
    """Mark about `HELD_OUT_SHARE` of the labelled examples as `held_out`.

    Ids are hashed into buckets so that a record's duplicates and versions stay in the same split.
    Buckets are then selected by row count, which preserves the ratio even if one id dominates.
    """
    record_hash = when(isnull("id"), xxhash64(*RECORD_ORDER)).otherwise(xxhash64("id"))
    bucket = pmod(record_hash, SPLIT_BUCKETS)
    is_labelled = isnotnull("label")
    bucket_sizes = dict(examples.filter(is_labelled).groupBy(bucket).count().collect())
    holdout_buckets = []
    remaining_quota = HELD_OUT_SHARE * sum(bucket_sizes.values())
    for bucket_id, size in sorted(bucket_sizes.items()):
        if size <= remaining_quota:
            holdout_buckets.append(bucket_id)
            remaining_quota -= size
    in_holdout_bucket = array_contains(bigint_array_literal(holdout_buckets), bucket)
    return examples.withColumn("held_out", is_labelled & in_holdout_bucket)


def train(examples: DataFrame) -> DataFrame:
    """Compute a `weight` for each informative (`token`, `label`) pair from distinct examples."""

    def compute_complement_weight(count_column: str, total_count: Column) -> Column:
        return log((total_count + 1) / (total_count - col(count_column) + 1))

    labelled = examples.dropna(subset="label").select("label", "tokens").distinct()
    label_tokens = labelled.select(
        "label", explode(array_append("tokens", NO_TOKEN)).alias("token")
    )
    counts = stage(label_tokens.groupBy("token", "label").count())
    per_token = counts.groupBy("token").agg(F.sum("count").alias("token_uses"))
    per_label = counts.groupBy("label").agg(F.sum("count").alias("label_uses"))
    baseline = compute_complement_weight(
        "label_uses", lit(counts.agg(total("count")).first()[0])
    )
    token_weight = compute_complement_weight("count", col("token_uses")) - baseline
    weights = (
        lookup_join(counts, per_label, ["label"], "inner", spread_by=["token"])
        .join(per_token, "token")
        .filter((token_weight >= MIN_TOKEN_WEIGHT) & (col("token") != NO_TOKEN))
        .select(
            "token",
            "label",
            (token_weight * WEIGHT_SCALE).cast("bigint").alias("weight"),
        )
    )
    majority_label_row = (
        counts.filter(col("token") == NO_TOKEN).orderBy(desc("count"), "label").limit(1)
    )
    return weights.union(majority_label_row)


def predict(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Replace `tokens` with the `predicted` label, which is null if the model is empty."""
    majority_label = (
        model.filter(col("token") == NO_TOKEN).agg(F.min("label")).first()[0]
    )
    record_tokens = examples.select(*RECORD_ORDER, explode("tokens").alias("token"))
    predictions = (
        lookup_join(record_tokens, model, ["token"], "inner", spread_by=RECORD_ORDER)
        .groupBy(*RECORD_ORDER, "label")
        .agg(F.sum("weight").alias("score"))
        .groupBy(*RECORD_ORDER)
        .agg(min_by("label", struct(-col("score"), "label")).alias("predicted"))
    )
    with_predictions = examples.drop("tokens").join(
        predictions, list(RECORD_ORDER), "left"
    )
    return with_predictions.withColumn(
        "predicted", coalesce("predicted", lit(majority_label))
    )


def _prefix_tokens(prefix: str, tokens: Column) -> Column:
    """Prefix tokens with their source field so that a word is a separate feature in each field."""
    return transform(tokens, lambda token: concat(lit(f"{prefix}:"), token))
