"""Train a linear toxicity classifier on a label model's posteriors, and score texts with it."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, posexplode
from pyspark.sql.types import StructType

from vitrine.llm.batches import (
    Batches,
    as_lists,
    as_structs,
    map_texts,
    slice_by_bytes,
    sanitize_text,
)
from vitrine.llm.sampling import bounded_sample
from vitrine.llm.toxicity.induction import induce_lexicons
from vitrine.llm.toxicity.label_model import LabelModel
from vitrine.llm.toxicity.voters import (
    CLEAN_LABELING_FUNCTIONS,
    SEED_LEXICONS,
    MatchStats,
    Lexicons,
    compute_match_stats,
    get_labeling_function_names,
)
from vitrine.llm.words import hash_values
from vitrine.scratch import scratch_scope, stage

WORD_BUCKETS = 2**15
# Each labeling function takes one bit, so this bounds the vote patterns collected to the driver.
MAX_LABELING_FUNCTIONS = 24
# Lexicon hit density is capped here; a higher density does not make a text more toxic.
SATURATION_DENSITY = 0.03
REG_PARAM = 0.002
MAX_ITERATIONS = 30
MIN_WEIGHT = 1e-3


@dataclass(frozen=True)
class TrainingConfig:
    """Training size limits. Vote counting and scoring still cover all documents.

    Lexicons with up to `max_entries` total entries are induced from at most `max_labelled` labelled
    documents. The classifier is trained on at most `max_examples` documents and their posteriors.
    """

    max_labelled: int = 20_000
    max_examples: int = 30_000
    max_entries: int = 1_000


@dataclass(frozen=True)
class ToxicityModel:
    """The labeling functions' lexicons, the fitted label model and the classifier's weights."""

    lexicons: Lexicons
    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null text is scored as empty."""
        return map_texts(self._score, text, "double")

    def _score(self, texts: pa.Array) -> pa.Array:
        rows, features, values = _extract_sparse_features(
            compute_match_stats(texts, self.lexicons)
        )
        margins = (
            np.bincount(rows, self.weights[features] * values, len(texts))
            + self.intercept
        )
        return pa.array(np.exp(-np.logaddexp(0, -margins)))


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame | None = None,
    config: TrainingConfig = TrainingConfig(),
    seeds: Lexicons = SEED_LEXICONS,
) -> ToxicityModel:
    """Train a model on rows of `doc_id` and `text`. Scores depend only on the text.

    `labels` (`doc_id`, `toxic`) is optional. It is used to induce lexicons and supervise the label
    model, but the classifier is trained only on posteriors. Null labels are ignored, and an id with
    conflicting labels is toxic. Training texts are deduplicated. If the input is empty or has no
    toxicity signal, all scores are low.
    """
    with scratch_scope():
        texts = _with_known_labels(documents, labels, config.max_labelled)
        labelled = texts.filter("toxic IS NOT NULL").distinct()
        lexicons = {**seeds, **induce_lexicons(labelled, config.max_entries)}
        label_model = _fit_label_model(texts, lexicons)
        all_texts = documents.select(sanitize_text("text").alias("text"))
        examples = bounded_sample(all_texts, ["text"], config.max_examples)
        weights, intercept = _fit_classifier(examples, lexicons, label_model)
    return ToxicityModel(lexicons, label_model, weights, intercept)


def _with_known_labels(
    documents: DataFrame, labels: DataFrame | None, max_ids: int
) -> DataFrame:
    """Return every `text`, with `toxic` populated for at most `max_ids` document ids."""
    texts = documents.select("doc_id", sanitize_text("text").alias("text"))
    if labels is None:
        return texts.selectExpr("text", "int(NULL) AS toxic")
    valid_labels = labels.selectExpr("doc_id", "int(boolean(toxic)) AS toxic").dropna()
    deduped_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = broadcast(bounded_sample(deduped_labels, ["doc_id"], max_ids))
    return texts.join(sampled_labels, "doc_id", "left").drop("doc_id")


def _fit_label_model(texts: DataFrame, lexicons: Lexicons) -> LabelModel:
    names = get_labeling_function_names(lexicons)
    if len(names) > MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"at most {MAX_LABELING_FUNCTIONS} voters are possible, got {len(names)}"
        )
    bits = 1 << np.arange(len(names))

    def encode_votes(batch: pa.Array) -> pa.Array:
        return pa.array(_build_vote_matrix(compute_match_stats(batch, lexicons)) @ bits)

    vote_patterns = texts.select(
        map_texts(encode_votes, "text", "bigint").alias("ballot"), "toxic"
    )
    pattern_counts = vote_patterns.groupBy("ballot", "toxic").count().toArrow()
    return LabelModel.fit(
        ballots=pattern_counts["ballot"].to_numpy()[:, None] & bits > 0,
        counts=pattern_counts["count"].to_numpy(),
        labels=pattern_counts["toxic"].cast(pa.float64()).to_numpy(),
        says_toxic=[name not in CLEAN_LABELING_FUNCTIONS for name in names],
    )


def _fit_classifier(
    examples: DataFrame, lexicons: Lexicons, label_model: LabelModel
) -> tuple[np.ndarray, float]:
    """Fit logistic regression on soft labels: one row per text and label, weighted by posterior."""
    spark = examples.sparkSession
    schema = StructType().add("posterior", "double").add("features", VectorUDT())
    # Always include an empty text so that the training set has at least one row.
    texts = examples.union(spark.sql("SELECT ''"))
    features_df = texts.mapInArrow(partial(_describe, lexicons, label_model), schema)
    soft_labels = posexplode(array(1 - col("posterior"), "posterior"))
    training_df = features_df.select("features", soft_labels.alias("label", "weight"))
    training_df = stage(training_df.filter(col("weight") >= MIN_WEIGHT))
    regression = LogisticRegression(
        weightCol="weight",
        regParam=REG_PARAM,
        elasticNetParam=0.9,
        maxIter=MAX_ITERATIONS,
    )
    model = regression.fit(training_df.coalesce(spark.sparkContext.defaultParallelism))
    return model.coefficients.toArray(), model.intercept


def _describe(lexicons: Lexicons, label_model: LabelModel, batches: Batches) -> Batches:
    """Yield each text's posterior and its features in Spark's sparse vector layout."""
    for texts in (
        batch["text"][chunk]
        for batch in batches
        for chunk in slice_by_bytes(batch["text"])
    ):
        stats = compute_match_stats(texts, lexicons)
        rows, features, values = _extract_sparse_features(stats)
        counts = np.bincount(rows, minlength=len(texts))
        vectors = as_structs(
            type=np.zeros(len(texts), np.int8),
            size=np.full(
                len(texts),
                WORD_BUCKETS + _extract_summary_features(stats).shape[1],
                np.int32,
            ),
            indices=as_lists(features.astype(np.int32), counts),
            values=as_lists(values, counts),
        )
        posteriors = label_model.posterior(_build_vote_matrix(stats)) * (
            stats.words.counts > 0
        )
        yield pa.record_batch({"posterior": posteriors, "features": vectors})


def _build_vote_matrix(stats: MatchStats) -> np.ndarray:
    return np.column_stack(list(stats.votes().values()))


def _extract_sparse_features(
    stats: MatchStats,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, feature index and value of each nonzero feature, in row-major order.

    The first `WORD_BUCKETS` features are hashed word frequencies, followed by the summary features.
    """
    tokens = stats.words
    summary = _extract_summary_features(stats)
    width = WORD_BUCKETS + summary.shape[1]
    buckets = (hash_values(tokens.vocabulary) % WORD_BUCKETS).astype(np.int64)
    flat_idx, counts = np.unique(
        tokens.owners() * width + buckets[tokens.ids], return_counts=True
    )
    rows, columns = np.nonzero(summary)
    values = np.append(
        np.sqrt(counts / tokens.counts[flat_idx // width]), summary[rows, columns]
    )
    flat_idx = np.append(flat_idx, rows * width + WORD_BUCKETS + columns)
    order = np.argsort(flat_idx, kind="stable")
    return *np.divmod(flat_idx[order], width), values[order]


def _extract_summary_features(stats: MatchStats) -> np.ndarray:
    """Return features for text length, pattern matches, and hit count and density per lexicon.

    These let a lexicon word affect the score even if no training example contains it.
    """
    counts = stats.words.counts
    hits = np.column_stack([stats.all_hits, stats.distinct_hits, *stats.hits.values()])
    density = np.minimum(hits / np.maximum(counts, 1)[:, None] / SATURATION_DENSITY, 1)
    columns = [
        np.log1p(counts),
        *stats.matches.values(),
        hits > 0,
        hits > 1,
        np.sqrt(density),
    ]
    return np.column_stack(columns)
