"""Tests for toxicity classification. The abusive texts are synthetic."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.made_up import SYLLABLES, generate_text, run_sql
from tests.support import rows
from vitrine.llm.queries import toxicity_scores
from vitrine.llm.toxicity.classifier import train_toxicity_model
from vitrine.llm.toxicity.induction import induce_lexicons
from vitrine.llm.toxicity.label_model import LabelModel


def test_label_model_recovers_accuracies_and_correlation_without_labels():
    rng = np.random.default_rng(8)
    is_toxic = rng.random(200_000) < 0.2
    vote_rates = np.array(
        [[0.02, 0.05, 0.2, 0.01, 0.03, 0.7], [0.8, 0.7, 0.5, 0.6, 0.75, 0.1]]
    )
    votes = rng.random((len(is_toxic), 6)) < vote_rates[is_toxic.astype(int)]
    votes = np.column_stack([votes, votes[:, 2] ^ (rng.random(len(is_toxic)) < 0.02)])
    polarities = np.arange(7) != 5
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        vote_patterns, counts, np.full(len(counts), np.nan), polarities
    )

    accuracies = [np.mean(is_toxic[votes[:, n]] == polarities[n]) for n in range(7)]
    assert model.accuracies == pytest.approx(accuracies, abs=0.03)
    assert model.prior[1] == pytest.approx(0.2, abs=0.01)
    (correlated_idx,) = np.flatnonzero(model.correlations > 0.1)
    assert {correlated_idx, model.parents[correlated_idx]} == {
        2,
        6,
    } and model.correlations[correlated_idx] > 0.9
    assert np.mean((model.posterior(votes) > 0.5) == is_toxic) > 0.97


def test_lexicon_induction_finds_stem_and_ignores_near_duplicate_vocabulary(table):
    clean = [(generate_text(n), 0) for n in range(300)]
    abusive = [
        (f"{generate_text(-n)} grax{suffix} grax{suffix}s", 1)
        for n, suffix in enumerate(SYLLABLES * 2)
    ]
    near_duplicates = [
        (" ".join(f"own{n}word" for n in range(50)) + f" {n}", 1) for n in range(20)
    ]
    lexicons = induce_lexicons(
        table("text string, toxic int", clean + abusive + near_duplicates), 100
    )
    entries = sum(lexicons.values(), [])
    assert "grax*" in entries and len(entries) <= 3


def test_trains_classifier_from_seed_labeling_functions_only(documents):
    insults = [
        "you idiot, you loser",
        "STUPID trash",
        "pathetic moron scum",
        "worthless clown",
    ]
    train_texts = [
        f"{generate_text(n, 40)} {insults[n // 8 % 4] * (n % 8 == 0)}"
        for n in range(400)
    ]
    model = train_toxicity_model(
        documents(train_texts).withColumn("toxic", lit("ignored"))
    )
    test_texts = [
        f"{generate_text(-1, 30)} disgusting idiots",
        generate_text(-2),
        generate_text(-3, 50_000),
        "",
        None,
    ]
    scores = [
        score
        for _, score in rows(
            documents(test_texts).select("doc_id", model.score("text"))
        )
    ]
    assert scores[0] > 0.7 and max(scores[1:]) < 0.2 and scores[3] == scores[4]


def test_held_out_f1_score_meets_threshold(spark, supplied_tables):
    labels = dict(run_sql("SELECT doc_id, toxic FROM labels", supplied_tables))
    predictions = rows(
        toxicity_scores(spark, supplied_tables), "doc_id", "held_out", "predicted"
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, held_out, _ in predictions
    )
    eval_pairs = [
        (labels[doc_id], predicted)
        for doc_id, held_out, predicted in predictions
        if held_out and doc_id in labels
    ]
    assert 2 * eval_pairs.count((1, 1)) / sum(map(sum, eval_pairs)) >= 0.8


@pytest.mark.parametrize("tables", ["odd_texts", "no_texts"])
def test_scores_every_row_of_edge_case_and_empty_tables(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    predictions = rows(toxicity_scores(spark, data_dir), "score", "predicted")
    assert [(len(predictions),)] == run_sql("SELECT count(*) FROM documents", data_dir)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for score, predicted in predictions
    )
