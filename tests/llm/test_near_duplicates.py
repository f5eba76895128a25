import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col, expr, lit

from tests.llm.made_up import edited, generate_text, words
from tests.support import rows
from vitrine.llm.near_duplicates.crowds import find_cross_component_pairs
from vitrine.llm.near_duplicates.forest import search_forest
from vitrine.llm.near_duplicates.groups import (
    drop_near_duplicates,
    group_near_duplicates,
)
from vitrine.llm.near_duplicates.similarity import SimilarityConfig

SIMILARITY = SimilarityConfig()


def brute_force_edges(texts):
    shingles = [
        set(zip(*(text.split()[offset:] for offset in range(5)))) for text in texts
    ]
    return [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if 100 * len(shingles[a] & shingles[b])
        >= SIMILARITY.percent * len(shingles[a] | shingles[b])
    ]


def reference_connected_components(num_nodes, edges):
    components = {node: {node} for node in range(num_nodes)}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return [(node, min(component)) for node, component in components.items()]


def crowd():
    """Generate variants on both sides of the similarity threshold, omitting the original text."""
    original = generate_text("crowd", 120)
    variants = [edited(original, seed, 1 + seed % 4) for seed in range(240)]
    return variants + [
        edited(variant, 1_000 + n, 2) for n, variant in enumerate(variants[::6])
    ]


def test_groups_match_brute_force_comparison(documents):
    chain_words = words("chain", 700)
    passage = generate_text("passage", 70)
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 600, 10)]
    shared_passage_texts = [
        f"{passage} {generate_text(seed, 5 + seed % 30)}" for seed in range(90)
    ]
    pairs = [
        edited(generate_text(seed), seed, num_edits)
        for seed in range(60)
        for num_edits in (0, seed % 4)
    ]
    texts = [
        *crowd(),
        *chain,
        *shared_passage_texts,
        *pairs,
        *[generate_text("copied")] * 200,
    ]
    random.Random(6).shuffle(texts)
    actual = rows(group_near_duplicates(documents(texts)), "doc_id", "component_id")
    assert actual == reference_connected_components(
        len(texts), brute_force_edges(texts)
    )


def test_cross_component_search_finds_all_edges_with_few_false_positives(documents):
    texts = crowd()
    members_df = documents(texts).select(
        col("doc_id").alias("node"),
        expr("IF(doc_id % 4 = 0, 0, doc_id) AS component"),
        SIMILARITY.sketch("text")["size"].alias("size"),
        SIMILARITY.parity("text").alias("parity"),
        "text",
    )
    candidates = {
        tuple(sorted(pair[:2]))
        for pair in rows(find_cross_component_pairs(members_df, SIMILARITY))
    }
    expected_edges = {(a, b) for a, b in brute_force_edges(texts) if a % 4 or b % 4}
    assert expected_edges <= candidates and len(candidates) < 2 * len(expected_edges)


def test_large_cluster_pairs_with_original_without_quadratic_blowup(documents):
    original = generate_text("family", 200)
    texts = [*(edited(original, seed, 1 + seed % 3) for seed in range(3_000)), original]
    sketches_df = documents(texts).select(
        "doc_id", SIMILARITY.sketch("text").alias("sketch")
    )
    pairs_df = search_forest(
        sketches_df.selectExpr("doc_id AS node", "sketch.*"), SIMILARITY
    ).pairs
    assert pairs_df.filter("other = 3000").count() == 3_000
    assert pairs_df.count() < 20 * len(texts)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(table):
    at_threshold = generate_text(1, 84)
    below_threshold = generate_text(2, 83)
    input_rows = [
        (7, generate_text(1, 104)),
        (3, at_threshold),
        (3, at_threshold),
        (4, generate_text(2, 104)),
        (5, below_threshold),
        (None, "Two  WORDS"),
        (8, "two words"),
        (9, "É"),
        (10, "é"),
        (11, None),
        (12, None),
    ]
    conflicting_cols = dict.fromkeys(["row", "text_hash", "node", "size"], lit("own"))
    input_df = table("documents", input_rows).withColumns(conflicting_cols)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert rows(deduplicated_df, "doc_id", "row") == [
        (n, "own") for n in (3, 4, 5, 8, 9, 10, 11, 12)
    ]


def test_forest_depth_satisfies_miss_rate_bound():
    for percent in (50, 80, 85, 100):
        config = SimilarityConfig(percent)
        collision_probability = (percent / 100) ** config.root_depth
        assert (1 - collision_probability) ** config.trees <= config.miss_rate
    with pytest.raises(ValueError):
        SimilarityConfig(percent=10)
