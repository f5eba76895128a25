"""Test type prediction, theme clustering and duplicate matching on held-out or synthetic data."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from tests.made_up import entries, file, picture, record
from tests.support import rows
from vitrine.analytics import duplicates, object_types, themes
from vitrine.queries import curation
from vitrine.queries.inputs import read_catalogue
from vitrine.schema import RECORD_ORDER

# Synthetic vocabularies used to generate test descriptions.
TOPICS = {
    "Hats": ["felt", "brim", "plume", "ribbon", "crown", "straw"],
    "Aircraft": ["wing", "rudder", "engine", "cockpit", "strut", "propeller"],
    "Ceramics": ["glaze", "kiln", "clay", "rim", "slip", "porcelain"],
}


def generate_topic_records(count):
    rng = random.Random(9)
    for index in range(count):
        topic = rng.choice(list(TOPICS))
        note = " ".join(rng.sample(TOPICS[topic], 4))
        yield record(
            index, title="Object", notes=entries("Note", note), object_type=[topic]
        )


def test_type_prediction_meets_holdout_accuracy(spark, supplied_tables):
    result_df = curation.predict_object_type(spark, supplied_tables)
    result_df = result_df.join(
        read_catalogue(spark, supplied_tables), list(RECORD_ORDER)
    )
    labelled = rows(
        result_df.dropna(subset="label"), "id", "held_out", "label", "predicted"
    )
    correct = [
        label == predicted for _, held_out, label, predicted in labelled if held_out
    ]
    assert 0.15 <= len(correct) / len(labelled) <= 0.25
    assert sum(correct) / len(correct) >= 0.75
    split_assignments = {
        (key, held_out) for key, held_out, *_ in labelled if key is not None
    }
    assert len(split_assignments) == len(dict(split_assignments))


def test_heavy_duplication_does_not_skew_split_or_model(artifacts, tmp_path):
    records = list(generate_topic_records(1_000))
    skewed_df = artifacts(records + [records[0]] * 500)
    held_out_df = object_types.train_and_predict(skewed_df, f"{tmp_path}/model").filter(
        "held_out"
    )
    predictions = rows(held_out_df, "label", "predicted")
    assert 0.19 <= len(predictions) / 1_500 <= 0.2
    assert all(label == predicted for label, predicted in predictions)


def test_classifier_is_accurate_with_hundreds_of_classes(artifacts, tmp_path):
    rng = random.Random(12)
    vocabularies = [[f"w{rng.randrange(1_500)}" for _ in range(6)] for _ in range(500)]
    notes = (" ".join(rng.sample(vocabularies[n % 500], 4)) for n in range(4_000))
    records = [
        record(
            n,
            title="Object",
            notes=entries("Note", note),
            object_type=[f"type {n % 500}"],
        )
        for n, note in enumerate(notes)
    ]
    df = object_types.train_and_predict(artifacts(records), f"{tmp_path}/model")
    correct = [
        label == pred
        for label, pred in rows(df.filter("held_out"), "label", "predicted")
    ]
    assert sum(correct) / len(correct) >= 0.9


def test_saved_model_classifies_new_records(spark, artifacts, tmp_path):
    object_types.train_and_predict(
        artifacts(generate_topic_records(90)), f"{tmp_path}/model"
    )
    new_records = [
        record(n, notes=entries("Note", n), object_type=None)
        for n in ("Kiln clay", "a WING")
    ]
    examples_df = object_types.build_examples(artifacts(new_records))
    predictions_df = object_types.predict(
        examples_df, spark.read.parquet(f"{tmp_path}/model")
    )
    assert rows(predictions_df, "line_no", "predicted") == [
        (1, "Ceramics"),
        (2, "Aircraft"),
    ]


def test_predictions_are_null_without_labels(artifacts, tmp_path):
    unlabelled_df = artifacts([record(1, object_type=[None, "Hats"]), {}])
    result_df = object_types.train_and_predict(unlabelled_df, f"{tmp_path}/model")
    assert (
        rows(result_df, "label", "held_out", "predicted") == [(None, False, None)] * 2
    )


def test_single_label_is_predicted_for_all_records(artifacts, tmp_path):
    df = artifacts([*map(record, range(9)), {}])
    assert (
        rows(object_types.train_and_predict(df, f"{tmp_path}/m"), "predicted")
        == ["Hats"] * 10
    )


def test_theme_clustering_recovers_synthetic_topics(artifacts):
    source_df = artifacts([*generate_topic_records(300), {}])
    result_df = themes.find_themes(source_df, len(TOPICS)).join(
        source_df, list(RECORD_ORDER)
    )
    terms_by_topic = defaultdict(Counter)
    for topic, terms in rows(result_df, "object_type", "terms"):
        terms_by_topic[topic][frozenset(terms or ())] += 1
    assert terms_by_topic.pop(None) == {frozenset(): 1}
    for topic, counts in terms_by_topic.items():
        assert counts[frozenset(TOPICS[topic])] >= 0.95 * counts.total()


def test_rare_word_theme_is_found_regardless_of_partitioning(artifacts):
    rng = random.Random(13)

    def make_topic_record(index):
        topic = "rare" if index % 15 == 0 else "abc"[index % 3]
        word_ids = rng.sample(range(800), 10 if topic == "rare" else 60)
        note = " ".join(f"{topic}x{n}" for n in word_ids)
        return record(index, title=topic[0], notes=entries("Note", note))

    source_df = artifacts([make_topic_record(index) for index in range(1_500)])
    runs = (
        themes.find_themes(source_df.repartition(partitions), 4)
        for partitions in (2, 5)
    )
    results = [rows(run, "id", "title", "theme") for run in runs]
    assert results[0] == results[1]
    top_clusters = Counter(row[1:] for row in results[0]).most_common(4)
    assert len({theme for (_, theme), _ in top_clusters}) == 4
    assert sum(count for _, count in top_clusters) >= 1_490


def test_every_record_gets_one_type_row_and_one_theme_row(spark, data_dir):
    record_keys = rows(read_catalogue(spark, data_dir), *RECORD_ORDER)
    for query in (curation.predict_object_type, curation.cluster_artifact_themes):
        assert rows(query(spark, data_dir), *RECORD_ORDER) == record_keys


def test_matches_injected_duplicates_and_ignores_placeholder_media(artifacts):
    rng = random.Random(10)
    placeholder = [picture("placeholder", file("none"))]

    def make_record_with_note(key, words, **overrides):
        return record(
            key, title="Object", notes=entries("Note", " ".join(words)), **overrides
        )

    texts = [[f"w{rng.randrange(5_000)}" for _ in range(60)] for _ in range(150)]
    records = [
        make_record_with_note(n, text, media=placeholder)
        for n, text in enumerate(texts)
    ]
    records += [
        make_record_with_note(f"reworded-{n}", ["new", *texts[n][2:]])
        for n in range(20)
    ]
    shared_identifier = entries("No", " a-20")
    records += [
        make_record_with_note("renumbered-20", ["other"], identifier=shared_identifier),
        records[30],
        {},
    ]

    expected = [(f"id-{n}", f"id-reworded-{n}") for n in range(20)]
    actual = rows(duplicates.match_duplicates(artifacts(records)), "id", "other_id")
    assert actual == sorted([*expected, ("id-20", "id-renumbered-20")])


def test_scores_all_pairs_in_block_and_penalizes_mismatches(artifacts):
    def make_dissimilar_record(key, **overrides):
        return record(key, notes=entries("Note", f"{key}1 {key}2 {key}3"), **overrides)

    notes = entries("Note", " ".join(f"w{n}" for n in range(40)))
    identifier = entries("No", "7")
    other_identifier = entries("No", "8")
    media = [picture("photo")]
    records = [record(key, title="Hat", notes=notes) for key in "abcd"]
    records += [
        make_dissimilar_record(key, identifier=identifier, media=media) for key in "efg"
    ]
    records += [make_dissimilar_record("h", identifier=other_identifier)]
    records += [record(key, title="Cap", identifier=other_identifier) for key in "ij"]

    expected = [*combinations("abcd", 2), *combinations("efg", 2), ("i", "j")]
    actual = rows(duplicates.match_duplicates(artifacts(records)), "id", "other_id")
    assert actual == [(f"id-{left}", f"id-{right}") for left, right in expected]


def test_pair_count_stays_linear_with_frequent_placeholders(artifacts):
    boilerplate = {
        "title": "Untitled",
        "notes": entries("Note", " ".join(f"w{n}" for n in range(30))),
    }
    overrides = [boilerplate, {"media": [picture("placeholder")]}, {}]
    records = [
        record(f"{n:04}", physicalDescription=[], **overrides[n % 3])
        for n in range(1_500)
    ]
    scored_df = duplicates.match_duplicates(artifacts(records), min_score=0)
    assert scored_df.count() < 1_500
    actual = rows(scored_df.filter("score >= 0.5"), "id", "other_id", "group_id")
    assert actual == [("id-0000", f"id-{n:04}", "id-0000") for n in range(3, 1_500, 3)]


def test_variant_matches_every_duplicate_in_large_group(artifacts):
    # The misspelt titles are intentional test data.
    notes = entries("Note", " ".join(f"w{n}" for n in range(60)))
    titles = {f"{key}{n:03}": key + "at" for key in "ch" for n in range(120)} | {
        "typo": "Hta"
    }
    shared_fields = {
        "notes": notes,
        "name": entries("Maker", "Ada"),
        "physicalDescription": [],
    }
    records = [
        record(key, title=title, **shared_fields) for key, title in titles.items()
    ]

    representatives = {"c000", "h000", "typo"}
    expected = [
        (f"id-{a}", f"id-{b}")
        for a, b in combinations(titles, 2)
        if representatives & {a, b}
    ]
    assert (
        rows(duplicates.match_duplicates(artifacts(records)), "id", "other_id")
        == expected
    )


def test_large_block_of_distinct_descriptions_yields_all_pairs(artifacts):
    notes = entries("Note", " ".join(f"w{n}" for n in range(200)))
    shared_fields = {
        "notes": notes,
        "name": entries("Maker", "Ada"),
        "physicalDescription": [],
    }
    records = [record(f"{n:03}", title=f"t{n}", **shared_fields) for n in range(130)]
    actual = rows(duplicates.match_duplicates(artifacts(records)), "id", "other_id")
    assert actual == list(combinations((f"id-{n:03}" for n in range(130)), 2))


def test_prefix_filter_has_no_false_negatives_near_threshold(spark):
    rng = random.Random(14)
    shingle_sets = list(
        enumerate(rng.sample(range(40), rng.randint(20, 38)) for _ in range(120))
    )
    block_df = spark.createDataFrame(
        shingle_sets, "description bigint, shingles array<int>"
    )
    candidates = rows(
        duplicates._prefix_filter_pairs(block_df, 0.6),
        "description",
        "other_description",
    )
    similar_pairs = {
        (n, m)
        for (n, a), (m, b) in combinations(shingle_sets, 2)
        if len({*a} & {*b}) / (len({*a, *b}) + duplicates.SIMILARITY_SMOOTHING) >= 0.6
    }
    assert similar_pairs and similar_pairs <= {
        tuple(sorted(pair)) for pair in candidates
    }


def test_frequent_identifier_matches_records_with_same_title_and_maker(artifacts):
    shared_fields = {"identifier": entries("No", "7"), "name": entries("Maker", "Ada")}
    records = [
        record(
            n,
            title=f"t{n % 129}",
            notes=entries("Note", f"a{n} b{n} c{n} d{n}"),
            **shared_fields,
        )
        for n in range(130)
    ]
    actual = rows(duplicates.match_duplicates(artifacts(records)), "id", "other_id")
    assert actual == [("id-0", "id-129")]


def test_each_pair_of_distinct_ids_is_scored_once(spark, data_dir):
    pairs = rows(
        curation.match_duplicate_artifacts(spark, data_dir), "id", "other_id", "score"
    )
    assert len({pair[:2] for pair in pairs}) == len(pairs)
    assert all(
        left < right and duplicates.MIN_SCORE <= score <= 1
        for left, right, score in pairs
    )
