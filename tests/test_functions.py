from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from vitrine.functions import arrays, conditions, paths, text, times


@pytest.fixture
def apply(spark):
    """Apply a function to column `x`, with one row per SQL expression, and collect the results."""

    def evaluate(function, *values):
        df = spark.sql(f"SELECT explode(array({', '.join(values)})) AS x")
        return [row[0] for row in df.select(function(col("x"))).collect()]

    return evaluate


def test_first_element_does_not_skip_nulls(apply):
    inputs = ("array('a', 'b')", "array(NULL, 'b')", "array()", "NULL")
    assert apply(arrays.first_element, *inputs) == ["a", None, None, None]


def test_null_arrays_are_treated_as_empty(apply):
    inputs = ("array(1, NULL, 1)", "array()", "NULL")
    assert apply(arrays.element_count, *inputs) == [3, 0, 0]
    assert apply(arrays.never_empty, *inputs) == [[1, None, 1], [None], [None]]
    assert apply(arrays.distinct_present, *inputs) == [[1], [], []]


def test_join_lists_skips_null_inner_arrays(apply):
    assert apply(arrays.join_lists, "array(array(1, NULL), NULL, array(2))") == [
        [1, None, 2]
    ]


def test_flatten_nested_arrays_keeps_parents_without_children(apply):
    parents = """array(
        struct('p' AS tag, array(struct(1 AS n), struct(2 AS n)) AS kids),
        NULL,
        struct('q' AS tag, array() AS kids))"""
    (entries,) = apply(
        lambda _: arrays.flatten_nested_arrays("x", "kids", ["tag"], ["n"]), parents
    )
    assert entries == [
        (0, 0, "p", 1),
        (0, 1, "p", 2),
        (1, 0, None, None),
        (2, 0, "q", None),
    ]


def test_matching_conditions_return_labels(apply):
    def build_rules(x):
        return {"big": x > 10, "positive": x > 0}

    numbers = ("20", "5", "NULL")
    assert apply(
        lambda x: conditions.first_matching_label(build_rules(x)), *numbers
    ) == ["big", "positive", None]
    labels = apply(lambda x: conditions.all_matching_labels(build_rules(x)), *numbers)
    assert labels == [["big", "positive"], ["positive"], []]


def test_extracts_file_name_and_parent_folder_from_key(apply):
    keys = ("'a/b/c d.txt'", "'c.txt'", "'a/b/'")
    assert apply(paths.file_name, *keys) == ["c d.txt", "c.txt", ""]
    assert apply(paths.parent_folder, *keys) == ["b", None, "b"]


def test_prefix_regex_is_anchored_at_start_only(apply):
    keys = (
        "'a.txt'",
        "'a_txt'",
        "'a.txt.bak'",
        r"'a\r.txt'",
        "'txt'",
        "'a.TXT'",
        r"'a\n.txt'",
    )
    assert (
        apply(lambda x: paths.matches_prefix_regex(x, ".*.txt"), *keys)
        == [True] * 4 + [False] * 3
    )


def test_default_if_null_replaces_only_nulls(apply):
    assert apply(lambda x: text.default_if_null(x, " "), "NULL", "''", "'a'") == [
        " ",
        "",
        "a",
    ]


def test_only_ascii_apostrophes_are_stripped(apply):
    assert apply(text.strip_apostrophes, r"'O\'Dell\'s ’x’'", "NULL") == [
        "ODells ’x’",
        None,
    ]


def test_text_is_truncated_by_code_points(apply):
    assert apply(lambda x: text.truncate_text(x, 2), "'😀😀😀'", "'é'") == ["😀😀", "é"]


def test_words_tokenizes_unicode_text(apply):
    assert apply(text.words, "'Élan, Шлем-2'", "NULL") == [["élan", "шлем", "2"], []]


def test_fingerprint_distinguishes_null_and_empty_values(apply):
    values = (
        "NULL",
        "array()",
        "array(NULL)",
        "array(struct(NULL))",
        "array(struct(''))",
    )
    assert len(set(map(bytes, apply(text.fingerprint, *values)))) == len(values)


def test_epoch_to_timestamp_returns_null_outside_years_1_to_9999(apply):
    min_epoch, max_epoch = times.EPOCH_SECONDS_RANGE
    seconds = (
        min_epoch - 1,
        min_epoch,
        1_650_000_000,
        max_epoch,
        max_epoch + 1,
        2**63 - 1,
    )
    converted = apply(
        lambda x: times.epoch_to_timestamp(x).cast("string"), *map(str, seconds)
    )
    valid = ["0001-01-01 00:00:00", "2022-04-15 05:20:00", "9999-12-31 23:59:59"]
    assert converted == [None, *valid, None, None]


def test_timestamp_conversions_use_utc(apply):
    timestamps = (datetime(1969, 12, 31, 23, 59, 59, 500_000), datetime(2024, 1, 7))
    values = [f"TIMESTAMP_NTZ '{timestamp}'" for timestamp in timestamps]
    assert apply(times.timestamp_to_epoch, *values) == [-1, 1_704_585_600]
    assert apply(times.week_start, *values) == [date(1969, 12, 28), date(2024, 1, 7)]
