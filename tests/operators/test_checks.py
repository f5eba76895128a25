"""Tests for constraint checks and data profiling."""

import pytest

from tests.support import rows
from vitrine.operators import constraints, profiling


@pytest.fixture
def table(spark):
    return spark.sql(
        """VALUES (1, 'a', 10), (2, 'a', 10), (3, 'a', NULL), (4, '', 11), (5, NULL, NULL),
        (6, 'éé', -1) AS t(n, text, size)"""
    )


def test_primary_key_check_reports_null_and_duplicate_composite_keys(table):
    result = constraints.check_primary_key(table, ["text", "size"])
    assert rows(result) == [
        (None, None, "null", 1),
        ("a", None, "null", 1),
        ("a", 10, "repeat", 2),
    ]


def test_not_null_check_reports_each_null_and_allows_empty_strings(table):
    result = constraints.check_not_null(table, ["text", "size"], ["n"])
    assert rows(result) == [("size", 3), ("size", 5), ("text", 5)]


def test_range_check_is_inclusive_and_ignores_nulls(table):
    result = constraints.check_range(table, ["size"], (0, 10), ["n"])
    assert rows(result) == [(4, "size", 11), (6, "size", -1)]


def test_max_length_check_counts_bytes(table):
    assert rows(constraints.check_max_length(table, "text", 3)) == [(6, "éé", -1, 2, 4)]
    assert rows(constraints.check_max_length(table, "text", 4)) == []


def test_foreign_key_check_allows_null_keys_and_duplicate_parents(spark, table):
    parent_df = spark.sql("VALUES ('a'), ('a'), (NULL) AS t(text)")
    assert rows(constraints.check_foreign_key(table, parent_df, ["text"]), "n") == [
        4,
        6,
    ]


def test_violation_error_includes_description_and_sample_rows(table):
    constraints.require_no_violations(table.limit(0), "no problem")
    with pytest.raises(constraints.ConstraintViolation, match="negative sizes.*'n': 6"):
        constraints.require_no_violations(table.filter("size < 0"), "negative sizes")


def test_profiles_count_nulls_and_distinct_values(table):
    df = table.drop("n")
    null_counts = rows(profiling.null_counts(df))
    assert null_counts == [("size", "int", 6, 2), ("text", "string", 6, 1)]
    assert rows(profiling.distinct_counts(df)) == [("size", 6, 4, 3), ("text", 6, 5, 3)]
