"""Tests for deduplicating, upserting and deleting rows by key."""

from tests.support import rows
from vitrine.operators import dedupe, merge


def test_deduplication_keeps_entire_row_and_sorts_nulls_first(spark):
    df = spark.sql(
        """VALUES ('late', 'k', 2), (NULL, 'k', NULL), ('b', NULL, 2), ('a', NULL, 1)
        AS t(text, key, time)"""
    )
    assert rows(dedupe.keep_first(df, ["key"], ["time"])) == [
        (None, "k", None),
        ("a", None, 1),
    ]
    assert rows(dedupe.keep_last(df, ["key"], ["time"])) == [
        ("b", None, 2),
        ("late", "k", 2),
    ]


def test_distinct_rows_keeps_first_occurrence_and_counts_duplicates(spark):
    df = spark.sql(
        "VALUES (3, array(1, 2)), (1, array(1, 2)), (2, array(2, 1)) AS t(n, items)"
    )
    assert rows(dedupe.distinct_rows(df, ["items"], ["n"], [])) == [(1, 2), (2, 1)]


def test_distinct_values_are_ordered_by_first_occurrence(spark):
    df = spark.sql("VALUES ('b', 5), (NULL, 7), ('a', 9), ('b', 11) AS t(value, n)")
    result = dedupe.distinct_values(df, "value", ["n"], "position")
    assert rows(result) == [(0, "b", 5), (1, None, 7), (2, "a", 9)]


def test_only_newer_rows_are_upserted(spark):
    target_df = spark.sql(
        "VALUES ('a', 2), ('b', 2), ('c', NULL), ('d', 2) AS t(key, time)"
    )
    source_df = spark.sql(
        "VALUES ('a', 1), ('b', 3), ('b', 4), ('c', 0), ('d', 2), ('e', NULL) AS t(key, time)"
    )
    changes_df = merge.get_newer_rows(target_df, source_df, ["key"], ["time"])
    assert rows(changes_df) == [("b", 4, False), ("c", 0, False), ("e", None, True)]
    merged_df = merge.upsert(target_df, changes_df, ["key"])
    assert rows(merged_df) == [("a", 2), ("b", 4), ("c", 0), ("d", 2), ("e", None)]


def test_delete_requires_match_on_all_key_columns(spark):
    target_df = spark.sql(
        "VALUES (1, 'a', 'x'), (2, 'a', 'y'), (3, 'b', 'x') AS t(n, left, right)"
    )
    keys_df = spark.sql(
        "VALUES ('a', 'x'), ('a', 'x'), ('b', NULL), ('A', 'y') AS t(left, right)"
    )
    assert rows(merge.delete_by_key(target_df, keys_df)) == [
        (2, "a", "y"),
        (3, "b", "x"),
    ]
