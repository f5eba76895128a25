import pytest

from tests.support import LARGE_DATA_CONF, largest_task_share, rows, settings
from vitrine.operators import joins
from vitrine.operators.skew import find_hot_keys


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(60_000).selectExpr(key_expr, "id")


@pytest.fixture
def lookup(spark):
    return spark.range(0, 60_000, 2).selectExpr("int(id) AS key", "-id AS value")


def test_find_hot_keys_detects_only_skewed_keys(skewed):
    assert len(find_hot_keys(skewed, ["key"]).salts) == 2
    assert not find_hot_keys(skewed, ["id"])


@pytest.mark.parametrize("how", joins.LOOKUP_JOIN_TYPES)
def test_salted_join_matches_unsalted_join(skewed, lookup, how):
    salted_df = joins.lookup_join(skewed, lookup, ["key"], how, spread_by=["id"])
    assert rows(salted_df) == rows(skewed.join(lookup, "key", how))


def test_salting_balances_hot_keys_across_tasks(skewed, lookup):
    salted_df = joins.lookup_join(skewed, lookup, ["key"], "left", spread_by=["id"])
    assert largest_task_share(skewed.join(lookup, "key", "left")) > 0.33
    assert largest_task_share(salted_df) < 0.17


def test_rejects_join_type_that_would_expose_replicated_rows(skewed, lookup):
    with pytest.raises(ValueError, match="how must be"):
        joins.lookup_join(skewed, lookup, ["key"], "full", spread_by=["id"])


def test_join_with_skew_on_both_sides_is_correct_and_balanced(spark):
    df = spark.range(6_000).selectExpr("if(id < 4000, 0, id) AS key", "id")
    salted_df = joins.many_to_many_join(
        df, df, ["key"], spread_left_by=["id"], spread_right_by=["id"]
    )
    checksum = ["count(*)", "sum(hash(key, id_x, id_y))"]
    unsalted_df = joins.join_with_suffixes(df, df, ["key"])
    assert rows(salted_df.selectExpr(*checksum)) == rows(
        unsalted_df.selectExpr(*checksum)
    )
    assert largest_task_share(salted_df) < 0.33


def test_zip_by_position_pads_shorter_dataframe_with_nulls(spark):
    short_df = spark.sql("VALUES (0, 'a') AS t(n, id)")
    long_df = spark.sql("VALUES (0, 'x', 1), (1, 'y', 2) AS t(n, id, size)")
    assert rows(joins.zip_by_position([short_df, long_df], "n")) == [
        (0, "a", 1),
        (1, None, 2),
    ]
