from itertools import product

import pytest

from tests.support import LARGE_DATA_CONF, largest_task_share, rows, settings
from vitrine.operators.fanout import explode_combinations, join_cardinality

ARRAY_COLUMNS = ["a", "b", "c"]
PARENT_ROWS = [
    (1, [1, 2, 3], [4, 5], [6, 7, 8, 9]),
    (2, [1], [2], [3]),
    (3, [1, 2], [], [3]),
    (4, [1, 2], [3], None),
]


@pytest.mark.parametrize("rows_per_slice", [1, 5, 24, 100])
def test_emits_each_combination_once_for_any_slice_size(spark, rows_per_slice):
    df = spark.createDataFrame(PARENT_ROWS, ["id", *ARRAY_COLUMNS])
    result = explode_combinations(
        df,
        ARRAY_COLUMNS,
        distribute_by=["id"],
        sort_by=["id"],
        rows_per_slice=rows_per_slice,
    )
    assert rows(result) == [
        row for n, a, b, c in PARENT_ROWS for row in product([n], a, b, c or [])
    ]


def test_large_cartesian_product_is_balanced_across_tasks(spark):
    df = spark.range(1).selectExpr(
        "id", *(f"sequence(1, 100) AS {name}" for name in ARRAY_COLUMNS)
    )
    with settings(spark, LARGE_DATA_CONF):
        result = explode_combinations(
            df, ARRAY_COLUMNS, distribute_by=["id"], sort_by=["id"]
        )
        assert result.count() == 100**3
        assert largest_task_share(result) < 0.17


def test_join_cardinality_avoids_int32_overflow(spark):
    counts_df = spark.sql("VALUES (100000, 100000, 2), (3, 1, 0) AS t(a, b, c)")
    result = join_cardinality(counts_df, [["a", "b"], ARRAY_COLUMNS])
    assert rows(result) == [(1, 10**10 + 3, 2), (2, 2 * 10**10, 1)]
