import random
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.support import LARGE_DATA_CONF, largest_task_share, rows, settings
from vitrine.operators import ordinals
from vitrine.scratch import stage

ORDER_COLUMNS = ["file", "line"]


@pytest.fixture(scope="module")
def lines():
    """Return sorted (file, line, weight) rows with sparse line numbers, about half in one file."""
    rng = random.Random(1)
    files = ["", "B", 'a "b"\\', "￮", "😀", *["hot"] * 5]
    line_numbers = rng.sample(range(-(10**12), 10**12), 20_000)
    return sorted(
        (rng.choice(files), line_no, rng.randrange(4)) for line_no in line_numbers
    )


@pytest.fixture(scope="module")
def table(spark, lines):
    shuffled = random.Random(2).sample(lines, len(lines))
    columns = list(zip(*shuffled, strict=True))
    return stage(spark.createDataFrame(pa.table(columns, [*ORDER_COLUMNS, "weight"])))


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_offsets_match_running_sum_for_any_partition_count(
    spark, lines, table, partitions
):
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        weights = {"number": lit(1), "offset": col("weight")}
        result = rows(ordinals.add_running_offsets(table, ORDER_COLUMNS, weights))
    offsets = accumulate((weight for *_, weight in lines[:-1]), initial=0)
    assert result == [
        (*lines[ordinal], ordinal, offset) for ordinal, offset in enumerate(offsets)
    ]


def test_row_numbering_balances_skewed_input_across_tasks(spark, table):
    with settings(spark, LARGE_DATA_CONF):
        numbered_df = ordinals.add_row_ordinal(table, ORDER_COLUMNS, "number")
        assert largest_task_share(numbered_df.filter("number >= 0")) < 0.2


def test_unsorted_range_bounds_do_not_affect_ordinals(lines, table, monkeypatch):
    bounds = [
        f'{{"file": "{file}", "line": 0}}' for file in ("hot", "B", "z", "", "hot")
    ]
    monkeypatch.setattr(ordinals, "_range_bounds", lambda _: bounds)
    numbered_rows = rows(ordinals.add_row_ordinal(table, ORDER_COLUMNS, "number"))
    assert [row[-1] for row in numbered_rows] == list(range(len(lines)))


def test_offsets_avoid_int32_overflow(spark):
    result = ordinals.add_running_offsets(
        spark.range(1_000), ["id"], {"offset": lit(2**31 - 1)}
    )
    assert rows(result, "offset") == [ordinal * (2**31 - 1) for ordinal in range(1_000)]


def test_head_uses_sort_order_not_physical_order(lines, table):
    assert rows(ordinals.head(table, ORDER_COLUMNS, 2, first=1)) == [
        (1, *lines[0]),
        (2, *lines[1]),
    ]
