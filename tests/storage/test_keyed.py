import json
from operator import itemgetter

import pytest

from tests.support import LARGE_DATA_CONF, rows, run_sql, settings, read_stored_files
from vitrine.operators.constraints import ConstraintViolation
from vitrine.queries.equivalent_sql import load_equivalent_sql
from vitrine.queries.serving import export_item_documents
from vitrine.sinks.keyed import read_key_ranges, write_keyed_table


def test_writes_sorted_key_ranges_and_splits_hot_key_across_files(spark, warehouse):
    items_df = spark.range(2_000).selectExpr(
        "least(id % 100, 50) AS hash_key", "-id AS range_key"
    )
    with settings(spark, LARGE_DATA_CONF):
        write_keyed_table(items_df, warehouse, "t", "hash_key", "range_key")
    files = [
        [tuple(row.values()) for row in file]
        for file in read_stored_files(warehouse, "t")
    ]
    assert [key for keys in sorted(files) for key in keys] == rows(items_df)
    assert max(map(len, files)) < 250


def test_key_lookup_skips_non_matching_files(spark, warehouse):
    items_df = spark.range(4_000).selectExpr("id div 2 AS hash_key", "id AS range_key")
    with settings(spark, LARGE_DATA_CONF):
        write_keyed_table(items_df, warehouse, "t", "hash_key", "range_key")
    result = read_key_ranges(
        warehouse, "t", spark.sql("VALUES (3L), (1990L), (NULL) AS t(hash_key)")
    )
    assert sorted(row.range_key for row in result.collect()) == [6, 7, 3_980, 3_981]
    scan = result._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 1_000


@pytest.mark.parametrize(
    "values", ["('a', 'x'), ('a', 'x')", "('a', 'x'), ('a', NULL)"]
)
def test_duplicate_or_null_keys_leave_existing_table_unchanged(
    spark, warehouse, values
):
    warehouse.replace("t", spark.range(1))
    with pytest.raises(ConstraintViolation):
        write_keyed_table(
            spark.sql(f"VALUES {values} AS t(h, r)"), warehouse, "t", "h", "r"
        )
    assert rows(warehouse.read("t"), "id") == [0]


def test_exported_documents_round_trip_to_serving_items(spark, data_dir):
    by_url = itemgetter("media_url")
    items = sorted(
        run_sql(load_equivalent_sql("serving_items"), data_dir).to_pylist(), key=by_url
    )
    exported = sorted(
        export_item_documents(spark, data_dir).toArrow().to_pylist(), key=by_url
    )
    for item, row in zip(items, exported, strict=True):
        assert json.loads(row.pop("document")) == item
        assert row.pop("null_count") == list(item.values()).count(None)
        assert row.items() <= item.items()
