import pytest
from pyspark.sql.types import StructType

from tests.support import SimulatedCrash, rows, crash_before_commit


def test_read_missing_table_raises(warehouse):
    assert not warehouse.exists("t")
    with pytest.raises(FileNotFoundError, match="no table t"):
        warehouse.read("t")


def test_create_preserves_existing_table_unless_reset(spark, warehouse):
    schema = StructType.fromDDL("id int")
    warehouse.replace("t", spark.range(2))
    warehouse.create("t", schema)
    assert rows(warehouse.read("t"), "id") == [0, 1]

    warehouse.create("t", schema, reset=True)
    assert warehouse.read("t").schema == schema
    assert rows(warehouse.read("t")) == []


def test_replace_from_same_table_does_not_affect_existing_readers(spark, warehouse):
    warehouse.replace("t", spark.range(2))
    original_df = warehouse.read("t")
    original_folders = warehouse.folders("t")
    warehouse.replace("t", original_df.selectExpr("string(id + 1) AS text"))
    assert rows(warehouse.read("t"), "text") == ["1", "2"]
    assert rows(original_df, "id") == [0, 1]
    assert warehouse.superseded("t") == original_folders


def test_append_matches_columns_by_name_and_casts_types(spark, warehouse):
    warehouse.append("t", spark.sql("SELECT 1 AS width, 'a' AS label"))
    appended = warehouse.append("t", spark.sql("SELECT 'b' AS label, 2D AS width"))
    assert rows(appended) == [(2, "b")]
    assert rows(warehouse.read("t")) == [(1, "a"), (2, "b")]


def test_batch_append_is_idempotent_after_compaction(spark, warehouse):
    warehouse.append("t", spark.range(1), batch=0)
    warehouse.append("t", spark.range(1, 2), batch=1)
    warehouse.replace("t", warehouse.read("t"))
    assert rows(warehouse.append("t", spark.range(5), batch=1), "id") == [1]
    assert rows(warehouse.read("t"), "id") == [0, 1]


@pytest.mark.parametrize(
    ("write", "finally_stored"), [("replace", [7]), ("append", [0, 7])]
)
def test_interrupted_write_leaves_table_unchanged(
    spark, warehouse, write, finally_stored
):
    warehouse.replace("t", spark.range(1))
    with crash_before_commit("t"), pytest.raises(SimulatedCrash):
        getattr(warehouse, write)("t", spark.range(7, 8))
    assert rows(warehouse.read("t"), "id") == [0]
    assert warehouse.superseded("t") == []

    getattr(warehouse, write)("t", spark.range(7, 8))
    assert rows(warehouse.read("t"), "id") == finally_stored
    assert len(warehouse.superseded("t")) + len(warehouse.folders("t")) == 3


def test_repeated_appends_are_compacted(spark, warehouse, monkeypatch):
    monkeypatch.setattr("vitrine.sinks.warehouse.MERGE_FANOUT", 3)
    for batch_id in range(13):
        warehouse.append("t", spark.range(batch_id, batch_id + 1), batch=batch_id)
    assert rows(warehouse.read("t"), "id") == list(range(13))
    assert [
        spark.read.parquet(folder).count() for folder in warehouse.folders("t")
    ] == [9, 3, 1]


def test_multi_table_writes_commit_atomically(spark, warehouse):
    warehouse.replace("old", spark.range(1))
    with warehouse.together() as transaction:
        transaction.replace("old", spark.range(5, 6))
        transaction.append("new", transaction.read("old"))
        assert warehouse.tables() == ["old"] and rows(warehouse.read("old"), "id") == [
            0
        ]
    assert [rows(warehouse.read(table), "id") for table in warehouse.tables()] == [
        [5],
        [5],
    ]


def test_tables_can_be_queried_with_sql(spark, warehouse):
    warehouse.replace("evens", spark.range(0, 9, 2))
    warehouse.replace("thirds", spark.range(0, 9, 3))
    warehouse.create_views()
    assert warehouse.tables() == ["evens", "thirds"]
    assert rows(spark.sql("SELECT id FROM evens JOIN thirds USING (id)"), "id") == [
        0,
        6,
    ]
