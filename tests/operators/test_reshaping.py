import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tests.support import rows
from vitrine.operators import columns, nested


def test_keep_columns_preserves_order_and_ignores_missing_columns(spark):
    df = spark.sql("SELECT 1 AS a, 2 AS `b.c`, 3 AS d")
    assert columns.keep_columns(df, ["d", "absent", "b.c"]).columns == ["b.c", "d"]


def test_rename_columns_applies_renames_simultaneously(spark):
    df = spark.sql("SELECT 1 AS a, 2 AS b")
    result = columns.rename_columns(df, {"a": "b", "b": "c", "absent": "d"})
    assert result.first().asDict() == {"b": 1, "c": 2}


def test_dedupe_columns_keeps_first_occurrence(spark):
    df = spark.sql("SELECT 1 AS a, 2 AS b, 3 AS a")
    assert columns.dedupe_columns(df).first().asDict() == {"a": 1, "b": 2}


def test_fill_missing_handles_numeric_columns(spark):
    df = spark.sql("SELECT bigint(NULL) AS a, 7 AS b, string(NULL) AS c")
    assert rows(columns.fill_missing(df, ["a", "b"])) == [("", "7", None)]


def test_conform_to_schema_reorders_and_casts_columns(spark):
    schema = StructType.fromDDL("width int, label string")
    result = columns.conform_to_schema(
        spark.sql("SELECT 'x' AS label, 40D AS width"), schema
    )
    assert result.dtypes == [("width", "int"), ("label", "string")]
    assert rows(result) == [(40, "x")]


@pytest.mark.parametrize("select", ["1 AS a", "1 AS a, 2 AS b, 3 AS c"])
def test_conform_to_schema_rejects_missing_or_extra_columns(spark, select):
    with pytest.raises(ValueError, match="expected the columns"):
        columns.conform_to_schema(
            spark.sql(f"SELECT {select}"), StructType.fromDDL("a int, b int")
        )


def test_union_all_keeps_duplicates_and_fills_missing_columns_with_null(spark):
    narrow_df = spark.sql("SELECT 1 AS a")
    wide_df = spark.sql("SELECT 3 AS b, 2 AS a")
    assert rows(columns.union_all([narrow_df, wide_df, narrow_df])) == [
        (1, None),
        (1, None),
        (2, 3),
    ]


def test_flatten_expands_structs_and_preserves_arrays(spark):
    df = spark.sql(
        "SELECT 0 AS n, struct(struct(1 AS x) AS b, array(struct(2 AS y)) AS c) AS a"
    )
    assert nested.flatten_struct(df, "a").columns == ["n", "b", "c"]
    assert nested.flatten_deep(df).first().asDict() == {
        "n": 0,
        "a.b.x": 1,
        "a.c": [(2,)],
    }


def test_explode_array_keeps_null_and_empty_arrays_and_explode_non_null_drops_them(
    spark,
):
    df = spark.sql(
        "VALUES (1, array(NULL, 'b')), (2, array()), (3, NULL) AS t(id, items)"
    )
    output_columns = ("id", "position", "element")
    exploded = rows(nested.explode_array(df, col("items")), *output_columns)
    assert exploded == [(1, 0, None), (1, 1, "b"), (2, None, None), (3, None, None)]
    assert rows(nested.explode_non_null(df, col("items")), *output_columns) == [
        (1, 1, "b")
    ]


def test_unpivot_arrays_labels_elements_with_array_name(spark):
    df = spark.sql("SELECT 1 AS id, array('a', 'a') AS x, array(NULL, 'b') AS y")
    result = nested.unpivot_arrays(df, {"left": col("x"), "right": col("y")}, "id")
    assert rows(result) == [(1, "left", "a"), (1, "left", "a"), (1, "right", "b")]
