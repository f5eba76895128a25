"""Flatten structs and explode arrays. None of these operators causes a shuffle."""

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    explode_outer,
    inline,
    lit,
    posexplode_outer,
    struct,
)
from pyspark.sql.types import StructType

from vitrine.operators.columns import quoted


def flatten_struct(df: DataFrame, column: str) -> DataFrame:
    """Replace a struct column with its fields, one level deep."""
    return df.select(
        *(quoted(name) + (".*" if name == column else "") for name in df.columns)
    )


def flatten_deep(df: DataFrame, separator: str = ".") -> DataFrame:
    """Recursively flatten structs into one column per leaf field, named by its path.

    Arrays are left intact, and all fields of a null struct become null.
    """
    paths = list(_leaf_paths(df.schema))
    flattened = df.select(*(".".join(map(quoted, path)) for path in paths))
    return flattened.toDF(*(separator.join(path) for path in paths))


def explode_array(df: DataFrame, array_col: Column) -> DataFrame:
    """Explode an array into one row per `element`, with its `position` and all parent columns.

    A null or empty array yields one row with a null `element` and `position`.
    """
    # Project the array first so a higher-order function can't disable codegen for the generator.
    with_array = df.withColumn("_items", array_col)
    exploded = with_array.select(
        "*", posexplode_outer("_items").alias("position", "element")
    )
    return exploded.drop("_items")


def explode_non_null(df: DataFrame, array_col: Column) -> DataFrame:
    """Like `explode_array`, but return rows only for non-null elements.

    Avoids a plain inner explode, from which Spark infers a filter that evaluates the array again.
    """
    return explode_array(df, array_col).filter("element IS NOT NULL")


def unpivot_arrays(
    df: DataFrame, arrays: Mapping[str, Column], *id_cols: str
) -> DataFrame:
    """Unpivot arrays into one row per non-null `value`, with the array's name as `field`."""
    # `unpivot` would infer element nullability from the first array only.
    structs = (
        struct(lit(name).alias("field"), arrays[name].alias("_items"))
        for name in arrays
    )
    stacked = df.select(*id_cols, inline(array(*structs)))
    exploded = stacked.select(*id_cols, "field", explode_outer("_items").alias("value"))
    return exploded.filter("value IS NOT NULL")


def _leaf_paths(schema: StructType) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from ((field.name, *path) for path in _leaf_paths(field.dataType))
        else:
            yield (field.name,)
