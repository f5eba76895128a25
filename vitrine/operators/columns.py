"""Column and schema helpers for cases where the built-in DataFrame semantics don't fit."""

from collections.abc import Collection, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType


def quoted(name: str) -> str:
    """Quote a column name so that it can safely contain dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def keep_columns(df: DataFrame, names: Collection[str]) -> DataFrame:
    """Select the columns in `names` in their existing order, ignoring missing ones."""
    return df.select(*(quoted(name) for name in df.columns if name in names))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so swaps and chains are safe. Missing columns are ignored."""
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def dedupe_columns(df: DataFrame) -> DataFrame:
    """Deduplicate columns by name, keeping the first occurrence."""
    names = df.columns
    indexed = df.toDF(*map(str, range(len(names))))
    distinct_names = dict.fromkeys(names)
    deduped = indexed.select(*(str(names.index(name)) for name in distinct_names))
    return deduped.toDF(*distinct_names)


def fill_missing(
    df: DataFrame, names: Collection[str], fill_value: str = ""
) -> DataFrame:
    """Cast the named columns to string and fill nulls; `fillna` alone skips numeric columns."""
    as_strings = df.withColumns(
        {name: col(quoted(name)).cast("string") for name in names}
    )
    return as_strings.fillna(fill_value, [quoted(name) for name in names])


def add_missing_columns(df: DataFrame, fields: Iterable[StructField]) -> DataFrame:
    """Add a typed null column for each field missing from `df`."""
    missing = (field for field in fields if field.name not in df.columns)
    return df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing}
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast and reorder columns to conform to `schema`, matching them by name.

    Raises:
        ValueError: a column is missing or unexpected.
    """
    if sorted(df.columns) != sorted(schema.names):
        raise ValueError(f"expected the columns {schema.names}, got {df.columns}")
    mismatched = (
        field for field in schema if field.dataType != df.schema[field.name].dataType
    )
    casts = {
        field.name: col(quoted(field.name)).cast(field.dataType) for field in mismatched
    }
    return df.withColumns(casts).select(*map(quoted, schema.names))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, adding each one's mapping key as the leading column `label_col`."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
