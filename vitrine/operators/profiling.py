"""Exact table profiling. Every profile returns its full set of rows even for an empty table."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    inline,
    lit,
    nvl2,
    posexplode,
    struct,
    zeroifnull,
)

from vitrine.operators.columns import alias_columns, quoted, union_labelled


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return zeroifnull(F.sum(column))


def summary_rows(df: DataFrame, rows: Iterable[Mapping[str, Column]]) -> DataFrame:
    """Compute several rows of named aggregates and literals in one pass over `df`."""
    summary = array(*(struct(*alias_columns(row)) for row in rows))
    return df.agg(summary.alias("rows")).select(inline("rows"))


def aggregate_tables(tables: Mapping[str, DataFrame], *aggregates: Column) -> DataFrame:
    """Return one row per `table_name` with the given aggregates."""
    return union_labelled(
        {name: df.agg(*aggregates) for name, df in tables.items()}, "table_name"
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return `data_type`, `row_count` and `null_count` for each `column_name`, in one pass."""
    row_count = count("*")
    profiles = (
        {
            "column_name": lit(name),
            "data_type": lit(data_type),
            "row_count": row_count,
            "null_count": row_count - count(quoted(name)),
        }
        for name, data_type in df.dtypes
    )
    return summary_rows(df, profiles)


def distinct_counts(df: DataFrame) -> DataFrame:
    """Return `row_count`, `filled_count` and the exact `distinct_count` per scalar `column_name`.

    Multiple `count_distinct` calls in one aggregation would shuffle a full-width row per value.
    Unpivoting to (column, value) pairs keeps the cost linear in the number of columns.
    """
    values = array(*(col(quoted(name)).cast("string") for name in df.columns))
    unpivoted = df.select(posexplode(values).alias("place", "value"))
    zero_counts = df.sparkSession.range(len(df.columns), numPartitions=1).selectExpr(
        "int(id) AS place", "string(NULL) AS value", "0L AS count"
    )
    return (
        unpivoted.groupBy("place", "value")
        .count()
        .unionByName(zero_counts)
        .groupBy(get(lit(df.columns), "place").alias("column_name"))
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(nvl2("value", "count", lit(0))).alias("filled_count"),
            count("value").alias("distinct_count"),
        )
    )
