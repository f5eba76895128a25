"""The checks that a relational database would enforce, as queries that return the violations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import char_length, col, count, isnull, octet_length

from vitrine.functions.conditions import all_not_null, first_matching_label
from vitrine.scratch import stage

INT32_RANGE = (-2_147_483_648, 2_147_483_647)
MAX_ERROR_EXAMPLES = 3


class ConstraintViolation(ValueError):
    """Rows broke a rule that the caller asked to enforce."""


def require_no_violations(violations: DataFrame, problem: str) -> None:
    """Raise `ConstraintViolation`, naming a few of them, if there are any violations."""
    if examples := violations.take(MAX_ERROR_EXAMPLES):
        raise ConstraintViolation(
            f"{problem}, such as {[row.asDict() for row in examples]}"
        )


def check_primary_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values that hold a null or repeat, with their `problem` and `row_count`."""
    problem = first_matching_label(
        {"null": ~all_not_null(key), "repeat": col("row_count") > 1}
    )
    return (
        df.groupBy(*key)
        .agg(count("*").alias("row_count"))
        .select(*key, problem.alias("problem"), "row_count")
        .dropna(subset="problem")
    )


def check_not_null(
    df: DataFrame, required: Sequence[str], shown: Sequence[str]
) -> DataFrame:
    """One row per null cell in a required column: its `column_name` and the `shown` columns."""
    flags = [isnull(name).alias(name) for name in required]
    cells = df.filter(~all_not_null(required)).unpivot(
        list(shown), flags, "column_name", "_is_null"
    )
    return cells.filter("_is_null").select("column_name", *shown)


def check_range(
    df: DataFrame, columns: Sequence[str], bounds: tuple[int, int], shown: Sequence[str]
) -> DataFrame:
    """One row per number outside the closed `bounds`: `shown`, `column_name` and `value`."""
    cells = df.unpivot(list(shown), list(columns), "column_name", "value")
    return cells.filter(~col("value").between(*bounds))


def check_max_length(df: DataFrame, column: str, max_bytes: int) -> DataFrame:
    """The rows whose text exceeds `max_bytes` in UTF-8, with its `char_count` and `byte_count`."""
    lengths = {"char_count": char_length(column), "byte_count": octet_length(column)}
    return df.withColumns(lengths).filter(col("byte_count") > max_bytes)


def check_foreign_key(
    child: DataFrame, parent: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Child rows whose foreign key matches no parent row. A null foreign key is allowed.

    Distinct keys are compared first. While the missing ones are few, no child row is shuffled;
    beyond that both sides are plain shuffles, whose hot keys adaptive execution splits.
    """
    used = child.select(*on).dropna().distinct()
    missing = stage(used.join(parent.select(*on).distinct(), list(on), "left_anti"))
    return child.join(missing, list(on), "left_semi")
