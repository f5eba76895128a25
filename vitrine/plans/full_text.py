"""The full-text star schema, which rejects overlong texts instead of truncating them."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    inline,
    lit,
    octet_length,
    struct,
    when,
)

from vitrine.functions.conditions import any_of
from vitrine.operators.columns import alias_columns, union_all, union_labelled
from vitrine.plans import star
from vitrine.plans.artifacts import Level, number_artifacts
from vitrine.plans.table import ModelTable

# The declared width of `content` in the two long-text dimensions.
MAX_BYTES = 10_000


def _is_within_byte_limit(element: Column) -> Column:
    return octet_length(element["content"]) <= MAX_BYTES


DIMENSIONS = tuple(
    (
        replace(table, condition=_is_within_byte_limit)
        if table in star.LONG_TEXT_DIMENSIONS
        else table
    )
    for table in star.DIMENSIONS
)
# Maps each long-text dimension to the column where `_with_overlong` stores its rejected elements.
_OVERLONG_COLUMNS = {
    table: f"overlong_{table.name}" for table in star.LONG_TEXT_DIMENSIONS
}


def build(artifacts: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return the nine tables keyed by name, and a DataFrame of rejects.

    The rejects are the `overlong_texts` rows plus one entry per record that loses fact rows as a
    result. `row_count` is the number of rejected rows that each entry represents.
    """
    has_overlong = any_of(
        array_size(column) > 0 for column in _OVERLONG_COLUMNS.values()
    )
    rejected_fact_count = when(
        has_overlong, star.fact_row_count() - star.fact_row_count(DIMENSIONS)
    )
    indexed = star.with_positions(_with_overlong(artifacts), DIMENSIONS)
    numbered = number_artifacts(
        indexed.withColumn("row_count", rejected_fact_count), Level
    )

    tables = {star.FACT: star.expand_fact(numbered)}
    tables |= {table.name: table.build(numbered) for table in DIMENSIONS}
    rejected_texts = _overlong_rows(numbered).withColumn("row_count", lit(1))
    rejected_facts = numbered.select(
        lit(star.FACT).alias("table_name"), "main_id", "row_count"
    )
    return tables, union_all([rejected_texts, rejected_facts.filter("row_count > 0")])


def overlong_texts(artifacts: DataFrame) -> DataFrame:
    """Return rejected dimension rows: `table_name`, `row_id`, `main_id`, `label` and `content`."""
    levels = [Level.RECORD, *(table.level for table in _OVERLONG_COLUMNS)]
    return _overlong_rows(number_artifacts(_with_overlong(artifacts), levels))


def _with_overlong(artifacts: DataFrame) -> DataFrame:
    """Extract the overlong elements before numbering so that no other text is shuffled."""

    def overlong_elements(table: ModelTable) -> Column:
        def to_struct(element: Column, position: Column) -> Column:
            return struct(
                position.alias("position"), *alias_columns(table.values(element))
            )

        return replace(
            table, condition=lambda element: ~_is_within_byte_limit(element)
        ).map_kept(to_struct)

    return artifacts.withColumns(
        {
            column: overlong_elements(table)
            for table, column in _OVERLONG_COLUMNS.items()
        }
    )


def _overlong_rows(numbered: DataFrame) -> DataFrame:
    def explode_rejects(table: ModelTable) -> DataFrame:
        row_id = col(table.level.start) + col("position")
        elements = numbered.select(
            "main_id", table.level.start, inline(_OVERLONG_COLUMNS[table])
        )
        return elements.select(row_id.alias("row_id"), "main_id", *table.fields)

    return union_labelled(
        {table.name: explode_rejects(table) for table in _OVERLONG_COLUMNS},
        "table_name",
    )
