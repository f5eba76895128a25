"""A declarative model table definition, used to derive both rows and per-artifact expressions."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    greatest,
    lit,
    transform,
    when,
)
from pyspark.sql.types import DataType, LongType, StringType, StructType

from vitrine.functions.arrays import never_empty
from vitrine.functions.conditions import all_not_null
from vitrine.operators.columns import alias_columns
from vitrine.operators.nested import explode_array
from vitrine.plans.artifacts import Level, number_artifacts
from vitrine.schema import struct_of


@dataclass(frozen=True, eq=False)
class ModelTable:
    """A table with one row per artifact, or per element of one of its arrays.

    `build` returns the rows. The same definition also identifies an artifact's valid elements (those
    that become rows), so a table can be counted, or reduced to its first row, without being built.

    Attributes:
        name: the name under which the table is stored.
        level: the table's grain.
        keys: maps each key column to the level that supplies its ordinals.
        inherited: artifact columns copied to every row.
        fields: maps each remaining column to its source field in the element.
        types: the data types of non-key, non-string columns.
        drops_incomplete: whether to drop rows that contain nulls.
        needs_columns: artifact columns that are not in the output but must also be non-null.
        needs_fields: element fields that are not in the output but must also be non-null.
        condition: an additional predicate that elements must satisfy.
    """

    name: str
    level: Level
    keys: Mapping[str, Level] = field(default_factory=dict)
    inherited: tuple[str, ...] = ()
    fields: Mapping[str, str] = field(default_factory=dict)
    types: Mapping[str, DataType] = field(default_factory=dict)
    drops_incomplete: bool = True
    needs_columns: tuple[str, ...] = ()
    needs_fields: tuple[str, ...] = ()
    condition: Callable[[Column], Column] | None = None

    @property
    def columns(self) -> list[str]:
        """The table's column names."""
        return [*self.keys, *self.inherited, *self.fields]

    @property
    def schema(self) -> StructType:
        """The table's declared schema."""
        types = dict.fromkeys(self.keys, LongType()) | dict(self.types)
        return struct_of(
            **{name: types.get(name, StringType()) for name in self.columns}
        )

    @property
    def row_key(self) -> str:
        """The column that identifies a row: the first key, or `main_id` if there are no keys."""
        return next(iter(self.keys), Level.RECORD.start)

    def build(self, artifacts: DataFrame, *extra_columns: Column | str) -> DataFrame:
        """Build the table, appending `extra_columns` from the artifact, `element` or `position`."""
        rows = self._rows(number_artifacts(artifacts, self.keys.values()))
        keys = {name: self._number(level) for name, level in self.keys.items()}
        return rows.select(
            *alias_columns(keys | self.values(col("element"))), *extra_columns
        )

    def build_without_keys(
        self, artifacts: DataFrame, *extra_columns: Column | str
    ) -> DataFrame:
        """Like `build`, but without key generation and its shuffle; this also works on a stream."""
        return self._rows(artifacts).select(
            *alias_columns(self.values(col("element"))), *extra_columns
        )

    def values(self, element: Column) -> dict[str, Column]:
        """Return the non-key column expressions for an element, by column name."""
        values = {name: col(name) for name in self.inherited}
        values |= {name: element[source] for name, source in self.fields.items()}
        return values | {
            name: values[name].cast(data_type) for name, data_type in self.types.items()
        }

    def is_kept(self, element: Column) -> Column:
        """Return whether an element is valid, i.e. passes the table's null checks and `condition`."""
        required = []
        if self.drops_incomplete:
            required += [*self.inherited, *self.needs_columns]
            required += [element[name] for name in self._element_fields]
        is_complete = all_not_null(required)
        return is_complete & self.condition(element) if self.condition else is_complete

    def elements(self) -> Column:
        """Return each artifact's array of candidate elements, before filtering."""
        elements = self.level.elements(self._element_fields)
        return elements if self.drops_incomplete else never_empty(elements)

    def kept_elements(self) -> Column:
        """Return each artifact's array of valid elements, which may be null if there are none."""
        return F.filter(self.elements(), self.is_kept)

    def kept_flags(self) -> Column:
        """Return a boolean mask marking which of each artifact's `elements` are valid."""
        return transform(self.elements(), self.is_kept)

    def kept_positions(self) -> Column:
        """Return the positions of each artifact's `kept_elements` within `elements`."""
        return self.map_kept(lambda _, position: position)

    def map_kept(self, func: Callable[[Column, Column], Column]) -> Column:
        """Apply `func(element, position)` to each artifact's valid elements, dropping null results."""

        def apply_if_valid(element: Column, position: Column) -> Column:
            return when(self.is_kept(element), func(element, position))

        return array_compact(transform(self.elements(), apply_if_valid))

    def row_count(self) -> Column:
        """Return the number of rows each artifact produces."""
        return greatest(array_size(self.kept_elements()), lit(0)).cast("bigint")

    @property
    def _element_fields(self) -> list[str]:
        return [*self.fields.values(), *self.needs_fields]

    def _rows(self, artifacts: DataFrame) -> DataFrame:
        is_array = self.level is not Level.RECORD
        rows = explode_array(artifacts, self.elements()) if is_array else artifacts
        return rows.filter(self.is_kept(col("element")))

    def _number(self, level: Level) -> Column:
        if level is Level.RECORD:
            return col(level.start)
        position = "position" if level is self.level else "element.parent_position"
        return col(level.start) + col(position)


def lowercase_aliases(*fields: str) -> dict[str, str]:
    """Map lowercase column aliases to their source field names."""
    return {name.lower(): name for name in fields}
