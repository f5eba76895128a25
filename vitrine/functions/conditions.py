"""Column expressions that combine conditions or map them to labels."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, isnotnull, lit, when


def all_not_null(columns: Iterable[Column | str]) -> Column:
    """Return whether all columns are non-null."""
    return reduce(operator.and_, map(isnotnull, columns), lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Return whether at least one condition is true."""
    return reduce(operator.or_, conditions, lit(False))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if there is none."""
    return coalesce(*_labels(conditions), lit(None).cast("string"))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions as an array."""
    return array_compact(array(*_labels(conditions)))


def _labels(conditions: Mapping[str, Column]) -> list[Column]:
    return [when(condition, label) for label, condition in conditions.items()]
