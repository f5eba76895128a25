"""Array column expressions. Null and empty arrays never raise an error."""

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    arrays_zip,
    coalesce,
    flatten,
    from_json,
    get,
    lit,
    struct,
    transform,
    when,
    zeroifnull,
)


def first_element(items: Column | str) -> Column:
    """Return the first element of an array, or null if there is none."""
    return get(items, 0)


def first_element_field(path: str, field: str) -> Column:
    """Return a field of the first struct in the array at `path`, with no fallback to later structs.

    The field is selected before indexing so that the Parquet scan can prune the other fields.
    """
    return first_element(f"{path}.{field}")


def element_count(items: Column | str) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return zeroifnull(array_size(items))


def empty_if_null(items: Column | str) -> Column:
    """Replace a null array with an empty one."""
    return coalesce(items, array())


def never_empty(items: Column) -> Column:
    """Replace a null or empty array with an array containing a single null."""
    return when(array_size(items) > 0, items).otherwise(array(lit(None)))


def distinct_present(items: Column | str) -> Column:
    """Return the distinct non-null elements of an array, or an empty array if it is null."""
    return empty_if_null(array_distinct(array_compact(items)))


def join_lists(lists: Column | str) -> Column:
    """Flatten an array of arrays. Unlike `flatten`, this skips null inner arrays."""
    return flatten(array_compact(lists))


def select_fields(path: str, fields: Iterable[str]) -> Column:
    """Project the array of structs at `path` to `fields`.

    Spark prunes a Parquet scan to fields referenced this way, but not to fields used in a lambda.
    """
    return arrays_zip(*(f"{path}.{field}" for field in fields))


def flatten_nested_arrays(
    path: str,
    child_array: str,
    parent_fields: Sequence[str],
    child_fields: Sequence[str],
) -> Column:
    """Flatten the `child_array` field of every struct in the array at `path` into one array.

    Each entry has `parent_position`, `child_position` and the selected parent and child fields. A
    parent without children produces one entry whose child fields are null.
    """

    def build_entries(parent: Column, parent_position: Column) -> Column:
        def build_entry(child: Column, child_position: Column) -> Column:
            return struct(
                parent_position.alias("parent_position"),
                child_position.alias("child_position"),
                *(parent[name].alias(name) for name in parent_fields),
                *(child[name].alias(name) for name in child_fields),
            )

        return transform(never_empty(parent[child_array]), build_entry)

    return flatten(
        transform(select_fields(path, [child_array, *parent_fields]), build_entries)
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if it is used inside a lambda.

    Spark may inline even a named column into a lambda and then recompute it for every element.
    """
    return first_element(transform(array(value), func))


def bigint_array_literal(values: Iterable[int]) -> Column:
    """Build a constant bigint array. Using `lit` would add one query plan node per element."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")
