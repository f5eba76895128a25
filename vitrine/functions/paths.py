"""Column expressions for '/'-separated object keys. Keys are never trimmed or decoded."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_like,
    split,
    substring_index,
    try_element_at,
)


def file_name(key: Column | str) -> Column:
    """Return the key's last segment."""
    return substring_index(key, "/", -1)


def parent_folder(key: Column | str) -> Column:
    """Return the key's second-to-last segment, or null if the key has no folder."""
    return try_element_at(split(key, "/"), lit(-2))


def target_path(folder: str, name: Column | str) -> Column:
    """Build the key for the file `name` inside `folder`."""
    return concat(lit(f"{folder}/"), name)


def matches_prefix_regex(key: Column | str, pattern: str) -> Column:
    """Match a regex at the start of the key. A dot matches any character except a line feed."""
    return regexp_like(key, lit(rf"(?d)\A(?:{pattern})"))
