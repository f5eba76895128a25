"""String column expressions. Lengths are in Unicode code points unless specified as bytes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    struct,
    substring,
    to_json,
    trim,
    unhex,
)


def default_if_null(text: Column | str, default: str) -> Column:
    """Replace null with `default`. Empty strings are preserved."""
    return coalesce(text, lit(default))


def strip_apostrophes(text: Column | str) -> Column:
    """Remove all ASCII apostrophes. Typographic apostrophes are preserved."""
    return replace(text, lit("'"))


def truncate_text(text: Column | str, max_chars: int) -> Column:
    """Truncate to `max_chars` code points, without trimming whitespace or adding an ellipsis."""
    return substring(text, 1, max_chars)


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse consecutive spaces, tabs and line breaks into one space, and trim the result."""
    return trim(regexp_replace(text, r"[ \t\r\n]+", " "))


def words(*texts: Column | str) -> Column:
    """Tokenize strings or string arrays into lowercase Unicode words, treating nulls as empty."""
    return regexp_extract_all(lower(concat_ws(" ", *texts)), lit(r"(?U)\w+"), 0)


def fingerprint(*values: Column | str) -> Column:
    """Return a 32-byte SHA-256 hash of arbitrarily nested values, to shuffle instead of the values.

    A null, an empty array and a struct of nulls all hash differently.
    """
    return unhex(sha2(to_json(struct(*values)), 256))
