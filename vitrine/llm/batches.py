"""Helpers for running vectorized text functions as Arrow UDFs on size-bounded batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.types import DataType

# Intermediate arrays use roughly 20 times as much memory as the input slice.
SLICE_BYTES = 2**20
# Lower than Spark's 64 MB default: each batch is copied several times off-heap and again in Python.
BATCH_BYTES = 4 * 2**20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]
TextFunction = Callable[[pa.Array], pa.Array]


def sanitize_text(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators expect."""
    return coalesce(make_valid_utf8(column), lit(""))


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Split a batch into slices of about `size` bytes, without splitting any individual text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(end_offsets // size)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    ]


def map_texts(
    func: TextFunction, text: Column | str, return_type: DataType | str
) -> Column:
    """Apply a vectorized function that returns one result per input text."""
    return map_texts_with_setup(lambda: func, text, return_type)


def map_texts_with_setup(
    setup: Callable[[], TextFunction],
    text: Column | str,
    return_type: DataType | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Like `map_texts`, but call `setup` once per task to build the function.

    Lowers `ARROW_BATCH_BYTES_CONF` to `BATCH_BYTES` unless the session already sets it.
    """
    conf = SparkSession.active().conf
    if conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(ARROW_BATCH_BYTES_CONF, BATCH_BYTES)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = setup()
        for texts in batches:
            yield from (
                func(texts[row_slice])
                for row_slice in slice_by_bytes(texts, slice_bytes)
            )
        pa.default_memory_pool().release_unused()

    return arrow_udf(apply, return_type)(sanitize_text(text))


def as_objects(values: pa.Array) -> np.ndarray:
    """Convert strings or bytes to a NumPy object array; several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False)


def as_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def as_structs(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()
