"""Load landed lines with schema inference, so that new fields are picked up automatically."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_size,
    col,
    count,
    flatten,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import ArrayType, DataType, NumericType, StructType

from vitrine.jobs.intake import take_in
from vitrine.operators.columns import alias_columns
from vitrine.schema import RECORD_ORDER
from vitrine.scratch import scratch_scope, stage
from vitrine.sinks.warehouse import Warehouse
from vitrine.sources.json_lines import shard_lines
from vitrine.sources.json_outliers import field_path
from vitrine.sources.json_shape import infer_schema

INFERRED_RECORDS = "inferred_records"
CASE_SENSITIVE_CONF = "spark.sql.caseSensitive"
_PATH_STATS_SCHEMA = (
    "struct<path: string, data_type: string, values: int, least: double, most: double>"
)


@scratch_scope()
def load_inferred(
    lines: DataFrame, warehouse: Warehouse, *, strict: bool = False
) -> None:
    """Overwrite `inferred_records` with each line's source position and typed `record`.

    The schema comes from `infer_schema`. Invalid lines overwrite `bad_lines` or, with `strict`,
    raise before any write. If two field names differ only in case, readers must enable
    `spark.sql.caseSensitive`.
    """
    with _case_sensitive_names(warehouse.spark):
        schema = infer_schema(shard_lines(lines))
        # Reference fields by position, since a name may collide with a column such as `file_key`.
        fields = {name: col(str(index)) for index, name in enumerate(schema.names)}
        records = take_in(lines, warehouse, strict=strict, schema=schema)
        renamed = records.toDF(*RECORD_ORDER, *map(str, range(len(fields))))
        record_cols = [struct(*alias_columns(fields)).alias("record")] if fields else []
        warehouse.replace(INFERRED_RECORDS, renamed.select(*RECORD_ORDER, *record_cols))


def describe_inferred(warehouse: Warehouse) -> DataFrame:
    """Return the type, counts and numeric min and max of each `path` with non-null values."""
    with _case_sensitive_names(warehouse.spark):
        df = warehouse.read(INFERRED_RECORDS)
        record_schema = (
            df.schema["record"].dataType if "record" in df.columns else StructType()
        )
        path_stats = array(*_measure(None, record_schema, array("record"))).cast(
            f"array<{_PATH_STATS_SCHEMA}>"
        )
        per_path = (
            df.select(inline(path_stats))
            .filter("values > 0")
            .groupBy("path", "data_type")
        )
        aggregations = {
            "value_count": F.sum("values"),
            "record_count": count("*"),
            "min_number": F.min("least"),
            "max_number": F.max("most"),
        }
        return stage(per_path.agg(*alias_columns(aggregations)))


def _measure(
    path: str | None, data_type: DataType, raw_values: Column
) -> Iterator[Column]:
    """Yield a `_PATH_STATS_SCHEMA` struct for a row's values at `path` and at each nested path."""
    values = array_compact(raw_values)
    if path is not None:
        numeric_values = values if isinstance(data_type, NumericType) else array()
        type_name = lit(data_type.simpleString().partition("<")[0])
        min_max = array_min(numeric_values), array_max(numeric_values)
        yield struct(lit(path), type_name, array_size(values), *min_max).cast(
            _PATH_STATS_SCHEMA
        )
    if isinstance(data_type, ArrayType):
        yield from _measure(f"{path}[]", data_type.elementType, flatten(values))
    for field in data_type if isinstance(data_type, StructType) else ():
        yield from _measure(
            field_path(path, field.name), field.dataType, values[field.name]
        )


@contextmanager
def _case_sensitive_names(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(CASE_SENSITIVE_CONF)
    spark.conf.set(CASE_SENSITIVE_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(CASE_SENSITIVE_CONF, previous_value)
