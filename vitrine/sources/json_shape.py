"""Profile the structure of JSON Lines for schema drift detection and schema inference.

Lines are parsed as variants, exploded level by level and pre-aggregated before any shuffle. Only
lines that the variant parser rejects and values beyond the depth limit fall back to Python.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    bit_count,
    bit_or,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    expr,
    inline,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    struct,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from vitrine.operators.columns import alias_columns
from vitrine.scratch import stage
from vitrine.session import register_module_by_value
from vitrine.sources.json_lines import is_one_object
from vitrine.sources.json_outliers import PATH_SIGN, may_exceed_limits, walk

MAX_EXPLODE_DEPTH = 10
# The lines of a block that contain a value are tracked in a single bigint bitmask.
LINES_PER_BLOCK = 64
ROWS_PER_BATCH = 256
# More paths than this means that keys are used as data; no table can have a column for each.
MAX_PATHS = 20_000
SCALAR_TYPES = (
    ({"boolean"}, BooleanType()),
    ({"integer"}, LongType()),
    ({"integer", "number"}, DoubleType()),
)
_ESCAPED_CHAR_PATTERN = r"\\(.)"
_LAST_FIELD_PATTERN = re.compile(
    r"(?:((?:\\.|[^\\])*)\.)?((?:\\.|[^\\.\[])*)", re.DOTALL
)
_PATH_OCCURRENCE_SCHEMA = (
    "file_key string, block bigint, lines bigint, path string, kind string"
)


def profile_json_paths(lines: DataFrame) -> DataFrame:
    """Count the values, lines and files per `path` and `kind` across all JSON object lines.

    A path joins field names with '.' and marks array elements with '[]'.
    """
    normalized_columns = {
        "path": regexp_replace("path", _ESCAPED_CHAR_PATTERN, "$1"),
        "kind": expr("if(kind = 'integer', 'number', kind)"),
    }
    return (
        _aggregate_path_counts(
            _count_paths_per_block(lines).withColumns(normalized_columns)
        )
        .groupBy("path", "kind")
        .agg(
            F.sum("values").alias("value_count"),
            F.sum(bit_count("lines")).alias("line_count"),
            count_distinct("file_key").alias("file_count"),
        )
    )


def infer_schema(lines: DataFrame) -> StructType:
    """Infer a schema that fits every JSON object line. Conflicting types fall back to string.

    Raises:
        ValueError: the lines have more than `MAX_PATHS` paths.
    """
    path_kinds_df = (
        _count_paths_per_block(lines).groupBy("path").agg(collect_set("kind"))
    )
    kinds_by_path = {
        path: set(kinds) - {"null"} for path, kinds in path_kinds_df.take(MAX_PATHS + 1)
    }
    if len(kinds_by_path) > MAX_PATHS:
        raise ValueError(f"the lines have more than {MAX_PATHS} paths")
    fields = defaultdict(dict)
    for path in sorted(kinds_by_path):
        if match := _LAST_FIELD_PATTERN.fullmatch(path):
            fields[match[1]][re.sub(_ESCAPED_CHAR_PATTERN, r"\1", match[2])] = path

    def infer_type(path: str | None) -> DataType:
        kinds = kinds_by_path.get(path)
        if path is None or (kinds == {"object"} and fields[path]):
            return StructType(
                [
                    StructField(name, infer_type(child_path))
                    for name, child_path in fields[path].items()
                ]
            )
        if kinds == {"array"}:
            return ArrayType(infer_type(f"{path}[]"))
        compatible_types = (
            scalar for allowed, scalar in SCALAR_TYPES if kinds and kinds <= allowed
        )
        return next(compatible_types, StringType())

    return infer_type(None)


def _count_paths_per_block(lines: DataFrame) -> DataFrame:
    """Aggregate `values` and `lines` by block, escaped `path` and `kind` (integers separately)."""
    indexed_lines = lines.filter(is_valid_utf8("line")).selectExpr(
        "file_key",
        f"floor(line_no / {LINES_PER_BLOCK}) AS block",
        f"shiftleft(1L, int(pmod(line_no, {LINES_PER_BLOCK}))) AS lines",
        "line",
    )
    path_counts = stage(
        _aggregate_path_counts(
            _flatten_json_values(indexed_lines).withColumn("values", lit(1))
        )
    )
    resolved_df = path_counts.dropna(subset=["path", "kind"])
    unresolved_df = path_counts.filter("kind IS NULL")
    if unresolved_df.isEmpty():
        return resolved_df
    from_depth = expr(f"if(path IS NULL, 1, {MAX_EXPLODE_DEPTH}) AS from_depth")
    join_keys = ["file_key", "block"]
    outlier_masks = unresolved_df.groupBy(*join_keys, from_depth).agg(
        bit_or("lines").alias("wanted")
    )
    outliers = indexed_lines.join(outlier_masks, join_keys).filter(
        "lines & wanted != 0"
    )
    outlier_paths = outliers.mapInArrow(
        _flatten_outliers, _PATH_OCCURRENCE_SCHEMA
    ).withColumn("values", lit(1))
    return resolved_df.unionByName(outlier_paths)


def _flatten_json_values(lines: DataFrame) -> DataFrame:
    """Return one row per JSON value with its `path` and `kind`; `kind` is null if unresolved."""
    line = col("line")
    is_object = col("is_object")
    parse_result = struct(
        *alias_columns(
            {"is_object": is_one_object(line), "whole": try_parse_json(line)}
        )
    )
    needs_fallback = when(is_object, isnull("whole")).otherwise(may_exceed_limits(line))
    unresolved_entry = expr("struct(path, string(NULL) AS kind)")
    # Emit the parse result from a generator so it is evaluated once, however often it is used.
    values_df = (
        lines.select("*", inline(array(parse_result)), expr("string(NULL) AS path"))
        .withColumn("inner", when(is_object, col("whole")))
        .withColumn("seen", array_repeat(unresolved_entry, needs_fallback.cast("int")))
    )
    for _ in range(MAX_EXPLODE_DEPTH):
        values_df = _explode_one_level(values_df)
    seen = when(isnull("inner"), col("seen")).otherwise(
        array_append("seen", unresolved_entry)
    )
    return values_df.select("file_key", "block", "lines", inline(seen))


def _explode_one_level(values_df: DataFrame) -> DataFrame:
    """Explode each `inner` value into its children. The first child records the parent in `seen`.

    Leaf values are recorded too, and their rows pass through the remaining levels unchanged.
    """
    kind_sql = """CASE WHEN pos IS NOT NULL THEN if(key IS NULL, 'array', 'object') ELSE decode(
        schema_of_variant(inner), 'STRING', 'string', 'BIGINT', 'integer', 'VOID', 'null',
        'BOOLEAN', 'boolean', 'OBJECT<>', 'object', 'ARRAY<VOID>', 'array', 'number') END"""
    seen_sql = f"""CASE WHEN pos > 0 THEN array() WHEN inner IS NULL THEN seen
        ELSE array_append(seen, struct(path, {kind_sql} AS kind)) END"""
    field_path = concat_ws(".", "path", regexp_replace("key", PATH_SIGN, r"\\$0"))
    path = when(isnotnull("key"), field_path).when(
        isnotnull("pos"), expr("path || '[]'")
    )
    children = values_df.sparkSession.tvf.variant_explode_outer(col("inner").outer())
    child_columns = {"path": path, "inner": col("value"), "seen": expr(seen_sql)}
    return values_df.lateralJoin(children).select(
        "file_key", "block", "lines", *alias_columns(child_columns)
    )


def _aggregate_path_counts(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("file_key", "block", "path", "kind").agg(
        bit_or("lines").alias("lines"), F.sum("values").alias("values")
    )


def _flatten_outliers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    occurrences = (
        # JSON allows escaped lone surrogates, which UTF-8 can't encode.
        (
            row["file_key"],
            row["block"],
            row["lines"],
            path.encode(errors="replace").decode(),
            kind,
        )
        for batch in batches
        for row in batch.to_pylist()
        for path, kind in walk(row["line"], row["from_depth"])
    )
    column_names = [field.split()[0] for field in _PATH_OCCURRENCE_SCHEMA.split(", ")]
    for rows in batched(occurrences, ROWS_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*rows, strict=True))), column_names)


register_module_by_value(__name__)
