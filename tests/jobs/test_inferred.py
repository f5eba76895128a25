"""Check the inferred schema and statistics against a pure-Python reference implementation."""

import json
import re

import pytest

from tests import made_up
from tests.support import rows, run_sql
from vitrine.jobs.inferred import load_inferred
from vitrine.operators.constraints import ConstraintViolation
from vitrine.queries.lines import load_inferred_records

# Synthetic edge cases: name collisions, special characters, mixed types and a non-object line.
EDGE_CASE_LINES = [
    '{"id": 1, "ID": "1", "a.b": 1, "a": {"b": 2.5, "[\\\\": true}, "file_key": 7, "fault": [[1]]}',
    '{"id": -9223372036854775808, "a": {"b": 1}, "mixed": {"x": 1}, "empty": {}, "none": null}',
    '{"a": {}, "mixed": [1], "huge": 9223372036854775808, "fault": [[], null], "id": "", "id": 3}',
    '{"deep": ' + "[" * 12 + "1.0" + "]" * 12 + "}",
    "[1]",
]


def expected_path_stats(path, occurrences):
    """Yield expected statistics for a path and its descendants from (line number, value) pairs."""
    occurrences = [(line, value) for line, value in occurrences if value is not None]
    values = [value for _, value in occurrences]
    types = {type(value) for _, value in occurrences}
    data_type, min_max = "string", (None, None)
    if types == {dict} and any(values):
        data_type = "struct"
        for name in set().union(*values):
            segment = re.sub(r"([.\[\\])", r"\\\1", name)
            children = [(line, value.get(name)) for line, value in occurrences]
            yield from expected_path_stats(
                segment if path is None else f"{path}.{segment}", children
            )
    elif types == {list}:
        data_type = "array"
        yield from expected_path_stats(
            f"{path}[]", [(line, x) for line, value in occurrences for x in value]
        )
    elif types == {bool}:
        data_type = "boolean"
    elif types and types <= {int, float}:
        fits_bigint = types == {int} and -(2**63) <= min(values) and max(values) < 2**63
        data_type, min_max = "bigint" if fits_bigint else "double", (
            min(values),
            max(values),
        )
    if occurrences and path is not None:
        yield path, data_type, len(occurrences), len(dict(occurrences)), *(
            x and float(x) for x in min_max
        )


def read_json_objects(input_dir):
    lines = run_sql(
        "SELECT line FROM landed_lines WHERE file_key LIKE '%.txt'", input_dir
    )
    for line in lines[0].to_pylist():
        try:
            value = json.loads(line, parse_constant=int)
        except ValueError:
            continue
        if isinstance(value, dict):
            yield value


def assert_inferred_stats_match(spark, input_dir):
    expected = sorted(
        expected_path_stats(None, enumerate(read_json_objects(input_dir)))
    )
    assert rows(load_inferred_records(spark, input_dir)) == expected


def test_inferred_stats_match_reference_for_landed_lines(spark, data_dir):
    assert_inferred_stats_match(spark, data_dir)


def test_inference_handles_edge_case_names_and_mixed_types(spark, tmp_path):
    input_dir = made_up.write_tables(
        tmp_path, landed_lines=made_up.lines(EDGE_CASE_LINES)
    )
    assert_inferred_stats_match(spark, input_dir)
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_strict_load_fails_before_any_write(frame, warehouse):
    with pytest.raises(ConstraintViolation, match="not_object"):
        load_inferred(
            frame("landed_lines", made_up.lines(["{}", "[1]"])), warehouse, strict=True
        )
    assert warehouse.tables() == []
