"""Check that sketch estimates are within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from tests.support import rows, run_sql
from vitrine.analytics import sketches
from vitrine.queries import profiles
from vitrine.queries.equivalent_sql import load_equivalent_sql


def run_exact_query(sql, data_dir):
    return run_sql(sql, data_dir).to_pylist()


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    non_null_values = defaultdict(list)
    for row in run_exact_query(
        "SELECT unitCode, id, hash, docSignature FROM catalog_records", data_dir
    ):
        unit = row.pop("unitCode")
        for name, value in row.items():
            for group in (("unit", unit, name.lower()), ("all", None, name.lower())):
                non_null_values[group] += [] if value is None else [value]

    actual = {
        row[:3]: row[3:] for row in rows(profiles.approx_key_counts(spark, data_dir))
    }
    assert actual.keys() == non_null_values.keys()
    for group, (count, estimate) in actual.items():
        distinct_count = len(set(non_null_values[group]))
        assert count == len(non_null_values[group])
        assert abs(estimate - distinct_count) <= 0.05 * distinct_count


def test_length_quantiles_are_within_rank_error(spark, data_dir):
    lengths = defaultdict(list)
    for row in run_exact_query(load_equivalent_sql("complete_entries"), data_dir):
        if row["field"] in (
            "notes",
            "physicalDescription",
            "name",
            "setName",
            "creditLine",
        ):
            lengths[row["field"]].append(len(row["content"]))

    actual = rows(profiles.approx_text_length_quantiles(spark, data_dir))
    assert len(actual) == 4 * len(lengths)
    for field, permille, count, truncated_count, estimate in actual:
        sorted_lengths = sorted(lengths[field])
        assert (count, truncated_count) == (
            len(sorted_lengths),
            sum(length > 250 for length in sorted_lengths),
        )
        assert estimate in sorted_lengths
        assert (
            bisect_left(sorted_lengths, estimate) <= (permille + 1) / 1000 * count + 1
        )
        assert (
            bisect_right(sorted_lengths, estimate) >= (permille - 1) / 1000 * count - 1
        )


def test_finds_all_frequent_values_and_excludes_rare_values(spark, data_dir):
    counts = defaultdict(Counter)
    for row in run_exact_query(load_equivalent_sql("freetext_entries"), data_dir):
        if row["field"] in ("name", "setName") and row["content"] is not None:
            counts[row["field"]][row["content"]] += 1
    urls_sql = f"SELECT file.url FROM ({load_equivalent_sql('numbered_resources')}) WHERE file.url NOT NULL"
    counts["url"].update(row["url"] for row in run_exact_query(urls_sql, data_dir))

    actual = {
        row[:2]: row[2:]
        for row in rows(profiles.approx_frequent_values(spark, data_dir))
    }
    for field, values in counts.items():
        assert {
            (field, v) for v in values if values[v] >= 0.005 * values.total()
        } <= actual.keys()
    for (field, value), (total, estimate) in actual.items():
        assert total == counts[field].total()
        assert counts[field][value] >= 0.004 * total
        assert abs(estimate - counts[field][value]) <= 0.001 * total


def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = "CASE WHEN id % 200 = 0 THEN 'hot' WHEN id % 260 = 1 THEN 'warm' ELSE string(id) END"
    df = spark.range(260_000).selectExpr(
        "'U' AS unitcode",
        "string(id) AS id",
        f"array(struct({name_expr} AS content)) AS name",
        "array(struct(string(NULL) AS content)) AS setName",
        "array(struct(array(struct(string(id) AS url)) AS resources)) AS media",
    )
    ((_, value, _, count),) = rows(
        sketches.find_frequent_values(df, profiles.HOT_KEY_FRACTION)
    )
    assert value == "hot"
    assert abs(count - 1_300) <= 260
    for estimate in rows(
        sketches.estimate_distinct_counts(df, ["id"]), "distinct_estimate"
    ):
        assert abs(estimate - 260_000) <= 13_000
