"""Scalability tests for the models: query plan efficiency, data skew and fault tolerance."""

import re
import time

import pytest
from pyspark import TaskContext

from tests import made_up
from tests.made_up import entries, file, picture, record
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    get_executed_plan,
    largest_task_share,
    rows,
    settings,
)
from vitrine.operators import skew
from vitrine.queries.registry import discover_queries

QUERIES = discover_queries()
# Maximum number of shuffles allowed in each query plan.
EXPECTED_SHUFFLES = {
    "norm_main_table": 0,
    "freetext_entries": 0,
    "check_not_null": 0,
    "norm_media_resource": 1,
    "dim_notes": 1,
    "serving_media": 1,
    "artifacts_by_maker_and_type": 1,
    "fact_artifact": 2,
    "serving_items": 5,
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="module")
def skewed_tables(tmp_path_factory):
    """Write skewed input tables.

    One record id, media item, URL and lookup identifier each cover about a third of the rows
    or more.
    """

    def make_skewed_record(i):
        overrides = [{"id": "hot"}, {"media": [picture("hot", file("hot"))]}, {}][i % 3]
        return record(i, lastTimeUpdated=i, hash=str(i // 7), **overrides)

    high_fanout_record = record("wide", name=entries("Maker", "a", "b", "c") * 99)
    records = [*map(make_skewed_record, range(3_000)), high_fanout_record]
    lookups = [
        made_up.make_request(n, "A-1" if n % 3 else f"A-{n}", None)
        for n in range(3_000)
    ]
    return made_up.write_tables(
        tmp_path_factory.mktemp("skewed"),
        catalog_records=made_up.make_catalogue_rows(records),
        lookup_requests=lookups,
    )


@pytest.fixture
def early_salting(monkeypatch):
    """Lower the salting threshold so that hot keys are detected in the small test tables."""
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 40)


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_plans_run_in_jvm_within_shuffle_limit(spark, supplied_tables, name):
    plan = get_executed_plan(QUERIES[name](spark, supplied_tables))
    assert plan.count("Exchange ") <= EXPECTED_SHUFFLES[name]
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|Arrow", plan)
    # Range bounds and salts must be parsed once at planning time, not once per row.
    assert "from_json" not in plan


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("star_main", "notes|resources"),
        ("norm_item_description", "notes|media|label"),
        ("dim_notes", "media|title|setName"),
        ("dim_media", "resources|freetext"),
        ("norm_media_resource", "thumbnail|freetext"),
    ],
)
def test_scans_prune_unused_nested_fields(spark, supplied_tables, name, unread):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        plan = get_executed_plan(QUERIES[name](spark, supplied_tables))
    (read_schema,) = re.findall("ReadSchema: (.*)", plan)
    assert not re.search(unread, read_schema)


@pytest.mark.usefixtures("early_salting")
@pytest.mark.parametrize(
    "name",
    [
        "fact_artifact",
        "serving_descriptions",
        "serving_items",
        "lookup_items",
        "origin_rights_summary",
        "linked_record_groups",
        "record_version_history",
    ],
)
def test_salted_queries_match_equivalent_sql(spark, skewed_tables, name):
    assert_matches_sql(QUERIES[name](spark, skewed_tables), name, skewed_tables)


@pytest.mark.usefixtures("early_salting")
@pytest.mark.parametrize("name", ["dim_notes", "fact_artifact", "linked_record_groups"])
def test_skewed_input_is_balanced_across_tasks(spark, skewed_tables, name):
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        assert (
            largest_task_share(
                QUERIES[name](spark, skewed_tables).filter("main_id >= 0")
            )
            < 0.25
        )


@pytest.mark.parametrize("name", ["norm_media_resource", "fact_artifact"])
def test_keys_are_deterministic_across_task_retries(spark, skewed_tables, name):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made to fail")

    result = QUERIES[name](spark, skewed_tables)
    assert_matches_sql(
        result.mapInArrow(fail_first_attempt, result.schema), name, skewed_tables
    )


@pytest.mark.parametrize(
    "name", ["fact_artifact", "serving_items", "record_version_history"]
)
def test_lost_shuffle_output_is_recomputed_deterministically(
    spark, skewed_tables, name
):
    result = QUERIES[name](spark, skewed_tables)
    result.collect()
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_matches_sql(result, name, skewed_tables)
