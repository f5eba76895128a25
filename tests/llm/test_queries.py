"""Check named queries against their reference SQL on supplied, edge-case and empty tables."""

from collections import Counter

import pytest

from tests.llm.made_up import run_sql
from vitrine.llm import queries


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.quality_verdicts, queries.QUALITY_VERDICTS_SQL),
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.archive_round_trip, queries.ARCHIVE_ROUND_TRIP_SQL),
    ],
    ids=["quality", "near duplicates", "archives"],
)
def test_query_matches_reference_sql(spark, text_dir, query, sql):
    assert Counter(map(tuple, query(spark, text_dir).collect())) == Counter(
        run_sql(sql, text_dir)
    )
