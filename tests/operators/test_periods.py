import random
from itertools import groupby, zip_longest
from operator import itemgetter

import pyarrow as pa
import pytest

from tests.support import rows
from vitrine.operators.periods import point_in_time_join, build_validity_periods
from vitrine.scratch import stage


def build_reference_periods(events):
    for _, history in groupby(sorted(events), itemgetter(0)):
        changes = [next(run) for _, run in groupby(history, itemgetter(2))]
        for version, (change, next_change) in enumerate(
            zip_longest(changes, changes[1:]), start=1
        ):
            yield (*change, version, next_change and next_change[1])


@pytest.mark.parametrize("change_rate", [0.001, 0.5], ids=["long runs", "short runs"])
def test_validity_periods_match_reference_when_hot_key_spans_ranges(spark, change_rate):
    rng = random.Random(4)
    events, value = [], None
    for timestamp in range(12_000):
        if rng.random() < change_rate:
            value = rng.choice(["a", "b", None])
        events.append(
            (rng.choice(["k500", f"k{rng.randrange(1_000)}"]), timestamp, value)
        )
    table = pa.table(list(zip(*events, strict=True)), ["key", "time", "value"])

    result = build_validity_periods(
        stage(spark.createDataFrame(table)), "key", "time", "value"
    )
    assert rows(result) == list(build_reference_periods(events))


def test_point_in_time_join_matches_timestamps_to_containing_periods(spark):
    bounds = [-(2**60), -300, -16, -1, 0, 1, 15, 16, 17, 255, 256, 10**6, 2**60]
    periods = [("k", start, end) for start in bounds for end in bounds if start < end]
    events = [("k", bound + delta) for bound in bounds[1:-1] for delta in (-1, 0)] + [
        ("other", 0)
    ]
    result = point_in_time_join(
        spark.createDataFrame(events, "key string, moment bigint"),
        spark.createDataFrame(
            periods, "key string, valid_from bigint, valid_to bigint"
        ),
        ["key"],
    )
    expected = [
        (ts, a, b) for _, ts in events[:-1] for _, a, b in periods if a <= ts < b
    ]
    assert rows(result, "moment", "valid_from", "valid_to") == sorted(expected)
