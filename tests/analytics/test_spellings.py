"""Check spelling variant groups against a brute-force pairwise comparison."""

import random
import re
import unicodedata
from collections import Counter
from itertools import combinations
from os.path import commonprefix

from tests.made_up import make_catalogue_rows, entries, record, write_tables
from tests.support import rows, run_sql
from vitrine.analytics.grouping import group_spelling_variants
from vitrine.queries.curation import linked_record_groups, maker_spelling_groups


def normalize_spelling(spelling):
    return re.sub(
        r"[ \t\r\n]+", " ", unicodedata.normalize("NFC", spelling).lower()
    ).strip(" ")


def are_linked(left, right):
    if min(len(left), len(right)) < 8:
        return left == right
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left[1:] == right[1:] or left[1:] == right or left == right[1:]


def brute_force_groups(names):
    counts = Counter(name for name in names if name is not None)
    normalized = {spelling: normalize_spelling(spelling) for spelling in counts}
    groups = {spelling: {spelling} for spelling in counts}
    for left, right in combinations(counts, 2):
        if are_linked(normalized[left], normalized[right]):
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return sorted(
        (
            spelling,
            counts[spelling],
            min(group, key=lambda s: (-counts[s], s)),
            len(group),
        )
        for spelling, group in groups.items()
    )


def test_catalogue_name_groups_match_brute_force(spark, data_dir):
    names = run_sql(
        "SELECT unnest(content.freetext.name).content FROM catalog_records", data_dir
    )
    assert rows(maker_spelling_groups(spark, data_dir)) == brute_force_groups(
        names[0].to_pylist()
    )


def test_detects_typo_at_end_of_very_long_name(artifacts):
    prefix = "".join(random.Random(11).choices("abcdefgh", k=30_000))
    names = [f"{prefix}x", f"{prefix}y", f"{prefix}zz"]
    groups_df = group_spelling_variants(
        artifacts([record(1, name=entries("Maker", *names))])
    )
    assert rows(groups_df, "group_size") == [1, 2, 2]


def test_long_chain_forms_one_connected_component_of_spellings_and_records(
    spark, tmp_path
):
    def make_chain_record(n):
        name = entries("Maker", "a" * n + "b" * (300 - n))
        return record(
            n, name=name, id=f"id-{n // 2}", identifier=entries("No", f"{(n + 1) // 2}")
        )

    records = map(make_chain_record, random.Random(14).sample(range(300), 300))
    input_dir = write_tables(tmp_path, catalog_records=make_catalogue_rows(records))
    for query in (maker_spelling_groups, linked_record_groups):
        assert rows(query(spark, input_dir), "group_size") == [300] * 300


def test_groups_match_brute_force_near_length_threshold(artifacts):
    # Synthetic names with intentional misspellings.
    rng = random.Random(8)
    names = ["".join(rng.choices("ab😀", k=rng.randint(7, 9))) for _ in range(600)]
    names += [
        None,
        "",
        " \t",
        "Émile Works",
        "Émile  works\n",
        "Emile Works",
        "ÉMILE WORSK",
    ]
    names += ["ΟΔΟΣ", "οδος", "İzmir", "i̇zmir", "a b", "a b", 'say "hi" \\ there']
    records = [record(n, name=entries("Maker", *names[n::20])) for n in range(20)]
    assert rows(group_spelling_variants(artifacts(records))) == brute_force_groups(
        names
    )
