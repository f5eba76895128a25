"""Tests for benchmark decontamination. The benchmark items are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.made_up import edited, generate_text, run_sql
from tests.support import get_executed_plan, rows
from vitrine.llm.decontamination.leaks import LeakRules, find_leaks, split_items
from vitrine.llm.decontamination.wand import InvertedIndex
from vitrine.llm.queries import benchmark_leaks

ITEM_SCHEMA = "item_id bigint, question string, answer string"


@pytest.mark.parametrize("threshold", [0.05, 0.8, 2.0])
def test_wand_retrieval_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(7)
    terms = rng.integers(2**64, size=60, dtype=np.uint64)
    weights = rng.random((60, 500)) ** 6 * (rng.random((60, 500)) < rng.random((60, 1)))
    query_term_mask = rng.random((200, 60)) < 0.15
    term_ids, entry_ids = np.nonzero(weights)
    index = InvertedIndex.build(
        terms[term_ids], entry_ids, weights[term_ids, entry_ids]
    )

    query_ids, term_ids = np.nonzero(query_term_mask)
    positions, posting_lists = index.look_up(terms[term_ids])
    hits = index.retrieve(query_ids[positions], posting_lists, threshold)
    scores = query_term_mask @ weights
    assert sorted(hit[:2] for hit in hits) == list(
        zip(*np.nonzero(scores >= threshold))
    )
    assert np.allclose([hit[2] for hit in hits], [scores[hit[:2]] for hit in hits])


def test_detects_copies_and_ignores_superficial_overlap(table, documents):
    question = generate_text("question", 30)
    answer = generate_text("answer", 10)
    items = [
        (1, question, answer),
        (2, "Which river runs through Quillby?", "The Marl"),
        (3, generate_text("long", 400), None),
        (4, "too", "short"),
    ]
    expected_by_text = {
        f"{generate_text(1, 5_000)} {question} {answer}": [(1, 1.0, 1.0)],
        f"{question.upper().replace(' ', ', ')}?\nAnswer: {answer}.": [(1, 1.0, 1.0)],
        f"{generate_text(2)} {question} {generate_text(3)}": [(1, 1.0, 0.0)],
        "Quiz: which river runs through Quillby? The Marl!": [(2, 1.0, 1.0)],
        f"{generate_text(4)} {generate_text('long', 300)}": [(3, 0.75, None)],
        "Which river runs through Quillby? Nobody knows.": [],
        " ".join(sorted(f"{question} {answer}".split())): [],
        f"{generate_text('question', 12)} {generate_text(5)} {answer}": [],
        "too short": [],
        "": [],
        None: [],
    }
    input_df = documents(expected_by_text).withColumn("leaks", lit("replaced"))
    actual = rows(find_leaks(input_df, table(ITEM_SCHEMA, items)), "doc_id", "leaks")
    assert [[(leak[0], *leak[2:]) for leak in leaks] for _, leaks in actual] == list(
        expected_by_text.values()
    )


def test_detects_edited_item_at_any_offset_in_single_or_multiple_passes(
    table, documents
):
    items_df = table(
        ITEM_SCHEMA, [(n, generate_text(f"item {n}", 40)) for n in range(140)]
    )
    texts = [
        f"{generate_text(n, n)} {edited(generate_text(f'item {n}', 40), n, 3)} end"
        for n in range(140)
    ]
    single_pass_df = find_leaks(documents(texts), items_df)
    assert rows(single_pass_df, "doc_id", "leaks.item_id") == [
        (n, [n]) for n in range(140)
    ]
    assert "Exchange" not in get_executed_plan(single_pass_df)
    multi_pass_df = find_leaks(
        documents(texts), items_df, LeakRules(max_index_words=2_000)
    )
    assert rows(multi_pass_df) == rows(single_pass_df)


def test_detects_contiguous_excerpt_regardless_of_item_coverage(table, documents):
    long_item = generate_text("long", 400).split()
    short_item = generate_text("short", 55).split()
    items_df = table(ITEM_SCHEMA, [(1, " ".join(long_item)), (2, " ".join(short_item))])
    cases = [(long_item[100:290], [1]), (short_item[10:35], [2])]
    cases += [
        (long_item[-7:] + short_item[:7], []),
        (short_item[-7:] + long_item[:7], []),
    ]
    cases += [(long_item[n : n + 13], [1]) for n in range(388)]
    cases += [(long_item[n : n + 12], []) for n in range(389)]
    texts = [
        " ".join(["before"] * (n % 131) + excerpt + ["after"])
        for n, (excerpt, _) in enumerate(cases)
    ]

    actual = [
        leaks
        for _, leaks in rows(find_leaks(documents(texts), items_df), "doc_id", "leaks")
    ]
    assert [[leak[0] for leak in leaks] for leaks in actual] == [
        ids for _, ids in cases
    ]
    assert actual[0][0][1:3] == (1.0, 190 / 400)
    assert all(0 < leak[1] <= 1 for leaks in actual for leak in leaks)


def test_splits_item_after_question_or_before_last_sentence(table):
    texts = ["A. Why? So. Yes.", "One. Two.\nThree.", "Only one.", None]
    assert rows(split_items(table("benchmark", enumerate(texts)))) == [
        (0, "A. Why?", " So. Yes."),
        (1, "One. Two.", "\nThree."),
        (2, "Only one.", ""),
        (3, None, None),
    ]


def test_query_flags_documents_containing_benchmark_items(spark, text_dir):
    normalize_expr = r"regexp_replace(lower(text), '[^\pL\pN]', '', 'g') AS text"
    expected = run_sql(
        f"""SELECT doc_id, EXISTS (
            FROM (SELECT {normalize_expr} FROM benchmark) item
            WHERE length(item.text) > 20 AND contains(document.text, item.text))
        FROM (SELECT doc_id, {normalize_expr} FROM documents) document ORDER BY ALL NULLS FIRST""",
        text_dir,
    )
    assert rows(benchmark_leaks(spark, text_dir), "doc_id", "contaminated") == expected
