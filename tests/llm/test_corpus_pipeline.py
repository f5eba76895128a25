"""Tests for the corpus pipeline. The documents and the email address are synthetic."""

import corpus_pipeline
from pyspark.sql.functions import lit

from tests.llm.made_up import edited, generate_text, write_tables
from tests.support import rows
from vitrine.llm.bpe import BytePairTokenizer
from vitrine.scratch import stage


def test_each_stage_processes_previous_stage_output(spark, documents, tmp_path):
    benchmark_item = generate_text("item", 30)
    bodies = [
        generate_text(0),
        "too short",
        generate_text(2, 200),
        edited(generate_text(2, 200), 1, 2),
        f"{generate_text(4)} {benchmark_item}",
        f"{generate_text(5)} kit@example.org",
        generate_text(0),
    ]
    data_dir = write_tables(tmp_path, benchmark=[(1, benchmark_item)])
    conflicting_cols = dict.fromkeys(
        ["kept", "leaks", "row", "coded", "clean_text"], lit("own")
    )
    docs_df = input_df = documents(
        [f"{body}\nShare this page" for body in bodies]
    ).withColumns(conflicting_cols)

    ids_by_stage = []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(transform(spark, docs_df, data_dir))
        ids_by_stage.append(
            rows(docs_df.filter("n_chars = length(text) AND kept = 'own'"), "doc_id")
        )
        assert docs_df.dtypes == input_df.dtypes
    assert ids_by_stage == [[0, 2, 3, 4, 5, 6], [0, 2, 4, 5], [0, 2, 5], [0, 2, 5]]

    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    decoded_df = encoded_df.select(
        "doc_id", BytePairTokenizer(spark).decode("token_ids")
    )
    assert rows(decoded_df) == [
        (0, generate_text(0)),
        (2, generate_text(2, 200)),
        (5, f"{generate_text(5)} [EMAIL]"),
    ]


def test_pipeline_handles_edge_case_rows(spark, odd_texts):
    actual = rows(corpus_pipeline.run(spark, odd_texts), "doc_id", "decodes_exactly")
    assert actual == [(doc_id, True) for doc_id in (None, 1, 3, 3, 10)]


def test_empty_input_produces_empty_output(spark, no_texts):
    assert rows(corpus_pipeline.run(spark, no_texts)) == []
