from pyspark.sql.functions import lit

from tests.llm.made_up import edited, generate_text, run_sql, write_tables
from tests.support import LARGE_DATA_CONF, get_executed_plan, rows, settings
from vitrine.llm import queries
from vitrine.llm.quality import TEXT_METRICS, QualityRules, apply_quality_rules

RULES = QualityRules(max_line_documents=3)


def test_computes_expected_text_metrics(documents):
    text = "a b c a b c #é|\n \nx y\n \nx y"
    result_df = apply_quality_rules(documents([text, None, ""]))
    assert rows(result_df, *TEXT_METRICS, "base_failed", "kept", "clean_text") == [
        (0, 0, 0, 0, 0, True, False, ""),
        (0, 0, 0, 0, 0, True, False, ""),
        (11, 13, 2, 1, 6, True, False, text),
    ]


def test_removes_boilerplate_line_only_from_host_that_repeats_it(table):
    footers = ["Page 1 of 9", "PAGE 22  of 9 ", "page 3\tof 10", "Page 4 of 9"]
    over_limit_rows = [
        (n, f"{generate_text(n)}\n\n{footers[n]}\nend {generate_text(n, 1)}", "", "a")
        for n in range(4)
    ]
    at_limit_rows = [
        (n, f"{generate_text(n)}\nPage 1 of 9", "", "b") for n in range(4, 7)
    ]
    result_df = apply_quality_rules(
        table("documents", over_limit_rows + at_limit_rows), RULES
    )
    assert rows(result_df, "doc_id", "clean_text", "n_removed_lines", "kept") == [
        *(
            (n, f"{generate_text(n)}\n\nend {generate_text(n, 1)}", 1, True)
            for n in range(4)
        ),
        *((n, text, 0, True) for n, text, *_ in at_limit_rows),
    ]


def test_rejects_documents_that_are_mostly_boilerplate(documents):
    notice = generate_text("notice", 60)
    texts = [
        f"{notice}\n{generate_text(n, count)}"
        for n, count in enumerate([5, 39, 41, 300])
    ]
    result_df = apply_quality_rules(documents(texts), RULES)
    assert rows(
        result_df.filter("depleted AND NOT kept AND NOT base_failed"), "doc_id"
    ) == [0, 1]
    assert rows(result_df.filter("kept"), "doc_id") == [2, 3]


def test_line_frequency_ignores_duplicate_documents_and_in_document_repeats(documents):
    texts = [generate_text(0)] * 10 + [generate_text(1) + "\nchorus line" * 10]
    result_df = apply_quality_rules(documents(texts), RULES)
    assert rows(result_df, "n_removed_lines", "kept") == [(0, True)] * 11


def test_line_removal_also_requires_exceeding_max_line_share(documents):
    texts = [
        generate_text(n) + "\nrare" * (n < 4) + "\ncommon" * (n < 11) for n in range(20)
    ]
    rules = QualityRules(max_line_documents=3, max_line_share=0.5)
    first_doc_df = apply_quality_rules(documents(texts), rules).filter("doc_id = 0")
    assert rows(first_doc_df, "clean_text") == [f"{generate_text(0)}\nrare"]


def test_removes_boilerplate_passage_and_keeps_near_duplicates_for_any_host_size(
    spark, tmp_path
):
    # The passage, the article and its edits are synthetic.
    passage, article = (
        "\n".join(generate_text(f"{prefix}{n}", 30) for n in range(8))
        for prefix in "pa"
    )
    injected_texts = [f"{passage}\n{generate_text(n, 10)}" for n in range(6)]
    injected_texts += [
        article.replace(word, "edited", 1) for word in article.split()[:6]
    ]
    texts = [(text, host) for host in ("small", "hot") for text in injected_texts]
    texts += [(generate_text(f"unrelated {n}", 8), "hot") for n in range(7_000)]
    input_rows = [(n, text, "en", host) for n, (text, host) in enumerate(texts)]
    data_dir = write_tables(tmp_path, documents=input_rows)

    actual = rows(queries.quality_verdicts(spark, data_dir))
    expected_per_host = [(False, True, 8)] * 6 + [(True, False, 0)] * 6
    assert [row[-3:] for row in actual[:24]] == expected_per_host * 2
    assert actual == sorted(run_sql(queries.QUALITY_VERDICTS_SQL, data_dir))


def test_removes_only_host_footer_from_near_duplicate_cluster(documents):
    # The edits are synthetic.
    def make_variant(seed):
        return "\n".join(
            edited(generate_text(n, 30), seed, 2 * (n == seed % 8)) for n in range(8)
        )

    bodies = [
        *map(make_variant, range(40)),
        *(generate_text(f"other {n}", 200) for n in range(5)),
    ]
    result_df = apply_quality_rules(
        documents(f"{body}\nAll rights reserved." for body in bodies)
    )
    assert rows(result_df.filter("kept"), "doc_id", "clean_text") == list(
        enumerate(bodies)
    )


def test_preserves_extra_columns_and_overwrites_existing_output_columns(documents):
    extra_cols = dict.fromkeys(
        ["row", "text_hash", "removed", "a.b", "KEPT", "n_words"], lit("own")
    )
    result = (
        apply_quality_rules(documents([generate_text(0)]).withColumns(extra_cols))
        .first()
        .asDict()
    )
    assert [result[name] for name in ("row", "text_hash", "removed", "a.b")] == [
        "own"
    ] * 4
    assert (result["kept"], result["n_words"]) == (True, 80) and "KEPT" not in result


def test_query_computes_metrics_once_and_does_not_shuffle_text(spark, supplied_tables):
    with settings(spark, LARGE_DATA_CONF):
        plan = get_executed_plan(queries.quality_verdicts(spark, supplied_tables))
    plan_above_udf, _, plan_below_udf = plan.partition("ArrowEvalPython")
    assert "ArrowEvalPython" not in plan_below_udf
    assert " text#" not in plan_above_udf.partition("Exchange")[0]
