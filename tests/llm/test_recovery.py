"""Tests for recovery from task failures and from shuffle output lost with an executor."""

import pytest
from pyspark import TaskContext

from tests.llm.made_up import generate_text
from tests.support import LARGE_DATA_CONF, rows, settings
from vitrine.llm.chat import format_conversations
from vitrine.llm.quality import apply_quality_rules
from vitrine.llm.tables import read_text_table
from vitrine.llm.warc.reader import read_archives
from vitrine.llm.warc.writer import write_archives


def test_retried_tasks_write_each_page_exactly_once(spark, table, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made to fail")

    pages_df = table(
        "pages", [(n, "http://a.example/", generate_text(n)) for n in range(40)]
    )
    write_archives(
        pages_df.mapInArrow(fail_first_attempt, pages_df.schema), str(tmp_path)
    )
    assert rows(read_archives(spark, str(tmp_path)), "page_id") == list(range(40))


@pytest.mark.parametrize(
    "operator, name",
    [(format_conversations, "conversations"), (apply_quality_rules, "documents")],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, supplied_tables, operator, name
):
    with settings(spark, LARGE_DATA_CONF):
        result_df = operator(read_text_table(spark, supplied_tables, name))
        expected = rows(result_df)
        spark_env = spark._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert rows(result_df) == expected
