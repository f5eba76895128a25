import pytest

from tests.llm import made_up
from vitrine.llm.tables import TEXT_SCHEMAS


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a text table name (or schema) and tuples."""
    return lambda name_or_schema, rows: spark.createDataFrame(
        made_up.make_arrow_table(TEXT_SCHEMAS.get(name_or_schema, name_or_schema), rows)
    )


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory that builds single-host documents from texts, using list indices as ids."""
    return lambda texts: table(
        "documents", [(n, t, "en", "host") for n, t in enumerate(texts)]
    )


@pytest.fixture(scope="session")
def odd_texts(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def no_texts(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("none"))


@pytest.fixture(params=["supplied_tables", "odd_texts", "no_texts"])
def text_dir(request):
    """Parametrize tests over the supplied, edge-case and empty text table directories."""
    return request.getfixturevalue(request.param)
