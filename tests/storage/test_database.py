import pytest
from py4j.protocol import Py4JJavaError

from tests.made_up import record
from tests.support import rows, settings
from vitrine.sinks.database import DIALECTS, URL_SETTING, Database, DatabaseTable


@pytest.fixture(scope="module")
def database(spark):
    return Database.embedded(spark)


@pytest.fixture
def family(spark):
    parent_df = spark.sql("VALUES ('a'), ('a ') AS t(key)")
    child_df = spark.sql("VALUES (1L, 'a ', 'x'), (2L, NULL, 'y') AS t(n, key, text)")
    return [
        [DatabaseTable("parent", parent_df, ["key"], primary_key="key")],
        [
            DatabaseTable(
                "child",
                child_df,
                ["n", "text"],
                "n",
                foreign_key="key",
                parent="parent",
            )
        ],
    ]


def test_reload_is_idempotent(database, family):
    assert (
        database.reload(family) == database.reload(family) == {"parent": 2, "child": 2}
    )
    child_df = database.read("child", split_by="n")
    assert rows(child_df, "n", "key", "text") == [(1, "a ", "x"), (2, None, "y")]


@pytest.mark.parametrize(
    "row",
    ["1L, 'a', 'x'", "3L, 'a  ', 'x'", "3L, 'a', string(NULL)"],
    ids=["repeat", "orphan", "null"],
)
def test_database_enforces_constraints(spark, database, family, row):
    database.reload(family)
    with pytest.raises(Py4JJavaError):
        database.append("child", spark.sql(f"VALUES ({row}) AS t(n, key, text)"))
    assert database.count("child") == 2


def test_reload_recovers_from_duplicates_caused_by_task_retry(
    spark, database, monkeypatch
):
    original_append = database.append

    def append_twice(table, df):
        monkeypatch.undo()
        original_append(table, df.union(df))

    monkeypatch.setattr(database, "append", append_twice)
    database.reload([[DatabaseTable("keyless", spark.range(3))]])
    assert rows(database.read("keyless", split_by="id"), "id") == [0, 1, 2]


def test_postgresql_ddl_uses_text_for_string_keys(family):
    assert DIALECTS["postgresql"].create_table(family[1][0]) == (
        'CREATE TABLE "child" ("n" BIGINT NOT NULL, "key" TEXT, "text" TEXT NOT NULL, '
        'PRIMARY KEY ("n"), FOREIGN KEY ("key") REFERENCES "parent")'
    )


def test_from_session_rejects_missing_or_unsupported_jdbc_url(spark):
    with pytest.raises(ValueError, match=URL_SETTING):
        Database.from_session(spark)
    with settings(spark, {URL_SETTING: "jdbc:other:x"}), pytest.raises(
        ValueError, match="one of"
    ):
        Database.from_session(spark)
