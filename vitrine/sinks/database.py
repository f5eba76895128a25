"""JDBC sink for relational database tables with enforced constraints."""

from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Self

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from vitrine.scratch import create_scratch_folder, scratch_scope, stage
from vitrine.session import is_local, run_concurrently

SETTINGS_PREFIX = "spark.vitrine.jdbc."
URL_SETTING = f"{SETTINGS_PREFIX}url"
DEFAULT_CONNECTIONS = 8
ROWS_PER_BATCH = 10_000
MAX_LOAD_ATTEMPTS = 3
SQL_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE PRECISION",
    "timestamp_ntz": "TIMESTAMP",
}


@dataclass(frozen=True)
class DatabaseTable:
    """A table's rows and constraints. The foreign key references the primary key of `parent`."""

    name: str
    rows: DataFrame
    required: Collection[str] = ()
    primary_key: str | None = None
    foreign_key: str | None = None
    parent: str | None = None
    distribution_key: str | None = None
    sort_keys: Sequence[str] = ()


@dataclass(frozen=True)
class Dialect:
    """Database-specific rules for storing long text and comparing string keys.

    Attributes:
        text_type: the widest type for a text column.
        exact_key_type: for databases that ignore trailing spaces in keys, the type of a generated
            column that appends a terminator to a string key and carries its constraint.
        has_layouts: whether tables support distribution and sort keys.
    """

    text_type: str
    exact_key_type: str | None = None
    has_layouts: bool = False

    def create_table(self, table: DatabaseTable) -> str:
        """Build the CREATE TABLE statement, including constraints."""
        types = SQL_TYPES | {"string": self.text_type}
        definitions = [
            f'"{name}" {types[data_type]}'
            + (" NOT NULL" if name in table.required else "")
            for name, data_type in table.rows.dtypes
        ]
        key_columns = {
            name: name for name in (table.primary_key, table.foreign_key) if name
        }
        for name in key_columns:
            if self.exact_key_type and table.rows.schema[name].dataType == StringType():
                key_columns[name] = f"{name}_exact"
                key_expr = f"""CAST("{name}" || '|' AS {self.exact_key_type})"""
                definitions.append(
                    f'"{name}_exact" {self.exact_key_type} GENERATED ALWAYS AS ({key_expr})'
                )
        if table.primary_key:
            definitions.append(f'PRIMARY KEY ("{key_columns[table.primary_key]}")')
        if table.foreign_key:
            column = key_columns[table.foreign_key]
            definitions.append(f'FOREIGN KEY ("{column}") REFERENCES "{table.parent}"')
        statement = f'CREATE TABLE "{table.name}" ({", ".join(definitions)})'
        if self.has_layouts and table.distribution_key:
            statement += f' DISTKEY ("{table.distribution_key}")'
        if self.has_layouts and table.sort_keys:
            statement += f""" SORTKEY ("{'", "'.join(table.sort_keys)}")"""
        return statement


DIALECTS = {
    "postgresql": Dialect("TEXT"),
    "redshift": Dialect("VARCHAR(65535)", has_layouts=True),
    "derby": Dialect("CLOB", exact_key_type="VARCHAR(32672)"),
}


class Database:
    """A JDBC client that reads and writes with at most `connections` connections per table."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = DEFAULT_CONNECTIONS,
    ):
        dialect_name = url.removeprefix("jdbc:").partition(":")[0]
        if dialect_name not in DIALECTS:
            raise ValueError(f"the JDBC URL must name one of {sorted(DIALECTS)}")
        self.spark = spark
        self._url = url
        self._properties = dict(properties or {})
        self._connections = connections
        self._dialect = DIALECTS[dialect_name]

    @classmethod
    def from_session(cls, spark: SparkSession) -> Self:
        """Create a client from the session's `spark.vitrine.jdbc.*` settings.

        Supports `url`, `connections`, and JDBC properties such as `user` and `password`.
        """
        settings = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" not in settings:
            raise ValueError(f"set {URL_SETTING} to the database's JDBC URL")
        url = settings.pop("url")
        connections = settings.pop("connections", DEFAULT_CONNECTIONS)
        return cls(spark, url, settings, int(connections))

    @classmethod
    def embedded(cls, spark: SparkSession) -> Self:
        """Create a scratch Derby database for local development, visible only to its own process."""
        if not is_local(spark):
            raise ValueError(
                f"set {URL_SETTING} to a database that the executors can reach"
            )
        folder = create_scratch_folder(spark, "database").removeprefix("file:")
        spark._jvm.System.setProperty("derby.stream.error.file", f"{folder}/derby.log")
        return cls(spark, f"jdbc:derby:{folder}/catalogue;create=true", connections=1)

    @scratch_scope()
    def reload(self, load_groups: Sequence[Sequence[DatabaseTable]]) -> dict[str, int]:
        """Drop, recreate and load tables, and return the row count of each.

        Tables in a group load concurrently and may reference tables in earlier groups.
        All rows are staged using the full cluster before the database is modified, so the few
        tasks that hold a connection only copy data.
        """

        def stage_table(table: DatabaseTable) -> DatabaseTable:
            return replace(table, rows=stage(table.rows))

        load_groups = [
            run_concurrently(self.spark, stage_table, tables) for tables in load_groups
        ]
        tables = [table for group in load_groups for table in group]
        for table in reversed(tables):
            if self._exists(table.name):
                self._execute(f'DROP TABLE "{table.name}"')
        for table in tables:
            self._execute(self._dialect.create_table(table))
        row_counts = []
        for group in load_groups:
            row_counts += run_concurrently(self.spark, self._fill, group)
        return {
            table.name: count for table, count in zip(tables, row_counts, strict=True)
        }

    def append(self, table: str, df: DataFrame) -> None:
        """Insert rows by column name, with one transaction per task."""
        writer = df.coalesce(self._connections).write
        writer.jdbc(self._url, f'"{table}"', "append", self._options())

    def count(self, table: str) -> int:
        """Return the number of rows in a table."""
        return self._number(f'SELECT COUNT(*) FROM "{table}"')

    def read(self, table: str, split_by: str) -> DataFrame:
        """Read a full table in parallel, range-partitioned on the integer column `split_by`."""
        return self.spark.read.jdbc(
            self._url,
            f'"{table}"',
            column=split_by,
            lowerBound=self._number(f'SELECT MIN("{split_by}") FROM "{table}"'),
            upperBound=self._number(f'SELECT MAX("{split_by}") FROM "{table}"'),
            numPartitions=self._connections,
            properties=self._options(),
        )

    def _fill(self, table: DatabaseTable) -> int:
        """Load the rows into an empty table exactly once, and return the row count.

        If an executor is lost just after a commit, the retried task duplicates rows or violates a
        key constraint. The row count is therefore verified, and a mismatch triggers a full reload.
        """
        expected_count = table.rows.count()
        last_error = None
        for _ in range(MAX_LOAD_ATTEMPTS):
            try:
                self.append(table.name, table.rows)
            except Py4JJavaError as error:
                last_error = error
            if self.count(table.name) == expected_count:
                return expected_count
            self._execute(f'DELETE FROM "{table.name}"')
        raise RuntimeError(
            f"the database did not take the rows of {table.name}"
        ) from last_error

    def _options(self) -> dict[str, str]:
        batch_size = str(ROWS_PER_BATCH)
        defaults = {
            "batchsize": batch_size,
            "fetchsize": batch_size,
            "preferTimestampNTZ": "true",
        }
        return defaults | self._properties

    def _exists(self, table: str) -> bool:
        with self._connection() as connection:
            result = connection.getMetaData().getTables(
                None, connection.getSchema(), table, None
            )
            return result.next()

    def _execute(self, sql: str) -> None:
        with self._connection() as connection:
            connection.createStatement().execute(sql)

    def _number(self, sql: str) -> int:
        """Run a scalar query and return its integer result, or 0 for NULL."""
        with self._connection() as connection:
            result = connection.createStatement().executeQuery(sql)
            result.next()
            return result.getLong(1)

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        """Open a raw JDBC connection for statements that Spark's JDBC source can't execute."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        try:
            yield connection
        finally:
            connection.close()
