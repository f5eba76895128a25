import os
from pathlib import Path

import pytest

from tests import made_up
from vitrine.plans.artifacts import to_artifacts
from vitrine.session import build_session
from vitrine.sinks.warehouse import Warehouse

# A pre-sized heap and enough cache for generated code speed up the thousands of short jobs.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xms3g -Xmn1g -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m"
    " -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # A large UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    # maxFailures=2 allows a failed task to be retried, as it would be on a cluster.
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def frame(spark, tmp_path_factory):
    """Return a factory that builds a Parquet-backed DataFrame from an input table name and rows."""

    def make_df(table, rows):
        path = tmp_path_factory.mktemp("frame") / f"{table}.parquet"
        made_up.write_table(path, table, rows)
        return spark.read.parquet(str(path))

    return make_df


@pytest.fixture(scope="session")
def catalogue(frame):
    """Return a factory that builds a single-file catalogue DataFrame from records."""
    return lambda records: frame(
        "catalog_records", made_up.make_catalogue_rows(records)
    )


@pytest.fixture(scope="session")
def artifacts(catalogue):
    """Return a factory that builds an artifacts DataFrame from records."""
    return lambda records: to_artifacts(catalogue(records))


@pytest.fixture(scope="session")
def supplied_tables():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def dirty_tables(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("dirty"), **made_up.generate_dirty_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["supplied", "dirty", "empty"])
def data_dir(request):
    """Parametrize tests over the supplied, dirty and empty input table directories."""
    return request.getfixturevalue(f"{request.param}_tables")
