"""Fixtures shared by all tests."""

import os

import pytest
from pyarrow import parquet

from quern.runtime import build_session
from quern.sources.tables import from_records
from tests.helpers import JobRunner

SHORT_LIVED_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def get_sample_dir(name):
    """Return the path of a sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session with AQE coalescing disabled, so tiny tables span several partitions.

    The session time zone observes daylight saving time, which must not affect any result.
    """
    settings = {
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": SHORT_LIVED_JVM_OPTIONS,
        "spark.broadcast.blockSize": "256k",
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.sql.ui.explainMode": "simple",
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("quern-tests", "local[*]", **settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory of the medium-sized sample dataset."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    """Return the directory of the smallest sample dataset."""
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def write_tables(spark, tmp_path_factory):
    """Provide a function that writes ``name=(rows, schema)`` tables and returns their directory."""

    def write(**tables):
        output_dir = tmp_path_factory.mktemp("tables")
        for name, (rows, schema) in tables.items():
            table = from_records(spark, rows, schema).toArrow()
            # Column statistics exclude NaN, so DuckDB would wrongly assume there are no NaN values.
            parquet.write_table(
                table, output_dir / f"{name}.parquet", write_statistics=False
            )
        return str(output_dir)

    return write


@pytest.fixture(scope="session")
def run_jobs(spark, tmp_path_factory):
    """Provide a function that runs jobs on a data directory and returns the ``JobRunner``."""
    return lambda input_dir, jobs: JobRunner(
        spark, input_dir, tmp_path_factory.mktemp("output"), jobs
    )
