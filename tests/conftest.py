"""Shared pytest fixtures for the Spark session and sample data."""

import os
from contextlib import chdir
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import SCHEMAS, write_tables

# Spark's fixed overhead dominates on small test tables. These settings do not affect query plans.
SHORT_QUERY_SPARK_CONF = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=SHORT_QUERY_SPARK_CONF)
    )
    # Start Spark in a temp directory so Python workers cannot import the package, as on a
    # cluster where it is not installed.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_data():
    return sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def sample_data():
    return sample_data_path("sf0.01")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def result_of(spark, tmp_path_factory):
    """Run a job on the given tables and return sorted tuples, with doubles rounded to six decimals."""

    def run_job(job, *args, **tables):
        data_dir = write_tables(
            tmp_path_factory.mktemp("data"), **dict.fromkeys(SCHEMAS, []) | tables
        )
        rows = [
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in job(spark, data_dir, *args).collect()
        ]
        return sorted(rows, key=lambda row: [(value is None, value) for value in row])

    return run_job
