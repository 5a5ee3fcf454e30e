"""Shared fixtures for the Spark session and input data directories."""

import os
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from railgauge.session import build_session
from railgauge.sources.warehouse import Warehouse
from tests import awkward
from tests.support import INPUT_TABLES, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # On tiny tables the optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Expose any dependence on the session time zone by using one with a half-hour offset and its own DST rules.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def checked_intermediate_plans():
    """Assert that no checkpoint or Parquet write uses a Cartesian product, nested loop join or row-wise Python UDF."""
    original_checkpoint = DataFrame.checkpoint
    original_parquet = DataFrameWriter.parquet

    def check_plan(df):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame,
            "checkpoint",
            lambda df: check_plan(df) or original_checkpoint(df),
        )
        patch.setattr(
            DataFrameWriter,
            "parquet",
            lambda writer, path: check_plan(writer._df)
            or original_parquet(writer, path),
        )
        yield


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward.generate_tables().items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in INPUT_TABLES:
        write_table(data_dir / f"{name}.parquet", name, [])
    return str(data_dir)
