"""Shared fixtures for the Spark session and source directories."""

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from landfall.session import build_session
from tests.odd_rows import make_edge_case_tables
from tests.quarter import QuarterSources
from tests.support import write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            # Test queries are too short to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.driver.memory": "3g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(temp_dir / "shared"))
    return session


@pytest.fixture(scope="session")
def generated_sources() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def odd_sources(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_sources(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def quarter(tmp_path) -> QuarterSources:
    return QuarterSources(tmp_path)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def answer(spark, tmp_path_factory) -> Callable[..., DataFrame]:
    """Return a function that runs a job, with optional parameters, on only the given source rows."""

    def run_job(job: Callable, parameters: dict | None = None, **tables) -> DataFrame:
        sources = write_sources(tmp_path_factory.mktemp("sources"), **tables)
        return job(spark, sources, **parameters or {})

    return run_job
