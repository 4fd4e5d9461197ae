import contextlib
import os
from collections.abc import Iterator

import pytest
from pyspark import cloudpickle
from pyspark.sql import SparkSession

import tests
from keystrand.operators.skew import MIN_SLICE_ROWS_SETTING
from keystrand.session import get_session, overriding
from tests.odd_tables import write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.ui.showConsoleProgress": "false",
        # Test queries are short, so the optimising JIT compiler and call-site capture are not worth their overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Results must not depend on the time zone, so run the tests in one far from UTC.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Start Spark outside the repository so that its Python workers cannot import from it, as on a cluster.
    cloudpickle.register_pickle_by_value(tests)
    with contextlib.chdir(folder):
        session = get_session("keystrand tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key threshold and Arrow batch size so that small inputs exercise the large-input code paths."""
    with overriding(
        spark,
        {MIN_SLICE_ROWS_SETTING: 2, "spark.sql.execution.arrow.maxRecordsPerBatch": 7},
    ):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.01")
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory, spark: SparkSession) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory, spark: SparkSession) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over sample tables, edge-case tables (with ``tiny_slices``) and empty tables."""
    if request.param == "odd":
        request.getfixturevalue("tiny_slices")
    return request.getfixturevalue(f"{request.param}_dir")
