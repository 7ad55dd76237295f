import os

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import write_edge_case_tables
from tests.compare import connect_duckdb


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Temporary directory of small tables that cover edge cases."""
    directory = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(directory)
    return directory


@pytest.fixture(scope="session")
def sample_root():
    """Root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def market_dir(sample_root):
    """Directory of realistic sample tables. Set ``TEST_DATA_SCALE`` to a larger scale factor for a longer run."""
    return os.path.join(sample_root, os.environ.get("TEST_DATA_SCALE", "sf0.001"))


@pytest.fixture(scope="session", params=["awkward_dir", "market_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def duck(data_dir):
    with connect_duckdb(data_dir) as connection:
        yield connection
