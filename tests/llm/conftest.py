import duckdb
import pyarrow.parquet as pq
import pytest

from signalframe.llm.tables import SCHEMAS
from signalframe.session import default_options
from signalframe.sources.tables import table_path


@pytest.fixture(scope="session")
def corpus_dir(market_dir):
    """Directory of the text tables, which are stored alongside the sample market data."""
    return market_dir


@pytest.fixture(scope="session")
def sample_texts(corpus_dir):
    table = pq.read_table(table_path(corpus_dir, "documents"))
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def corpus_duck(corpus_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.from_arrow(pq.read_table(table_path(corpus_dir, name))).create(
                name
            )
        yield connection


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins so that query plans match those for large tables."""
    with default_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
