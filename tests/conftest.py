"""Fixtures shared by all tests."""

import os
from collections import Counter
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from orderbook import build_session
from tests.builders import write_extracts
from tests.compare import collect_shuffle_stats
from tests.messy import generate_messy_tables
from tests.running import LARGE_TABLE_CONF, AQE_DISABLED_CONF, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with daylight saving time, which must not affect results.
        "spark.sql.session.timeZone": "Europe/Paris",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def extracts(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes rows, keyed by table name, to a new directory. Omitted tables are empty."""
    return lambda **tables: write_extracts(
        tmp_path_factory.mktemp("extracts"), **tables
    )


@pytest.fixture(scope="session")
def messy(extracts: Callable[..., str]) -> str:
    return extracts(**generate_messy_tables(seed=1))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with configured(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture
def shuffled_values(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[Counter]:
    """Count shuffled values per column across a job's staging and output writes, using the large-table config."""
    counts = Counter()
    original_write = DataFrameWriter.parquet

    def count_and_write(writer: DataFrameWriter, path: str) -> None:
        for _, columns, n_rows in collect_shuffle_stats(writer._df):
            counts.update(dict.fromkeys(columns, n_rows))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    with configured(spark, LARGE_TABLE_CONF | AQE_DISABLED_CONF):
        yield counts
