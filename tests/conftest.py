import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from eventmere.schemas import DATASETS
from eventmere.session import build_session, default_settings
from tests.odd_rows import build_edge_case_datasets
from tests.support import NO_BROADCAST_CONF, write_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session whose time zone (half-hour offset, with DST) must not affect any result."""
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.driver.extraJavaOptions": "-Xmn512m",
        "spark.driver.memory": "3g",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the root directory containing the test data for every scale."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory of edge-case rows, with each dataset split across three files."""
    data_dir = tmp_path_factory.mktemp("odd")
    for dataset, rows in build_edge_case_datasets().items():
        for file_index in range(3):
            write_rows(data_dir / f"{dataset}.parquet", dataset, rows[file_index::3])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory in which every dataset is empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    for dataset in DATASETS:
        write_rows(data_dir / f"{dataset}.parquet", dataset, [])
    return str(data_dir)


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins so that every lookup uses the large-table code path."""
    with default_settings(spark, NO_BROADCAST_CONF):
        yield
