import os
from pathlib import Path

import pytest

from skyledger.model import gold
from skyledger.session import build_session
from skyledger.sources.warehouse import Warehouse
from tests.helpers import settings
from tests.odd_inputs import write_edge_case_inputs


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving time to expose results that depend on the session time zone.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_inputs(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_inputs(tmp_path_factory, small_inputs) -> str:
    input_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_inputs(input_dir, Path(small_inputs))
    return str(input_dir)


@pytest.fixture(scope="session")
def empty_inputs(tmp_path_factory, small_inputs) -> str:
    input_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_inputs(input_dir, Path(small_inputs), size=0)
    return str(input_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse.under(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def star(warehouse) -> Warehouse:
    """Return a warehouse with empty dimension tables so that fact tables can be loaded."""
    warehouse.create_layers(tables=gold.DIMENSIONS)
    return warehouse


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small test datasets still span multiple partitions."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
