import os

import pytest

from mostrador import build_session
from mostrador.session import ROWS_PER_TASK
from tests import odd_shop
from tests.helpers import settings, write_tables

# The suite runs thousands of tiny jobs, which finish faster with the optimising (C2) JIT compiler disabled.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
)


def pytest_addoption(parser):
    parser.addoption(
        "--shop",
        help="run the whole-shop tests on this folder of TEST_DATA_DIR, not on the odd shop",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the session time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "America/Santiago",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_shop.tables())


@pytest.fixture(scope="session")
def shop_dir(request, odd_dir):
    """Return the dataset used to compare full results against a SQL or pure Python reference implementation."""
    dataset_name = request.config.getoption("--shop")
    return (
        os.path.join(os.environ["TEST_DATA_DIR"], dataset_name)
        if dataset_name
        else odd_dir
    )


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def make_shop(tmp_path):
    """Return a factory that writes a shop with the given rows, leaving all other tables empty."""
    return lambda **tables: write_tables(
        tmp_path / "shop", **dict.fromkeys(odd_shop.TABLE_NAMES, ()) | tables
    )


@pytest.fixture
def small_tasks(spark):
    """Lower the rows-per-task threshold so that hot keys are split even in small test datasets."""
    with settings(
        spark,
        {ROWS_PER_TASK: "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        yield
