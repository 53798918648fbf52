import os
import sys
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from scorebook.session import build_session
from tests.support.odd_tables import write_edge_case_tables

# The tests run thousands of tiny jobs, for which the optimising JIT compiler costs more than it saves.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{_FAST_STARTUP_JVM_OPTIONS} -Dderby.stream.error.file={tmp_dir}/derby.log",
        "spark.sql.warehouse.dir": f"{tmp_dir}/warehouse",
        "spark.ui.showConsoleProgress": "false",
        # Tune buffers and caches for tiny jobs.
        "spark.broadcast.blockSize": "256k",
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        # Use a zone far from UTC and with daylight saving to expose any dependence on the time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small synthetic tables with nulls, duplicates, ties and skewed keys, and return their directory."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session", params=["sample", "odd"])
def data_dir(request: pytest.FixtureRequest, data_root: Path, odd_dir: str) -> str:
    return odd_dir if request.param == "odd" else str(data_root / "sf0.01")


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
