import os
from pathlib import Path

import pytest

from learnspark.session import build_session
from tests.awkward import EDGE_CASE_TABLES
from tests.support import write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The suite runs thousands of tiny queries, which do not benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a large UTC offset to catch results that wrongly depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return the directory containing the generated business tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_sample():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def large_sample():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Write the edge-case tables and return their directory."""
    return write_source(tmp_path_factory.mktemp("awkward"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    """Return a directory in which every table exists but has no rows."""
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def source(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
