import os
from pathlib import Path

import pytest

from kickstand.operators import timeline
from kickstand.session import local_session
from tests.awkward_data import write_edge_case_warehouse
from tests.harness import recording_writes, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "4",
        # This time zone has a DST gap within the test date range. Results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Australia/Sydney",
        # Test jobs are too short to benefit from large memory pages or the optimizing JIT compiler.
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = local_session(memory="6g", settings=settings)
    session.sparkContext.setLogLevel("OFF")
    with recording_writes():
        yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample warehouses sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_warehouse(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def sliced(monkeypatch):
    """Make timelines sample every row, so skewed keys are split even in small test inputs."""
    monkeypatch.setattr(timeline, "CANDIDATE_SHARE", 1)


@pytest.fixture
def no_broadcasts(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
