import os

import pytest

from patronage.operators.joins import BROADCAST_BYTES_SETTING
from patronage.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import spark_settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # DST skipped midnight in this zone on 2017-10-15, which exposes any use of the session time zone.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Dataset with 100 training cards."""
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Dataset with 1,000 training cards, enough to train the models."""
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Dataset with 10,000 training cards, enough for stable holdout errors."""
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def output_for(tmp_path_factory):
    """Map each name to one output directory, so that tests reuse stages completed by earlier tests."""
    root = tmp_path_factory.mktemp("outputs")
    return lambda name: str(root / os.path.basename(name))


@pytest.fixture
def no_broadcast(spark):
    """Disable broadcast joins so that lookups use a shuffle join, as they would at scale."""
    with spark_settings(
        spark,
        {BROADCAST_BYTES_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles span multiple partitions, as large ones do."""
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
