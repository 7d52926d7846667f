import os

import pytest

from feedledger.operators.groups import HOT_GROUP_SETTING
from feedledger.session import build_session, session_settings
from tests.awkward import generate_edge_case_tables
from tests.support import Store, write_tables

# AQE would coalesce the tiny range partitions of a test into one, leaving cross-partition carry-over untested.
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # On tables this small, the optimising JIT compiler (C2) costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone far from UTC with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward():
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture
def all_groups_hot(spark):
    """Force every group through the code path for hot (skewed) groups."""
    with session_settings(spark, {**NO_COALESCE_SETTINGS, HOT_GROUP_SETTING: 0}):
        yield


@pytest.fixture(
    params=[0, 6, 10**6], ids=["all groups hot", "some groups hot", "no group hot"]
)
def any_group_limit(spark, request):
    with session_settings(
        spark, {**NO_COALESCE_SETTINGS, HOT_GROUP_SETTING: request.param}
    ):
        yield


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path)
