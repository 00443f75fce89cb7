import os
from pathlib import Path

import pytest

from earshot.operators.joins import BROADCAST_LIMIT_SETTING
from earshot.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "2",
            "spark.ui.showConsoleProgress": "false",
            # Use a large, fractional-hour UTC offset to expose any dependence on local time.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the folder containing the sample data for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def nothing_broadcast(spark):
    """Disable broadcast joins by setting both size thresholds to -1."""
    thresholds = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, thresholds):
        yield


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request):
    """Run a test once with broadcast joins and once without."""
    if request.param == "shuffle":
        request.getfixturevalue("nothing_broadcast")
