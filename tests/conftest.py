from __future__ import annotations

import os

import pytest

from statmirror.operators.skew import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from statmirror.session import build_session, changed_settings
from tests import awkward_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Timestamps are UTC in any session. This zone has a DST gap within the test date range.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables.build())


@pytest.fixture(scope="session", params=["sample_tables", "awkward"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark):
    """Force every operator to use its code path for large, skewed data."""
    overrides = {
        BROADCAST_BYTES_SETTING: "-1",
        HOT_KEY_ROWS_SETTING: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with changed_settings(spark, overrides):
        yield
