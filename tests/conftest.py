import os
import tempfile

import pytest

from tillsight.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("tillsight-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillsight-tests-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A new, empty folder for one test's written tables."""
    return tempfile.mkdtemp(prefix="tillsight-test-")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
