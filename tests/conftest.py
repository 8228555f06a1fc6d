import os

import pytest

from postpulse.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session(app_name="postpulse-tests", master="local[*]", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
