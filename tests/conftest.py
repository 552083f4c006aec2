import os
import tempfile

import pytest

from shelfwise.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwise-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
