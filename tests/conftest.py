import os
import tempfile

import pytest

from studyload.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_root(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="studyload-test-ckpt-"))
    yield session


@pytest.fixture
def workdir():
    return tempfile.mkdtemp(prefix="studyload-test-")
