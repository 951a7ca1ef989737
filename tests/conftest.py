import os
import tempfile

import pytest

from emberwise.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="emberwise-tests-")
    s = build_session("local[4]", shuffle_partitions=4, checkpoint_dir=f"{scratch}/checkpoints",
                      extra={"spark.local.dir": scratch})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")
