import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from gdreg.session import local_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="gdreg-tests-", dir="/tmp")
    session = local_session(4, "gdreg-tests", checkpoint_dir=f"{scratch}/checkpoint")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf01(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="gdreg-case-", dir="/tmp")
