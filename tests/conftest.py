import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

from riskloom.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SF_SMALL = os.path.join(DATA_ROOT, "sf0.001")
SF_MEDIUM = os.path.join(DATA_ROOT, "sf0.01")
ODD = os.path.join(DATA_ROOT, "odd")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "riskloom-tests", shuffle_partitions=4)
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
