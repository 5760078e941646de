import os
import tempfile

import pytest

from zonegap.session import OUTPUT_CONF, build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8, app="zonegap-tests")
    session.conf.set(OUTPUT_CONF, tempfile.mkdtemp(prefix="zonegap-test-out-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")
