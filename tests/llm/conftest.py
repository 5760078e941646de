import tempfile

import pytest

from zonegap.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app="corpus-tests")
    session.conf.set("spark.zonegap.outputDir", tempfile.mkdtemp(prefix="corpus-test-out-"))
    return session
