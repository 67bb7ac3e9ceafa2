import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(__file__)))


@pytest.fixture(scope="session")
def spark():
    from quayside.session import build_session
    session = build_session("local[4]", app_name="quayside-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quayside-tests-"))
    yield session
    session.stop()


@pytest.fixture()
def ws(spark):
    from quayside.plans.workspace import Workspace
    return Workspace.fresh(spark, "test")
