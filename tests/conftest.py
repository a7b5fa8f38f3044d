import os

import pytest

from menuscope.session import build_session

# Folder holding sf0.001, sf0.01, sf0.1 and odd; required, no default.
TEST_DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(TEST_DATA_DIR, name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("menuscope-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "4"})
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
