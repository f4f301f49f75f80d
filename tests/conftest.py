import os
import tempfile

import pytest

from berthwatch.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "berthwatch-tests", master="local[*]",
        extra={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"})
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
