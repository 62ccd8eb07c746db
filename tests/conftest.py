import os
import tempfile

import pytest

from dialnet.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="dialnet-test-ckpt-")
    session = build_session("local[8]", "dialnet-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": ckpt,
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
