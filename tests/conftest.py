import os
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from spikewatch.session import build_session

    session = build_session(
        app_name="spikewatch-tests",
        master="local[8]",
        shuffle_partitions=8,
        conf={"spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return f"{DATA_DIR}/sf0.01"


@pytest.fixture(scope="session")
def sf0001():
    return f"{DATA_DIR}/sf0.001"


@pytest.fixture(scope="session")
def odd():
    return f"{DATA_DIR}/odd"
