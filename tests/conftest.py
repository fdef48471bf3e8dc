import os
import tempfile

import pytest

from ledgerlens.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    extra = {}
    if not os.environ.get("SPARK_CHECKPOINT_PRESET"):
        # Tests run on one machine, so a private folder serves as the shared one.
        extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="ledgerlens-ckpt-")
    session = build_session("local[4]", "ledgerlens-tests", shuffle_partitions=4, extra=extra)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")
