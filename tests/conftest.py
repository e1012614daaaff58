import os

import pytest

from shelfwise.session import build_session


def data_root(scale: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session("local[4]", 8, app_name="shelfwise-tests")
    ckpt = str(tmp_path_factory.mktemp("checkpoints"))
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", ckpt)
        s.sparkContext.setCheckpointDir(ckpt)
    yield s


@pytest.fixture(scope="session")
def small_root():
    return data_root("sf0.001")
