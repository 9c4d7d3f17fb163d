import os
import shutil
import tempfile

import pytest

from vaultline.session import build_session


@pytest.fixture(scope="session")
def spark():
    spark = build_session("local[4]", shuffle_partitions=8)
    if not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vaultline-test-ckpt-"))
    yield spark


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture()
def tmp_dir():
    d = tempfile.mkdtemp(prefix="vaultline-test-")
    yield d
    shutil.rmtree(d, ignore_errors=True)
