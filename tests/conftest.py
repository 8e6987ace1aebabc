import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from watchtrail.session import configure_session


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="watchtrail-test-")
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("watchtrail-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    session = configure_session(builder.getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(ckpt)
    yield session


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_dir("sf0.01")
