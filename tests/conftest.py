import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(scale: str) -> str:
    """Folder of one test scale; TEST_DATA_DIR holds sf0.001, sf0.01 and sf0.1."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("ledgerspark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return data_dir("sf0.01")


@pytest.fixture()
def out_dir():
    """A fresh folder for tables a test writes."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
