import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (required, no default)."""
    return os.environ["TEST_DATA_DIR"]


def make_session() -> SparkSession:
    """A local session for the tests, with a checkpoint folder if none is set."""
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("pricetrail-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        folder = tempfile.mkdtemp(prefix="pricetrail-ckpt-")
        session.sparkContext.setCheckpointDir(folder)
    return session


@pytest.fixture(scope="session")
def spark():
    yield make_session()


@pytest.fixture(scope="session")
def folder_small():
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def folder_odd():
    return f"{data_dir()}/odd"
