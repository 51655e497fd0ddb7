import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="edgewise-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("edgewise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("edgewise.store.dir", os.path.join(scratch, "store"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def fresh_store(spark, tmp_path):
    """A table store in a folder of its own, for tests that write tables."""
    from edgewise.sources.store import TableStore

    return TableStore(spark, str(tmp_path / "store"))
