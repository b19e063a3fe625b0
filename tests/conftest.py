import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    os.environ["TEST_DATA_DIR"]  # the test tables' parent folder must be given
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("wharf-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="wharf-tests-"))
    yield session
    session.stop()


@pytest.fixture()
def layout(spark, tmp_path):
    from wharf.catalog.layout import Layout

    return Layout(staging_dir=str(tmp_path / "staging"), warehouse_dir=str(tmp_path / "warehouse"))
