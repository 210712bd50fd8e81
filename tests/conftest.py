import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    assert os.environ["TEST_DATA_DIR"], "TEST_DATA_DIR must name the folder holding sf0.001, sf0.01, sf0.1"
    folder = tempfile.mkdtemp(prefix="customer-value-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("customer-value-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", folder)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.conf.set("spark.checkpoint.dir", folder)
    yield session
    session.stop()
