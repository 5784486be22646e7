import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ["branch_master", "cardholder_raw", "card_txn_raw", "loan_feed_pages",
          "profile_edits", "report_requests"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="cardlake-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("cardlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoint)
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="cardlake-catalog-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def warehouse(spark, tmp_path):
    """A fresh table store per test."""
    from cardlake.sources.store import TableStore
    return TableStore(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return data_dir("sf0.01")
