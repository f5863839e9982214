import os
import tempfile

import pytest

from hawkerlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="hawkerlens-tests-")
    session = build_session("local[4]", shuffle_partitions=8, extra_conf={
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


def lines_df(spark, rows):
    """Landed crawl lines from (file_name, line_no, body) tuples."""
    import datetime as dt
    stamped = [(f, n, dt.datetime(2022, 6, 1) + dt.timedelta(minutes=i), b) for i, (f, n, b) in enumerate(rows)]
    return spark.createDataFrame(stamped, "file_name string, line_no int, landed_at timestamp, body string")
