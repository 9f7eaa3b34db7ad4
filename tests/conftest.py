import os
from pathlib import Path

import pytest

from quartercast.session import start_session
from tests.odd_tables import write_edge_case_tables
from tests.support import LARGE_DATA_CONF, settings


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the ``sf0.001``, ``sf0.01`` and ``sf0.1`` sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(spark, data_root, tmp_path_factory) -> str:
    """Return a directory containing the smallest sample dataset with edge-case rows added."""
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture
def as_if_huge(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=[{}, LARGE_DATA_CONF], ids=["small", "as_if_huge"])
def at_any_size(request, spark):
    with settings(spark, request.param):
        yield
