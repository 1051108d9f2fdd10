import os
from pathlib import Path

import pytest

from nextshelf.session import local_session
from tests.helpers import TIGHT_LIMITS, settings, write_tables
from tests.odd_tables import edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(cpus=8, memory="6g")
    session.conf.set("spark.sql.shuffle.partitions", 4)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def tight_limits(spark):
    with settings(spark, TIGHT_LIMITS):
        yield


@pytest.fixture(params=["roomy", "tight"])
def any_limits(request, spark):
    with settings(spark, TIGHT_LIMITS if request.param == "tight" else {}):
        yield


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"
