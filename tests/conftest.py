import pytest

from tests.awkward import build_edge_case_tables
from tests.support import get_sample_dir, write_tables
from tokentide.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Day boundaries must be UTC regardless of the session time zone, so test with a zone far from UTC.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_sample():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def sample():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
