import pytest

from tests.odd_tables import make_edge_case_tables
from tests.support import sample_data_dir, start_session, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_dir):
    return sample_data_dir("sf0.1") if request.param == "sample" else odd_dir
