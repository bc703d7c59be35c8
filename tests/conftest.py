import pytest

from tests import odd_tables, support


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return support.local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    """Write a small warehouse of edge-case rows and return its path."""
    return odd_tables.write_warehouse(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session", params=["odd", "sf0.01"])
def folder(request, odd_folder) -> str:
    """Parametrize a test over the edge-case warehouse and the sf0.01 dataset."""
    return odd_folder if request.param == "odd" else support.data_folder(request.param)
