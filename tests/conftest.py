import os

import pytest

from reconcilia.session import local_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8, shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def duck001(sf001):
    from tests.compare import duck_connection

    return duck_connection(sf001)


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables(request, data_root):
    """A tables folder with its DuckDB views: the regular tables and the odd copy
    (nulls, repeated rows and repeated keys)."""
    from tests.compare import duck_connection

    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is not available")
    return folder, duck_connection(folder)
