import os

import pytest

from loanbook.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(cores=8, shuffle_partitions=8, app="loanbook-tests")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_book() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def mid_book() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd_book() -> str:
    return f"{data_root()}/odd"
