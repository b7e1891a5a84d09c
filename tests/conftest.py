from __future__ import annotations

import pytest
from compare import duck, tables_dir

from feedreel.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="feedreel-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny():
    return tables_dir("sf0.001")


@pytest.fixture(scope="session")
def con_small(small):
    return duck(small)


@pytest.fixture(scope="session")
def con_tiny(tiny):
    return duck(tiny)
