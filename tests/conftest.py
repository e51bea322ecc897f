from __future__ import annotations

import pytest

from halfstar.session import temporary_settings
from halfstar.sources.site import read_ratings
from tests.sites import make_edge_case_tables, write_site
from tests.support import NO_BROADCAST, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(tmp_path_factory.mktemp("checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_site(tmp_path_factory):
    return write_site(tmp_path_factory.mktemp("odd-site"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_site(tmp_path_factory):
    return write_site(tmp_path_factory.mktemp("empty-site"))


@pytest.fixture(scope="session")
def train(spark, odd_site):
    return read_ratings(spark, odd_site)


@pytest.fixture(scope="session")
def holdout(spark, odd_site):
    return read_ratings(spark, odd_site, "probe_ratings")


@pytest.fixture
def no_broadcast(spark):
    with temporary_settings(spark, NO_BROADCAST):
        yield


@pytest.fixture(params=[{}, NO_BROADCAST], ids=["broadcast", "shuffle"])
def either_join(request, spark):
    with temporary_settings(spark, request.param):
        yield
