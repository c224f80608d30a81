"""Shared Spark session and test data fixtures."""

import os

import pytest

from labscreen.plans.context import Workspace
from labscreen.sources.scratch import scratch_scope
from tests.support.odd_tables import generate_edge_case_tables, write_tables
from tests.support.sessions import (
    CLUSTER_LIKE_CONF,
    DataFolder,
    start_session,
    create_isolated_session,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("session"))


@pytest.fixture(autouse=True)
def tidy_scratch():
    with scratch_scope():
        yield


@pytest.fixture
def cluster(spark):
    """Return a session configured to process small tables like large tables on a cluster."""
    return create_isolated_session(spark, CLUSTER_LIKE_CONF)


@pytest.fixture
def out(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "out"))


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data(request, spark):
    """Provide each dataset. The edge-case one also exercises code paths for large, skewed tables."""
    conf = CLUSTER_LIKE_CONF if request.param == "odd" else {}
    folder = request.getfixturevalue(f"{request.param}_dir")
    return DataFolder(request.param, folder, spark, conf)
