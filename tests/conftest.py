import os

import pytest

from tests.support.session import start_test_session
from tests.support.tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    return start_test_session()


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small edge-case tables with nulls, duplicates, ties and boundary values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["awkward_dir", "empty_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Disable broadcasting and inlining so that all lookups use the large-table code paths."""
    for limit in ("MAX_BROADCAST_BYTES", "MAX_INLINE_ROWS"):
        monkeypatch.setattr(f"ladlework.operators.joins.{limit}", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles use all partitions, like large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
