from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from airside.operators.slices import MIN_ROWS_SETTING
from tests.support import get_data_dir, settings, start_test_session, write_sources
from tests.tangled import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return start_test_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def supplied() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tangled(spark, tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("tangled"), **generate_edge_case_tables(seed=0)
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["supplied", "tangled", "empty"])
def source_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def tiny_slices(spark) -> Iterator[None]:
    """Lower the skew threshold so that a key with a few dozen rows counts as a hot key."""
    with settings(spark, {MIN_ROWS_SETTING: 1}):
        yield
