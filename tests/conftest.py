"""Shared Spark session and dataset fixtures."""

import os

import pytest

from tests.support.awkward_study import write_edge_case_study
from tests.support.study import Study
from tilewright.session import build_session

# These thresholds let a few dozen rows exercise the code paths meant for very large tables.
SMALL_THRESHOLDS = {
    "tilewright.workspace.BROADCAST_BYTES": -1,
    "tilewright.workspace.COLUMNAR_INPUT_BYTES": 0,
    "tilewright.operators.hot_cells.HOT_CELL_ROWS": 8,
    "tilewright.operators.copies.FOLD_FROM": 3,
    "tilewright.operators.copies.FEW_COPIES": 0,
    "tilewright.operators.copies.COPIES_PER_TASK": 4,
    "tilewright.operators.coverage.CROWDED_LAYER": 5,
    "tilewright.operators.dissolve.LARGEST_OVERLAY": 3,
    "tilewright.operators.graphs.LEAST_TASK_ROWS": 5,
    "tilewright.operators.graphs.MOST_TASK_ROWS": 200,
    "tilewright.operators.group_join.HOT_GROUP_ROWS": 4,
    "tilewright.operators.pyramid.FULLEST_CELL": 8,
    "tilewright.operators.tilings.binary_space.TASK_MEMBERS": 20,
    "tilewright.analysis.areas.TEAM_SIZE": 2,
    "tilewright.analysis.sites.PACKED_SITES": 2,
}
NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("tilewright-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Simulate large inputs: disable broadcasts, split skewed groups and partition graphs."""
    for name, value in SMALL_THRESHOLDS.items():
        monkeypatch.setattr(name, value)
    for key, value in NO_BROADCAST_OR_COALESCE_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in NO_BROADCAST_OR_COALESCE_CONF:
        spark.conf.unset(key)


@pytest.fixture(params=["as_small", "as_if_large"])
def any_scale(request):
    """Run a test once with the default settings and once with ``as_if_large``."""
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def small_study():
    return Study(f"{os.environ['TEST_DATA_DIR']}/sf0.001")


@pytest.fixture(scope="session")
def medium_study():
    return Study(f"{os.environ['TEST_DATA_DIR']}/sf0.01")


@pytest.fixture(scope="session")
def awkward_study(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_study(data_dir)
    return Study(data_dir)


@pytest.fixture(params=["small_study", "awkward_study"])
def study(request):
    """Provide the smallest dataset with defaults, then the edge-case one with ``as_if_large``."""
    if request.param == "awkward_study":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)
