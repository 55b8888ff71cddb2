"""Shared fixtures for the Spark session, small test DataFrames and execution strategies."""

from __future__ import annotations

from functools import partial

import pytest

from foresift.limits import BROADCAST_BYTES, BATCH_ROWS, TILE_ROWS, WALK_ROWS
from foresift.runtime import CHECKPOINT_SETTING, small_table
from foresift.session import build_session
from tests.support import limits


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark):
    """Build a DataFrame from rows and a schema string."""
    return partial(small_table, spark)


@pytest.fixture
def split_everything(spark):
    """Lower the size limits so that a few hundred rows trigger large-table batching, salting and tiling."""
    with limits(
        spark, {BATCH_ROWS: 20, BROADCAST_BYTES: 0, WALK_ROWS: 15, TILE_ROWS: 64}
    ):
        yield


@pytest.fixture(params=["whole", "split"])
def either_strategy(request):
    """Run a test with both the small-table and the large-table execution strategy."""
    if request.param == "split":
        request.getfixturevalue("split_everything")
