from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gridledger.operators.skew import GROUP_LIMIT_SETTING
from gridledger.sinks.warehouse import Warehouse
from gridledger.streaming.runner import session_settings
from tests.awkward import generate_edge_case_inputs
from tests.support import local_session, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.trial(spark)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Path:
    """Return a source directory of small tables with ties, boundary values, duplicates and nulls."""
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_inputs(seed=1)
    )


@pytest.fixture
def scattered(spark) -> Iterator[None]:
    """Force large-table plans: skew handling, no partition coalescing and no broadcast joins."""
    settings = {
        GROUP_LIMIT_SETTING: 12,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, settings):
        yield
