"""Shared fixtures for Spark sessions and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tablegate import Warehouse
from tablegate.core import scratch
from tablegate.shop.tables import TABLES
from tests.datasets import generate_edge_case_tables, write_tables
from tests.sessions import create_large_scale_session, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = start_session(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture
def large(spark) -> SparkSession:
    return create_large_scale_session(spark)


@pytest.fixture(params=["small", "large"])
def either(request, spark) -> SparkSession:
    """Run a test twice, covering both the small-table and large-table code paths."""
    return (
        create_large_scale_session(spark)
        if request.param == "large"
        else spark.newSession()
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Create a warehouse with empty shop tables in an isolated session."""
    empty_warehouse = Warehouse(spark.newSession(), str(tmp_path / "warehouse"))
    empty_warehouse.create_tables(TABLES)
    return empty_warehouse


@pytest.fixture
def saved_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each intermediate table that the test saves."""
    plans, original_save = [], scratch.save

    def capture_plan_and_save(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_save(df, *args)

    monkeypatch.setattr(scratch, "save", capture_plan_and_save)
    return plans


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables, such as sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)
