"""Shared fixtures: a local Spark session, the generated tables, and DuckDB views over them."""

from __future__ import annotations

import os
from pathlib import Path
from typing import Any, NamedTuple

import pytest

from claimloom.session import build_session
from claimloom.settings import QualityGateMode, Settings
from claimloom.sources.store import Store
from tests.comparing import connect_duckdb
from tests.odd_tables import generate_edge_case_tables
from tests.rows import write_inputs


class Tables(NamedTuple):
    """A directory of input tables and a DuckDB connection with a view over each table."""

    folder: str
    duck: Any


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="folder under TEST_DATA_DIR that the queries run on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Retry failed tasks once to mimic cluster behavior.
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "6g",
            # The tests run thousands of tiny jobs, each of which triggers code generation.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def generated(request):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    data_dir = str(
        Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables")
    )
    return Tables(data_dir, connect_duckdb(data_dir))


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    data_dir = write_inputs(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
    )
    return Tables(data_dir, connect_duckdb(data_dir))


@pytest.fixture(params=["generated", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, Settings(str(tmp_path / "store"), gate=QualityGateMode.REPORT))


@pytest.fixture(params=["broadcast", "shuffled"])
def small_or_large_changes(request, monkeypatch):
    """Run a test with both the broadcast and shuffle upsert strategies."""
    if request.param == "shuffled":
        monkeypatch.setattr("claimloom.plans.upsert.BROADCAST_LIMIT_BYTES", 0)


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
