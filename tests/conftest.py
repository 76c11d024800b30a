"""Shared fixtures for the Spark session and the test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from starcast import scratch
from starcast.session import build_session
from tests.tables import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    with build_session("local[*]", spark_conf) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session
        scratch.release(session)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def untrained_dir(spark, tmp_path_factory) -> str:
    """Edge-case tables with no training data: all ratings are held out and rating_lines is empty."""
    tables = make_edge_case_tables()
    tables["ratings"] = [(row[0] * 100, *row[1:]) for row in tables["ratings"]]
    tables["rating_lines"] = []
    return write_tables(tmp_path_factory.mktemp("untrained"), tables)
