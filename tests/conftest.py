"""Shared fixtures.  TEST_DATA_DIR names the folder holding sf0.001, sf0.01
and sf0.1; it must be set."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]


def tables_dir(sf: str = "sf0.01") -> str:
    return os.path.join(DATA_DIR, sf)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("revcast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "Europe/Rome")
        .config("spark.driver.memory", "4g")
    )
    if not SparkSession.getActiveSession():
        builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="revcast-tests-"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_dir():
    return tables_dir("sf0.01")
