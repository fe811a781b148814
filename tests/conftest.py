"""Shared Spark session and table fixtures.

By default, jobs run on the edge-case tables from ``odd_tables``, with limits low enough to exercise the
large-data code paths: split groups, shuffle joins and multi-part file reads. Set ``TEST_TABLES`` to the
name of a folder in ``TEST_DATA_DIR`` to run on that dataset with the default limits.
"""

import os
from pathlib import Path

import pytest

from plinth.session import build_session, settings
from tests import odd_tables
from tests.support import Tables

LOW_LIMITS_CONF = {
    "spark.plinth.maxGroupRows": 25,
    "spark.plinth.maxBroadcastBytes": 2000,
    "spark.plinth.maxInlineFileBytes": 4000,
}


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def shared_tables(spark, samples, tmp_path_factory):
    if dataset_name := os.environ.get("TEST_TABLES"):
        return Tables(spark, samples / dataset_name)
    folder = tmp_path_factory.mktemp("tables")
    odd_tables.write(folder, samples / "sf0.001")
    return Tables(spark, folder)


@pytest.fixture
def low_limits(spark):
    with settings(spark, LOW_LIMITS_CONF):
        yield


@pytest.fixture
def data(spark, shared_tables):
    with settings(spark, {} if os.environ.get("TEST_TABLES") else LOW_LIMITS_CONF):
        yield shared_tables
