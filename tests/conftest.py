"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os

import pytest

from linkloom.plans.limits import BROADCAST_BYTES
from linkloom.session import get_or_create_session
from tests import odd_site as odd
from tests.support import TIGHT_LIMITS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_or_create_session(
        "linkloom tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large, fractional-hour UTC offset to expose any time zone dependence.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            # Thousands of tiny tasks run faster with small buffers and a small young generation.
            "spark.buffer.pageSize": "1m",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn600m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.broadcast.blockSize": "256k",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_site():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_site():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_site(tmp_path_factory):
    return odd.write_site(tmp_path_factory.mktemp("odd"), odd.TABLES)


@pytest.fixture
def tight_limits(spark):
    with settings(spark, TIGHT_LIMITS):
        yield


@pytest.fixture
def without_broadcasts(spark):
    with settings(
        spark, {BROADCAST_BYTES: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield
