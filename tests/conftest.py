"""Shared fixtures, including the Spark session used by all tests."""

from __future__ import annotations

import os
import sys

import pytest

from pagetide.operators import joins
from pagetide.session import build_session
from pagetide.settings import configured_sites
from tests.support import table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    os.environ.setdefault("PYSPARK_PYTHON", sys.executable)
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "2g",
        # The JVM's optimising JIT compiler costs more than it saves on hundreds of tiny queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # The DST transition on 2024-03-10 exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", options)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def site(spark):
    return configured_sites(spark)[0]


@pytest.fixture
def twice(spark):
    """Return a factory that builds a hits DataFrame with every hit duplicated."""
    return lambda *hits: table(spark, "hits", hits * 2)


@pytest.fixture
def nothing_fits_a_broadcast(monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing, which would merge such small inputs into one shuffle partition."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
