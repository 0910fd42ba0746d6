from __future__ import annotations

import os
from pathlib import Path

import pytest

from rallylake.session import build_session
from rallylake.sources.lake import Lake
from tests.releases import generate_dirty_release, write_release


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.buffer.pageSize": "2m",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.ui.explainMode": "simple",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"), "spring")


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_release(
        tmp_path_factory.mktemp("messy"), generate_dirty_release(seed=11)
    )


@pytest.fixture(scope="session")
def blank_dir(tmp_path_factory):
    """A release in which every table has a single all-null row."""
    return write_release(tmp_path_factory.mktemp("blank"), {}, filler=[{}])
