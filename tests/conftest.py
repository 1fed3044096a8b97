"""Shared SparkSession and dataset fixtures."""

import os
from pathlib import Path

import pytest

from tests import messy
from tests.support import read_rows, write_dataset
from wayledger.session import build_session
from wayledger.sources.dataset import SCHEMAS, Dataset
from wayledger.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "shared"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(sample_dir, tmp_path_factory):
    """Return a directory of the sample tables plus the edge-case rows from :mod:`tests.messy`."""
    extra_rows = messy.generate_tables()
    tables = {
        name: read_rows(sample_dir, name) + extra_rows.get(name, []) for name in SCHEMAS
    }
    return write_dataset(tmp_path_factory.mktemp("messy"), **tables)


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def dataset(spark, tmp_path_factory):
    """Return a factory that builds a dataset from lists of rows; omitted tables are empty."""

    def build_dataset(**tables):
        return Dataset(spark, write_dataset(tmp_path_factory.mktemp("data"), **tables))

    return build_dataset


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(settings):
    """Disable auto-broadcast and partition coalescing so small inputs get large-scale plans."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
