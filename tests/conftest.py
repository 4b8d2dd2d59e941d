"""Shared fixtures: one local Spark session with its own checkpoint and store folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(scale: str) -> str:
    """Folder of landed tables at ``scale`` (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[4]").appName("seasoncast-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("seasoncast.store.dir", os.path.join(scratch, "store"))
               .getOrCreate())
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.conf.set("seasoncast.store.dir", os.path.join(scratch, "store"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
