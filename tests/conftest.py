from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[8]")
               .appName("clickcart-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture()
def scratch(spark):
    """A fresh output folder per test."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return folder


@pytest.fixture(scope="session")
def made_dir():
    """A folder of small made-up tables full of edge cases (see made_tables)."""
    import made_tables

    return made_tables.write_all(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
