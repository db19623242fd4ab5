"""Shared fixtures: one local Spark session and scratch folders."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

# Tests and Python workers find the library whatever folder pytest starts in.
ROOT = str(Path(__file__).resolve().parents[1])
sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, *filter(None, [os.environ.get("PYTHONPATH")])])

@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("shopmarts-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", str(scratch / "warehouse"))
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(scratch / "checkpoints"))
        session.conf.set("spark.checkpoint.dir", str(scratch / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    """A new local folder for one test's files."""
    return tempfile.mkdtemp(prefix="shopmarts-test-")
