from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from skerry import Scratch
from tests import datasets
from tests.helpers import settings

# Thresholds low enough that a graph of a few hundred edges exercises the code paths meant for billions.
LARGE_GRAPH_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
    "spark.skerry.taskRows": "100",
    "spark.skerry.blockRows": "60",
    "spark.skerry.hotKeyRows": "60",
}


@pytest.fixture(scope="session")
def spark():
    session = (
        # Allow one retry per task, so that tests can inject failures into first attempts.
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Use a non-UTC zone to catch results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_space:
        yield scratch_space


@pytest.fixture
def graph(spark, scratch):
    """Return a factory that builds an edge DataFrame from pairs. Intermediate tables are removed after the test."""

    def create_edges_df(pairs, id_type="bigint"):
        return spark.createDataFrame(pairs, f"src {id_type}, dst {id_type}").coalesce(2)

    return create_edges_df


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_GRAPH_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def at_any_size(request, spark):
    with settings(spark, LARGE_GRAPH_SETTINGS if request.param == "large" else {}):
        yield


@pytest.fixture(scope="session")
def sample_dirs() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(sample_dirs, tmp_path_factory) -> str:
    """Return a directory holding the smallest sample tables with edge-case rows appended."""
    output_dir = tmp_path_factory.mktemp("awkward")
    return datasets.write_tables(
        sample_dirs / "sf0.001", output_dir, datasets.EDGE_CASE_ROWS, keep_sample=True
    )


@pytest.fixture
def tables(scratch, sample_dirs, tmp_path_factory):
    """Return a factory that writes a data directory from rows keyed by table name. Other tables are empty."""
    return lambda **rows: datasets.write_tables(
        sample_dirs / "sf0.001", tmp_path_factory.mktemp("tables"), rows
    )
