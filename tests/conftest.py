"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from roomnights.session import open_session
from roomnights.sources.warehouse import Warehouse
from tests.awkward_market import write_edge_case_market


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        # Allow two attempts per task so that failed tasks are retried, as on a cluster.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "2m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = open_session("roomnights-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def awkward_market(tmp_path_factory) -> Path:
    return write_edge_case_market(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame written as Parquet during the test."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, *args, **options):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return written_dfs
