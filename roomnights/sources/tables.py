"""Read tables from a warehouse, or from Parquet files or directories named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomnights.schemas import Table
from roomnights.sources.warehouse import Warehouse, table_path


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read ``tables`` with their declared schemas. Warehouse tables are read as of the same point in time."""
    return list(map(Warehouse(spark, data_dir).require, tables))


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read one table with its declared schema."""
    return read_tables(spark, data_dir, table)[0]


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``table`` as a file stream, optionally limiting the number of files per micro-batch."""
    reader = spark.readStream.schema(table.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a direct path to a single file but accepts a glob that matches it.
    return reader.parquet(
        table_path(data_dir, table).removesuffix("parquet") + "{parquet}"
    )
