"""Read plain or gzipped CSV snapshots, partitioned by snapshot date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace

from roomnights.functions import cells
from roomnights.schemas import Table
from roomnights.session import run_in_parallel
from roomnights.sources.files import FileSystemClient
from roomnights.sources.literals import create_literal_df

_FOLDER_PREFIX = "snapshot_date="

# RFC 4180: fields may span lines, quotes are escaped by doubling, and backslashes are literal.
# Each file's header is validated, so a schema mismatch fails the read instead of shifting columns.
_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}


def snapshot_folder(base_dir: str, snapshot_date: date) -> str:
    """Return a snapshot's partition path: ``<base_dir>/snapshot_date=YYYY-MM-DD``."""
    return f"{base_dir}/{_FOLDER_PREFIX}{snapshot_date.isoformat()}"


def list_landed_snapshots(spark: SparkSession, base_dir: str) -> list[date]:
    """List the dates of the snapshot partitions under ``base_dir``, oldest first."""
    names = FileSystemClient(spark).names_in(base_dir)
    return [
        date.fromisoformat(name.removeprefix(_FOLDER_PREFIX))
        for name in names
        if name.startswith(_FOLDER_PREFIX)
    ]


def read_snapshot(
    spark: SparkSession,
    base_dir: str,
    table: Table,
    snapshot_date: date,
    multi_line: bool = True,
) -> DataFrame:
    """Read the columns of ``table`` from one snapshot, matching them by header name.

    Missing columns and missing values become null; all other text is unchanged.
    One task reads a whole file, so a large snapshot should be delivered as many files. Uncompressed files are
    split across tasks if ``multi_line`` is disabled, which is safe only when no field contains a line break.
    """
    raw_df = _read_csv(spark, snapshot_folder(base_dir, snapshot_date), multi_line)
    source_columns = set(raw_df.columns)
    projection = [
        (
            cells.text(col(name))
            if name in source_columns
            else lit(None).cast("string")
        ).alias(name)
        for name in table.without("snapshot_date")
    ]
    return raw_df.select(*projection, lit(snapshot_date).alias("snapshot_date"))


def read_snapshots(
    spark: SparkSession,
    base_dir: str,
    table: Table,
    snapshots: Sequence[date] | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read the given snapshots, or all available snapshots by default, into one DataFrame.

    The export schema drifts over time, so each snapshot is read using its own header.
    """
    snapshots = (
        list_landed_snapshots(spark, base_dir) if snapshots is None else snapshots
    )
    dfs = run_in_parallel(
        spark,
        lambda snapshot: read_snapshot(spark, base_dir, table, snapshot, multi_line),
        snapshots,
    )
    return reduce(DataFrame.unionByName, dfs, create_literal_df(spark, table.columns))


def _read_csv(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    """Read CSV files, handling CRLF manually because Spark's auto-detection also rewrites it inside fields."""
    df = spark.read.options(**_CSV_OPTIONS, multiLine=multi_line).csv(path)
    header = spark.read.text(path, lineSep="\n").first()
    if header is None or not header.value.endswith("\r"):
        return df
    last_column = df.columns[-1]
    return df.withColumn(
        last_column.removesuffix("\r"),
        regexp_replace(col(f"`{last_column}`"), r"\r\z", ""),
    )
