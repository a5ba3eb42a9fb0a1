"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import csv
import gzip
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from roomnights.schemas import Table
from roomnights.sources.csv_snapshots import snapshot_folder

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(
    schema: Table | Mapping[str, str], rows: Iterable[Mapping | tuple]
) -> pa.Table:
    """Build an Arrow table from dicts or tuples in column order. Omitted columns are null."""
    schema = schema.columns if isinstance(schema, Table) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row)) for row in rows
    ]
    assert all(record.keys() <= schema.keys() for record in records)
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_dataframe(
    spark: SparkSession,
    schema: Table | Mapping[str, str],
    rows: Iterable[Mapping | tuple] = (),
) -> DataFrame:
    """Build a Spark DataFrame from rows in the format accepted by ``make_arrow_table``."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def append_table_file(
    tables_dir: Path, table: Table, rows: pa.Table | Iterable[Mapping | tuple]
) -> None:
    """Append a Parquet part file to ``table`` under ``tables_dir``."""
    table_path = tables_dir / f"{table.name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    arrow_table = rows if isinstance(rows, pa.Table) else make_arrow_table(table, rows)
    pq.write_table(
        arrow_table, table_path / f"part-{len(list(table_path.iterdir()))}.parquet"
    )


def write_csv(
    base_dir: Path,
    snapshot: date,
    header: list[str],
    rows: Iterable[tuple],
    line_end: str = "\n",
) -> Path:
    """Add a gzipped CSV part file to a snapshot directory without using Spark."""
    snapshot_dir = Path(snapshot_folder(str(base_dir), snapshot))
    snapshot_dir.mkdir(parents=True, exist_ok=True)
    path = snapshot_dir / f"part-{len(list(snapshot_dir.iterdir()))}.csv.gz"
    with gzip.open(path, "wt", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows([header, *rows])
    return path


def to_row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect ``columns`` (all by default) into a ``Counter`` of row tuples."""
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def open_tables(tables_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``tables_dir``."""
    conn = duckdb.connect(config={"memory_limit": "4GB", "temp_directory": ""})
    for path in Path(tables_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        conn.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return conn


def run_sql(tables_dir: Path | str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``tables_dir``."""
    with open_tables(tables_dir) as conn:
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing doubles with a small tolerance."""
    tables = [
        _normalise_table(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    ]
    assert (
        tables[0].schema == tables[1].schema
    ), f"{tables[0].schema}\n--- expected ---\n{tables[1].schema}"
    actual_pdf, expected_pdf = (
        table.to_pandas(integer_object_nulls=True) for table in tables
    )
    pd.testing.assert_frame_equal(
        actual_pdf.select_dtypes(exclude=float),
        expected_pdf.select_dtypes(exclude=float),
        check_exact=True,
    )
    pd.testing.assert_frame_equal(
        actual_pdf.select_dtypes(float),
        expected_pdf.select_dtypes(float),
        rtol=1e-9,
        atol=1e-9,
    )
    assert [column.null_count for column in tables[0].columns] == [
        column.null_count for column in tables[1].columns
    ]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _normalise_table(table: pa.Table) -> pa.Table:
    types = {
        field.name: (
            _ARROW_TYPES["timestamp"]
            if pa.types.is_timestamp(field.type)
            else field.type
        )
        for field in table.schema
    }
    sort_columns = sorted(types, key=lambda name: pa.types.is_floating(types[name]))
    return table.cast(pa.schema(types)).sort_by(
        [(name, "ascending") for name in sort_columns]
    )
