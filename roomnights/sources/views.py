"""Expose warehouse tables as SQL views, since querying their paths directly would include superseded rows."""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import DataFrame

from roomnights.schemas import LANDED_TABLES, REVIEWS, STORED_TABLES
from roomnights.sources.warehouse import Warehouse


def register_views(
    warehouse: Warehouse, only: Collection[str] | None = None
) -> list[str]:
    """Create or replace temporary views for all tables, or those named in ``only``, and return their names.

    Each view is a point-in-time snapshot; call this again to pick up later changes.
    """
    declared_tables = {
        table.name: table for table in (*STORED_TABLES, REVIEWS, *LANDED_TABLES)
    }
    tables = warehouse.written_tables() | declared_tables
    view_names = [
        name
        for name in sorted(tables)
        if (only is None or name in only) and warehouse.has(tables[name])
    ]
    for name in view_names:
        warehouse.read(tables[name]).createOrReplaceTempView(name)
    return view_names


def run_sql(warehouse: Warehouse, query: str) -> DataFrame:
    """Run a Spark SQL ``query`` against the current state of the tables it references."""
    register_views(warehouse, only=set(re.findall(r"\w+", query.lower())))
    return warehouse.spark.sql(query)
