"""Tests for SQL views over warehouse tables."""

from __future__ import annotations

from roomnights.schemas import WEATHER, Table
from roomnights.sources.views import register_views, run_sql
from roomnights.sources.warehouse import Warehouse, overwrite
from tests.support import to_row_multiset, make_dataframe

NOTES = Table("notes", {"day": "int", "note": "string"}, partition_by="day")


def test_sql_resolves_table_by_name_and_excludes_superseded_rows(spark, warehouse):
    results = []
    for note in ("old", "new"):
        warehouse.publish(overwrite(NOTES, make_dataframe(spark, NOTES, [(1, note)])))
        results.append(
            run_sql(Warehouse(spark, warehouse.root), "SELECT * FROM `Notes`")
        )
    assert [to_row_multiset(df) for df in results] == [{(1, "old"): 1}, {(1, "new"): 1}]


def test_seed_tables_are_registered_as_views(spark, warehouse, awkward_market):
    seeded_warehouse = Warehouse(spark, warehouse.root, str(awkward_market))
    seeded_warehouse.publish(overwrite(NOTES, make_dataframe(spark, NOTES)))
    view_names = register_views(Warehouse.scratch(spark, seeded_warehouse.root))
    assert {"notes", "weather", "raw_weather"} <= set(
        view_names
    ) and "reviews" not in view_names
    assert (
        spark.table("weather").dtypes == list(WEATHER.columns.items())
        and spark.table("notes").count() == 0
    )
