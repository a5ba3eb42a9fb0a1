"""Check that every query expressible in SQL matches its DuckDB reference query."""

from __future__ import annotations

import importlib
import importlib.util
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql.functions import col, from_json

from roomnights.catalogue import discover_queries
from roomnights.schemas import STORED_TABLES
from roomnights.sources.tables import read_table
from tests.support import assert_same_rows, to_row_multiset, run_sql

QUERIES = discover_queries()


def get_reference_sql(name: str) -> str | None:
    module = QUERIES[name].__module__.replace(".queries", ".duckdb_sql")
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.fixture(scope="module")
def result_of(spark, request):
    """Run all selected queries concurrently per dataset, since scheduling overhead dominates small queries."""
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if "result_of" in item.fixturenames
    }

    @cache
    def run_all(tables_dir: Path) -> dict[str, Future]:
        with ThreadPoolExecutor(4) as pool:
            return {
                name: pool.submit(
                    lambda n: QUERIES[n](spark, str(tables_dir)).toArrow(), name
                )
                for name in selected
            }

    return lambda name, tables_dir: run_all(tables_dir)[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_edge_cases(result_of, awkward_market, name):
    expected = run_sql(awkward_market, get_reference_sql(name))
    assert expected.num_rows > 0
    assert_same_rows(result_of(name, awkward_market), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_sample_data(result_of, data_dir, name):
    tables_dir = data_dir / "sf0.001"
    assert_same_rows(
        result_of(name, tables_dir), run_sql(tables_dir, get_reference_sql(name))
    )


def test_previews_return_five_stored_rows_per_table(spark, awkward_market):
    previews_df = QUERIES["table_previews"](spark, str(awkward_market))
    for table in STORED_TABLES:
        table_preview_df = previews_df.filter(col("table_name") == table.name)
        parsed_df = table_preview_df.select(
            from_json("row_json", table.ddl).alias("row")
        ).select("row.*")
        assert sorted(row.position for row in table_preview_df.collect()) == [
            1,
            2,
            3,
            4,
            5,
        ]
        assert to_row_multiset(parsed_df) <= to_row_multiset(
            read_table(spark, str(awkward_market), table)
        )


def test_only_models_estimates_previews_and_catch_up_lack_reference_sql():
    for name in (
        QUERIES.keys() - QUERIES_WITH_SQL - {"table_previews", "schedule_catch_up"}
    ):
        assert ".models." in QUERIES[name].__module__ or name.startswith("approx_")
