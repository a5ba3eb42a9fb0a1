"""End-to-end job that ingests raw listing, calendar and review files and builds the pricing feature table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from roomnights.ingest.snapshots import ingest_snapshots
from roomnights.market import SNAPSHOTS
from roomnights.plans.pricing_features import PRICING_FEATURES, build_pricing_features
from roomnights.schemas import CALENDAR, LISTINGS, REVIEWS
from roomnights.sources.literals import create_literal_df
from roomnights.sources.warehouse import Warehouse

_COUNT_COLUMNS = (
    "rows_read",
    "rows_quarantined",
    "rows_filtered",
    "rows_loaded",
    "ids_loaded",
    "ids_consistent",
)
_FILE_COLUMNS = {
    "table_name": "string",
    "snapshot_date": "date",
    "status": "string",
    "error": "string",
    **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
}


def build_pricing_warehouse(
    warehouse: Warehouse, landing_path: str, snapshots: Sequence[date] = SNAPSHOTS
) -> DataFrame:
    """Ingest any files not yet loaded and rebuild the pricing features from listings, calendar and reviews.

    Returns a per-file load report with the feature table's control totals. If a file fails or the
    load is rejected, the existing feature table is left unchanged.
    """
    load_results = ingest_snapshots(
        warehouse, landing_path, snapshots, tables=(LISTINGS, CALENDAR, REVIEWS)
    )
    if not any(result.error for result in load_results):
        build_pricing_features(warehouse, warehouse.read(REVIEWS))
    totals = warehouse.read(PRICING_FEATURES).agg(
        count("*").alias("feature_rows"),
        F.sum("reviews_last_30d").alias("feature_reviews"),
        F.sum("count_nearby").alias("feature_neighbours"),
    )
    totals_row = totals.fillna(0).first()
    report_rows = [
        [*(getattr(result, name) for name in _FILE_COLUMNS), *totals_row]
        for result in load_results
    ]
    return create_literal_df(
        warehouse.spark, {**_FILE_COLUMNS, **dict(totals.dtypes)}, report_rows
    )
