"""Weather forecast accuracy metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    datediff,
    max_by,
    sqrt,
    struct,
)

from roomnights.functions.dates import utc_date
from roomnights.schemas import HISTORICAL


def forecast_errors(daily_weather: DataFrame, measure: str = "temp_mean") -> DataFrame:
    """Compute MAE and RMSE of the ``measure`` forecasts against the latest observed value, by lead time in days."""
    non_null_rows = daily_weather.filter(col(measure).isNotNull())
    is_observed = col("source") == HISTORICAL
    latest_value = max_by(measure, struct("ingested_at", "response_id", "position"))
    daily_actuals = (
        non_null_rows.filter(is_observed)
        .groupBy("date")
        .agg(latest_value.alias("truth"))
    )
    error = col(measure) - col("truth")
    return (
        non_null_rows.filter(~is_observed)
        .withColumn("lead_days", datediff("date", utc_date("ingested_at")))
        .filter(col("lead_days") >= 0)
        .join(broadcast(daily_actuals), "date")
        .groupBy("lead_days")
        .agg(
            count("*").alias("n_compared"),
            avg(F.abs(error)).alias("mean_abs_error"),
            sqrt(avg(error * error)).alias("rms_error"),
        )
    )
