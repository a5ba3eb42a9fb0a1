"""Short-term rental occupancy on Spark: ingestion, feature tables, reports, models and streaming."""

__version__ = "0.1.0"
