"""Jobs that ingest raw data into the warehouse and maintain its tables."""
