"""Data quality profiles and audits for raw files and stored tables."""
