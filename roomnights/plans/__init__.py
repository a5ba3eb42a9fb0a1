"""Data models that transform the warehouse tables into feature tables."""
