"""Readers for raw files and stored tables, and the warehouse that jobs write to."""
