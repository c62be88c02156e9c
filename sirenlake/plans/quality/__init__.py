"""Profiling and data quality checks for the raw table and the feed."""
