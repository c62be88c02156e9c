"""Readers and writers: export files, the catalog, Parquet tables and shared scratch space."""
