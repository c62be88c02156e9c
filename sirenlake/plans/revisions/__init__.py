"""Incremental updates to stored tables from corrected and late-arriving records."""
