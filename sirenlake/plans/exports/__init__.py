"""CSV export ingestion: landing, parsing, cleaning and warehouse reports."""
