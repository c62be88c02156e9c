"""Reconciling the quote-aware CSV reader with the plain-text reader on the same export files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from sirenlake.functions.missing import is_empty
from sirenlake.schema import INCIDENT_COLUMNS


def reconcile_readers(csv_records: DataFrame, text_rows: DataFrame) -> DataFrame:
    """Count each reader's rows and missing arrivals, and the matching rows, per ``file_name``.

    Both inputs include header rows, flagged by ``is_header``. These are excluded from all counts
    but keep header-only files in the result. ``''`` and null are treated as equal, and a duplicate
    row matches as many times as it appears in both inputs.
    """
    return (
        _fingerprints(csv_records, "csv")
        .union(_fingerprints(text_rows, "text"))
        .groupBy("file_name", "fingerprint", "lacks_arrival")
        .agg(
            expr("count_if(reading = 'csv') AS csv_copies"),
            expr("count_if(reading = 'text') AS text_copies"),
        )
        .groupBy("file_name")
        .agg(
            expr("sum(csv_copies) AS csv_rows"),
            expr("sum(text_copies) AS text_rows"),
            expr("sum(least(csv_copies, text_copies)) AS agreeing_rows"),
            expr("sum(if(lacks_arrival, csv_copies, 0)) AS csv_missing_arrival"),
            expr("sum(if(lacks_arrival, text_copies, 0)) AS text_missing_arrival"),
        )
    )


def _fingerprints(df: DataFrame, reader_name: str) -> DataFrame:
    # Shuffle a SHA-256 digest instead of the full row. A comma separator is safe here: the text
    # reader never produces a value containing a comma, so such a row cannot match across readers.
    values = ", ".join(f"coalesce({name}, '')" for name in INCIDENT_COLUMNS)
    return df.select(
        "file_name",
        expr(f"unhex(sha2(concat_ws(',', {values}), 256)) AS fingerprint"),
        is_empty("arrivd_ts").alias("lacks_arrival"),
        when(~col("is_header"), reader_name).alias("reading"),
    )
