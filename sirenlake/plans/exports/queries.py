"""Queries over ``export_lines``, the table that stores one row per line of each export file.

All queries except the header check land the files in ``<output_dir>/raw`` and read that folder.
"""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from sirenlake.operators.headers import header_schema
from sirenlake.operators.profiling import column_profile
from sirenlake.plans.exports import jobs
from sirenlake.sources.catalog import register_raw_folder, use_database
from sirenlake.sources.csv_exports import read_csv_by_header, read_csv_exports
from sirenlake.sources.delimited import read_delimited
from sirenlake.sources.landing import (
    land_files,
    landing_report,
    with_file_ids,
    with_file_names,
)
from sirenlake.sources.parquet import write_verified
from sirenlake.sources.scratch import scratch_folder
from sirenlake.sources.tables import read_table


def land_raw_files(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the exports unchanged in the raw folder and report byte and line counts per file."""
    lake_dir = _land_exports(spark, tables_dir, output_dir)
    return with_file_ids(landing_report(spark, f"{lake_dir}/raw"))


def csv_simple_scan(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scan the exports as one record per line, taking column names from one file's header."""
    return read_csv_by_header(
        spark, f"{_land_exports(spark, tables_dir, output_dir)}/raw"
    )


def csv_ingest_bronze(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the quoted, multi-line exports into a bronze Parquet table for downstream jobs."""
    lake_dir = _land_exports(spark, tables_dir, output_dir)
    records_df = with_file_ids(read_csv_exports(spark, f"{lake_dir}/raw"))
    return write_verified(records_df, f"{lake_dir}/bronze").frame


def delimited_text_scan(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the exports like a warehouse text table, splitting on every comma, even in quotes."""
    return with_file_ids(
        read_delimited(spark, f"{_land_exports(spark, tables_dir, output_dir)}/raw")
    )


def csv_to_clean_table(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the cleaning job end to end, from the CSV files to the verified clean table."""
    lake_dir = _land_exports(spark, tables_dir, output_dir)
    return jobs.clean_csv_folder(spark, f"{lake_dir}/raw", lake_dir).table


def clean_by_header_name(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean exports with differing schemas, resolving each file's columns by header name."""
    lake_dir = _land_exports(spark, tables_dir, output_dir)
    return with_file_ids(
        jobs.clean_csv_folder_by_name(spark, f"{lake_dir}/raw", lake_dir).records
    )


def external_table_reports(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register the raw folder as an external table and run the five standard reports on it."""
    lake_dir = _land_exports(spark, tables_dir, output_dir)
    return jobs.report_on_raw_folder(
        spark, f"{lake_dir}/raw", _database_name(lake_dir), f"{lake_dir}/database"
    )


def shared_catalog_table(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register the raw folder in the catalog and profile its 18 columns from a second session.

    The view is registered before the files land, and the second session registers nothing.
    """
    lake_dir = output_dir or scratch_folder(spark)
    use_database(spark, _database_name(lake_dir), f"{lake_dir}/database")
    register_raw_folder(spark, f"{lake_dir}/raw")
    _land_exports(spark, tables_dir, lake_dir)
    return column_profile(
        spark.newSession().table(f"{_database_name(lake_dir)}.incidents")
    )


def reader_disagreement(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report per-file differences between the quote-aware and plain delimited readers."""
    lake_dir = _land_exports(spark, tables_dir, output_dir)
    return with_file_ids(jobs.reconcile_raw_folder(spark, f"{lake_dir}/raw"))


def export_header_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each file's header columns, flagging unexpected or duplicate names."""
    return header_schema(read_table(spark, tables_dir, "export_lines"))


def _land_exports(spark: SparkSession, tables_dir: str, output_dir: str | None) -> str:
    lake_dir = output_dir or scratch_folder(spark)
    land_files(
        with_file_names(read_table(spark, tables_dir, "export_lines")),
        f"{lake_dir}/raw",
    )
    return lake_dir


def _database_name(lake_dir: str) -> str:
    return f"dispatch_{sha256(lake_dir.encode()).hexdigest()[:12]}"
