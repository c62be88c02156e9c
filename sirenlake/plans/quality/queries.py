"""Data quality queries over ``raw_incidents`` and ``incident_feed`` before cleaning."""

from pyspark.sql import DataFrame, SparkSession

from sirenlake.operators import delivery, duplicates, profiling, repair, sketches
from sirenlake.schema import OVERVIEW_COLUMNS
from sirenlake.sources.tables import read_raw_incidents, read_table

PREVIEW_ROWS = 10


def project_incident_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select the seven overview columns (id, type, time and location) from the raw records."""
    return read_raw_incidents(spark, tables_dir).select(*OVERVIEW_COLUMNS)


def preview_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview ten arbitrary records, scanning only as much of the table as needed."""
    return project_incident_columns(spark, tables_dir).limit(PREVIEW_ROWS)


def blank_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the null, empty and space-only values in each column."""
    return profiling.blank_profile(read_raw_incidents(spark, tables_dir))


def quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count total rows and rows missing a borough, type, arrival time or dispatch time."""
    return profiling.scorecard(read_raw_incidents(spark, tables_dir))


def arrival_coverage_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count records with and without an arrival time per borough."""
    return profiling.arrival_coverage(read_raw_incidents(spark, tables_dir))


def format_validity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the date, time and grid coordinate strings that would silently parse to null."""
    return profiling.format_validity(read_raw_incidents(spark, tables_dir))


def approx_distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every column."""
    return sketches.distinct_profile(read_raw_incidents(spark, tables_dir))


def code_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that each radio code maps to one type description and each precinct to one borough."""
    return profiling.code_name_conflicts(read_raw_incidents(spark, tables_dir))


def repair_blank_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impute blank boroughs and types from the precinct and radio code where possible."""
    return repair.impute_blank_names(read_raw_incidents(spark, tables_dir))


def repeated_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find duplicate event ids and the columns in which their records differ."""
    return duplicates.find_duplicate_keys(read_raw_incidents(spark, tables_dir))


def one_row_per_incident(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the export by event id so that duplicates do not inflate counts."""
    return duplicates.one_row_per_incident(read_raw_incidents(spark, tables_dir))


def feed_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile message latency per incident stage to help choose streaming watermark delays."""
    return delivery.delay_profile(read_table(spark, tables_dir, "incident_feed"))


def feed_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the hours in which most messages were delayed, causing streaming metrics to lag."""
    return delivery.detect_outages(read_table(spark, tables_dir, "incident_feed"))
