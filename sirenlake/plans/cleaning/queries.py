"""Queries that apply the full cleaning pipeline or individual rules to ``raw_incidents``."""

from pyspark.sql import DataFrame, SparkSession

from sirenlake.functions.response import seconds_to_minutes
from sirenlake.operators import cleaning
from sirenlake.plans.cleaning.jobs import (
    SavedCleanTable,
    publish_clean_table,
    write_quarantine,
)
from sirenlake.schema import EVENT_ID, FEATURE_COLUMNS
from sirenlake.sources.filesystem import FileSystem
from sirenlake.sources.scratch import scratch_folder
from sirenlake.sources.tables import read_raw_incidents


def clean_incidents(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and verify the clean table, with response time, calendar features and label."""
    base_dir = output_dir or scratch_folder(spark)
    cleaned = cleaning.clean(read_raw_incidents(spark, tables_dir))
    return publish_clean_table(cleaned, f"{base_dir}/clean").frame


def query_saved_clean_table(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the response reports on the saved clean table, building it first if it is missing."""
    path = f"{output_dir or scratch_folder(spark)}/clean"
    if not FileSystem(spark, path).exists(f"{path}/_SUCCESS"):
        publish_clean_table(cleaning.clean(read_raw_incidents(spark, tables_dir)), path)
    table = SavedCleanTable(spark, path)
    table.overview()
    return table.standing_figures()


def quarantine_rejected_rows(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the rows that fail cleaning, each with the rule that rejected it."""
    base_dir = output_dir or scratch_folder(spark)
    return write_quarantine(
        read_raw_incidents(spark, tables_dir), f"{base_dir}/quarantine"
    ).frame


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the rows remaining after each cleaning rule."""
    return cleaning.funnel(read_raw_incidents(spark, tables_dir))


def cleaning_loss_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows dropped per incident type, to show how cleaning biases reports and models."""
    return cleaning.cleaning_loss_by(read_raw_incidents(spark, tables_dir))


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the six model features, the response time and the label of each clean incident."""
    cleaned = cleaning.clean(read_raw_incidents(spark, tables_dir))
    return cleaned.select(*FEATURE_COLUMNS, "response_time_mins", "slow_response")


def drop_missing_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the records that have a borough, a type and a date, whether or not a unit arrived."""
    return read_raw_incidents(spark, tables_dir).where(cleaning.has_keys())


def response_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the minutes from dispatch to arrival, without filtering out implausible values."""
    raw = read_raw_incidents(spark, tables_dir)
    complete = raw.where(cleaning.has_keys() & cleaning.has_timestamps())
    with_seconds = cleaning.with_response_seconds(complete)
    minutes = seconds_to_minutes("response_seconds").alias("response_time_mins")
    return with_seconds.select(EVENT_ID, "disp_ts", "arrivd_ts", minutes)


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive hour, weekday and the night and weekend flags for every call, clean or not."""
    raw = read_raw_incidents(spark, tables_dir)
    return cleaning.with_calendar_features(
        raw.select(EVENT_ID, "incident_date", "incident_time")
    )
