"""Queries over the grid coordinates in ``raw_incidents``."""

from pyspark.sql import DataFrame, SparkSession

from sirenlake.operators import hotspots, locations, related_calls, sketches, staging
from sirenlake.sources.parquet import write_verified
from sirenlake.sources.scratch import scratch_folder
from sirenlake.sources.tables import read_raw_incidents


def approx_frequent_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the locations that account for a large share of all calls (heavy hitters)."""
    return locations.find_frequent_locations(read_raw_incidents(spark, tables_dir))


def approx_location_rollup(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily location sketches and estimate distinct locations by day, month and overall."""
    lake_dir = output_dir or scratch_folder(spark)
    daily_df = sketches.daily_location_sketches(read_raw_incidents(spark, tables_dir))
    return sketches.roll_up_locations(
        write_verified(daily_df, f"{lake_dir}/daily_locations").frame
    )


def hotspot_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find grid cells with high incident density and merge adjacent ones into regions."""
    return hotspots.find_hotspot_regions(read_raw_incidents(spark, tables_dir))


def related_call_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group calls that likely report the same emergency: same type, close in location and time."""
    return related_calls.group_related_calls(read_raw_incidents(spark, tables_dir))


def staging_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster incident locations to choose 25 staging points for response units."""
    return staging.fit_staging_points(read_raw_incidents(spark, tables_dir))
