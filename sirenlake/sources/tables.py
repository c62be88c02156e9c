"""Input table readers. Each table is a ``<name>.parquet`` file or folder in the tables folder."""

from pyspark.sql import DataFrame, SparkSession

from sirenlake.schema import (
    EXPORT_LINES_SCHEMA,
    FEED_SCHEMA,
    INCIDENT_SCHEMA,
    REVISION_SCHEMA,
)
from sirenlake.sources.parquet import read_parquet

TABLE_SCHEMAS = {
    "raw_incidents": INCIDENT_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
    "incident_feed": FEED_SCHEMA,
    "incident_revisions": REVISION_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{str(tables_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_parquet(spark, TABLE_SCHEMAS[name], table_path(tables_dir, name))


def read_raw_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_incidents")
