"""Queries that apply ``incident_revisions`` to stores built from ``raw_incidents``.

An existing store in ``output_dir`` is updated incrementally, so these can run as nightly jobs.
"""

from pyspark.sql import DataFrame, SparkSession

from sirenlake.operators.revisions import CleanStore, RawStore, summarize_column_changes
from sirenlake.sources.scratch import scratch_folder
from sirenlake.sources.tables import read_raw_incidents, read_table


def revision_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview a merge by summarizing the values it would fill, clear or correct in each column."""
    revisions_df = read_table(spark, tables_dir, "incident_revisions")
    return summarize_column_changes(read_raw_incidents(spark, tables_dir), revisions_df)


def merge_revisions(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert corrected and late-arriving records into the stored raw table and return it."""
    store = RawStore(spark, f"{output_dir or scratch_folder(spark)}/raw_store")
    store.create_if_absent(read_raw_incidents(spark, tables_dir))
    store.merge(read_table(spark, tables_dir, "incident_revisions"))
    return store.read()


def refresh_clean_days(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the revised days in the clean store and compare each day with the initial load."""
    store = CleanStore(spark, f"{output_dir or scratch_folder(spark)}/clean_store")
    store.create_if_absent(read_raw_incidents(spark, tables_dir))
    store.refresh(read_table(spark, tables_dir, "incident_revisions"))
    return store.changes_since(version=1)
