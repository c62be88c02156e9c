"""Upsert re-exported records into the stored raw and clean tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    posexplode,
    struct,
    trunc,
)
from pyspark.sql.types import StructType

from sirenlake.functions.formats import parse_date, utc_date
from sirenlake.functions.missing import is_blank
from sirenlake.functions.response import minutes_to_seconds
from sirenlake.operators.cleaning import clean
from sirenlake.operators.duplicates import deduplicate_by_key
from sirenlake.schema import CLEAN_SCHEMA, EVENT_ID, INCIDENT_COLUMNS, REVISION_SCHEMA
from sirenlake.sources.partitioned import PartitionedTable
from sirenlake.sources.scratch import StagedFrame, stage

_PRECEDENCE = ("exported_at", "revision_id")


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision per non-blank event id, by export time and then revision id."""
    return deduplicate_by_key(
        revisions.where(~is_blank(EVENT_ID)), [EVENT_ID], _PRECEDENCE
    )


def summarize_column_changes(raw: DataFrame, revisions: DataFrame) -> DataFrame:
    """Count the changes per column between raw records and their latest revisions.

    A value is ``filled_in`` if it was blank, ``withdrawn`` if it becomes blank, and ``corrected``
    if it changes from one non-blank value to another.
    """
    value_columns = [name for name in INCIDENT_COLUMNS if name != EVENT_ID]
    latest = stage(latest_revisions(revisions).drop(*_PRECEDENCE))
    revised = latest.for_join().select(EVENT_ID, array(*value_columns).alias("revised"))
    old_blank = is_blank("old")
    new_blank = is_blank("new")
    return (
        raw.join(revised, EVENT_ID)
        .select("revised", posexplode(array(*value_columns)).alias("place", "old"))
        .withColumn("new", get("revised", "place"))
        .groupBy(get(lit(value_columns), "place").alias("column_name"))
        .agg(
            count("*").alias("replaced_rows"),
            count_if(old_blank & ~new_blank).alias("filled_in"),
            count_if(~old_blank & new_blank).alias("withdrawn"),
            count_if(~old_blank & ~new_blank & expr("old <> new")).alias("corrected"),
        )
    )


def _filter_unapplied_revisions(
    revisions: DataFrame, applied: DataFrame
) -> StagedFrame:
    """Stage the latest revision per id, unless the same or a newer one was already applied."""
    version = struct(*_PRECEDENCE)
    return stage(
        latest_revisions(revisions)
        .join(applied.select(EVENT_ID, version.alias("applied")), EVENT_ID, "left")
        .where(col("applied").isNull() | (version > col("applied")))
        .drop("applied")
    )


class RawStore:
    """The raw incident table, with support for upserting revisions.

    The table is partitioned by record creation week. Revisions affect recent records, so a merge
    rewrites only a few partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(
            spark, f"{path}/incidents", REVISION_SCHEMA, "create_week"
        )
        self.quarantine = PartitionedTable(
            spark, f"{path}/quarantine", REVISION_SCHEMA, "export_day"
        )

    def create_if_absent(self, raw: DataFrame) -> None:
        unrevised = raw.selectExpr(
            "*", "bigint(NULL) AS revision_id", "timestamp_seconds(NULL) AS exported_at"
        )
        self.table.create_if_absent(self._by_week(unrevised))

    def merge(self, revisions: DataFrame) -> None:
        """Upsert the latest revision per event id, replacing all stored rows with that id.

        Each stored row tracks its source revision and is replaced only by a newer one, so merging
        is idempotent and independent of batching and order. Revisions without an event id are
        quarantined.
        """
        missing_id = stage(revisions.where(is_blank(EVENT_ID)))
        if missing_id.rows:
            with_export_day = missing_id.frame.withColumn(
                "export_day", utc_date("exported_at")
            )
            self.quarantine.replace_rows("revision_id", missing_id, with_export_day)

        pending = _filter_unapplied_revisions(
            revisions, self.table.read().where("revision_id IS NOT NULL")
        )
        if pending.rows:
            self.table.replace_rows(EVENT_ID, pending, self._by_week(pending.frame))

    def read(self) -> DataFrame:
        """Read the 18 string columns, ``revision_id`` and ``exported_at`` (null if unrevised)."""
        return self.table.read().drop(self.table.partition)

    def _by_week(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            self.table.partition, trunc(parse_date("create_date"), "week")
        )


class CleanStore:
    """The clean table, partitioned by ``incident_day``; invalid dates go to the null partition."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(spark, path, CLEAN_SCHEMA, "incident_day")
        applied_schema = StructType(
            [REVISION_SCHEMA[name] for name in (EVENT_ID, *_PRECEDENCE)]
        )
        self.applied = PartitionedTable(
            spark, f"{path}/applied", applied_schema, "export_day"
        )

    def create_if_absent(self, raw: DataFrame) -> None:
        self.table.create_if_absent(self._clean_by_day(raw))

    def refresh(self, revisions: DataFrame) -> None:
        """Replace the rows of each revised id with the result of cleaning its latest revision.

        This can insert, update, delete or move a row; only affected partitions are rewritten. The
        applied revision is tracked per id, even if it produced no clean row, and only a newer one
        supersedes it, so refreshing is idempotent and independent of batching and order. Revisions
        are marked as applied after their rows are written, so an interrupted call is safe to retry.
        """
        pending = _filter_unapplied_revisions(revisions, self.applied.read())
        if pending.rows:
            cleaned = self._clean_by_day(pending.frame.drop(*_PRECEDENCE))
            self.table.replace_rows(EVENT_ID, pending, cleaned)
            applied_revisions = pending.frame.select(EVENT_ID, *_PRECEDENCE)
            with_export_day = applied_revisions.withColumn(
                "export_day", utc_date("exported_at")
            )
            self.applied.replace_rows(EVENT_ID, pending, with_export_day)

    def changes_since(self, version: int) -> DataFrame:
        """Return daily row counts at ``version`` and current rows, slow rows and total seconds."""
        before = self.table.read(version).selectExpr(
            "incident_day", "false AS is_current"
        )
        after = self.table.read().select(
            "incident_day",
            lit(True).alias("is_current"),
            "slow_response",
            minutes_to_seconds().alias("seconds"),
        )
        return (
            after.unionByName(before, allowMissingColumns=True)
            .groupBy("incident_day")
            .agg(
                expr("count_if(NOT is_current) AS rows_before"),
                expr("count_if(is_current) AS rows_after"),
                expr("count_if(slow_response = 1) AS slow_after"),
                expr("coalesce(sum(seconds), 0) AS seconds_after"),
            )
        )

    def _clean_by_day(self, raw: DataFrame) -> DataFrame:
        return clean(raw).withColumn(self.table.partition, parse_date("incident_date"))
