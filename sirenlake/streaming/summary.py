"""Incrementally maintained response report metrics over historical and streaming data."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from sirenlake.functions.response import minutes_to_hundredths
from sirenlake.operators.cleaning import (
    KEY_COLUMNS,
    clean,
    is_clean,
    with_features,
    with_response_seconds,
)
from sirenlake.operators.messages import (
    STAGE_TIMESTAMPS,
    reported_stage,
    usable_messages,
)
from sirenlake.schema import EVENT_ID
from sirenlake.sources.parquet import read_parquet
from sirenlake.sources.scratch import stage
from sirenlake.streaming.incidents import furthest_reports
from sirenlake.streaming.job import StreamJob
from sirenlake.streaming.sinks import UpsertTable, sum_by_keys

_GROUP_KEY = ["boro_nm", "hour_of_day"]
_GROUP_SCHEMA = "boro_nm string, hour_of_day int"
_RECORD_SCHEMA = (
    f"{EVENT_ID} string, {_GROUP_SCHEMA}, slow_response int, hundredths long"
)
_ID_RANGES = 32


class ResponseSummaryJob(StreamJob):
    """Aggregates clean records by borough and hour of day.

    The highest-ranked message for an event ID supersedes all earlier records for that ID. Each
    batch retracts the previous contributions of its IDs and adds the new ones, so it can insert,
    update, regroup or delete a contribution. History is written as summary batch 0, and
    micro-batch n as summary batch n + 1.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._history = f"{output_dir}/history"
        self._winners = UpsertTable(
            spark,
            f"{output_dir}/winners",
            f"{_RECORD_SCHEMA}, is_clean boolean, stage int, received_at timestamp, msg_id long",
            furthest_reports,
        )
        counters = (
            "incidents long, live_incidents long, slow_count long, hundredths long"
        )
        self.summary = UpsertTable(
            spark,
            f"{output_dir}/summary",
            f"{_GROUP_SCHEMA}, {counters}",
            sum_by_keys(*_GROUP_KEY),
        )

    def has_history(self) -> bool:
        return self.summary.latest_batch() >= 0

    def load_history(self, raw_df: DataFrame) -> None:
        """Initialise the summary from historical records. Call once, before the first batch."""
        if self.has_history():
            raise FileExistsError(f"{self.summary.path} has already been started")
        records = clean(raw_df).withColumn("hundredths", minutes_to_hundredths())
        records = records.select(*StructType.fromDDL(_RECORD_SCHEMA).names)
        records.sortWithinPartitions(EVENT_ID).write.mode("overwrite").parquet(
            self._history
        )
        self.summary.upsert(
            _signed_deltas(self._read_history(), sign=1, is_live=False), 0
        )

    def read(self) -> DataFrame:
        mean = expr("hundredths / (100 * incidents)")
        return (
            self.summary.read().withColumn("avg_response_mins", mean).drop("hundredths")
        )

    def _read_history(self) -> DataFrame:
        return read_parquet(
            self.spark, StructType.fromDDL(_RECORD_SCHEMA), self._history
        )

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        if not self.has_history():
            raise FileNotFoundError(f"load the history of {self.summary.path} first")
        messages = usable_messages(
            source, [*KEY_COLUMNS, "incident_time", *STAGE_TIMESTAMPS[1:]]
        )
        flagged = with_response_seconds(messages).withColumn("is_clean", is_clean())
        reports = with_features(flagged).withColumns(
            {"hundredths": minutes_to_hundredths(), "stage": reported_stage()}
        )
        return reports.select(*self._winners.schema.names).writeStream.foreachBatch(
            self._process
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        reports = stage(furthest_reports(batch_df))
        id_filter = _id_range_filter(reports.frame)

        def match_ids(stored: DataFrame) -> DataFrame:
            return stored.where(id_filter).join(
                reports.for_join(EVENT_ID), EVENT_ID, "left_semi"
            )

        prior = stage(
            furthest_reports(match_ids(self._winners.unmerged(before=batch_id)))
        )
        current = furthest_reports(prior.frame.unionByName(reports.frame))
        replaced = match_ids(self._read_history()).join(
            prior.for_join(EVENT_ID), EVENT_ID, "anti"
        )
        deltas = (
            _signed_deltas(current.where("is_clean"), sign=1, is_live=True)
            .union(_signed_deltas(prior.frame.where("is_clean"), sign=-1, is_live=True))
            .union(_signed_deltas(replaced, sign=-1, is_live=False))
        )
        self._winners.upsert(reports.frame, batch_id)
        self.summary.upsert(deltas, batch_id + 1)


def _signed_deltas(records: DataFrame, sign: int, is_live: bool) -> DataFrame:
    return records.selectExpr(
        *_GROUP_KEY,
        f"{sign}L AS incidents",
        f"{sign * is_live}L AS live_incidents",
        f"{sign}L * slow_response AS slow_count",
        f"{sign}L * hundredths AS hundredths",
    )


def _id_range_filter(reports: DataFrame) -> Column:
    """Build a range predicate covering the batch's IDs, so scans can skip older IDs' row groups."""
    prefix_bucket = expr(f"pmod(xxhash64(left({EVENT_ID}, 4)), {_ID_RANGES})")
    ranges = (
        reports.groupBy(prefix_bucket).agg(F.min(EVENT_ID), F.max(EVENT_ID)).collect()
    )
    return reduce(
        or_, (col(EVENT_ID).between(*bounds) for _, *bounds in ranges), lit(False)
    )
