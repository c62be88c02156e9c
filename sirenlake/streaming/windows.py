"""Per-borough aggregates over event-time windows.

Several messages can report the same incident event, so events are deduplicated before counting.
The hourly counts job tracks events for open windows in streaming state, which the watermark evicts.
The slow rate job tracks them in a ledger, so it accepts messages in any order. Each batch upserts
its new events into the stored window totals, which keeps open windows up to date.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, expr, window
from pyspark.sql.streaming import DataStreamWriter

from sirenlake.functions.evaluation import evaluate_once
from sirenlake.functions.formats import parse_seconds
from sirenlake.functions.missing import is_empty
from sirenlake.functions.response import slow_flag
from sirenlake.operators.cleaning import KEY_COLUMNS, is_clean
from sirenlake.operators.messages import usable_messages
from sirenlake.schema import EVENT_ID
from sirenlake.streaming.clock import WATERMARK_DELAY_SECONDS, is_timely
from sirenlake.streaming.job import StreamJob, cached
from sirenlake.streaming.sinks import Ledger, UpsertTable, sum_by_keys

WATERMARK_DELAY = f"{WATERMARK_DELAY_SECONDS} seconds"


def deduplicate_stream(stream: DataFrame, *keys: Column | str) -> DataFrame:
    """Emit each distinct key once, in the first batch containing it. Requires update output mode.

    ``dropDuplicates`` would shuffle every duplicate of a key to one task. This aggregation combines
    duplicates map-side, and each batch emits the keys it updated. In a stream,
    ``current_timestamp`` identifies the micro-batch, so a key with a single batch timestamp is new.
    """
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(expr("min(batch_time) = max(batch_time) AS is_new"))
        .where("is_new")
        .drop("is_new")
    )


class HourlyCountsJob(StreamJob):
    """Counts incidents by borough and hourly window of entry time, using only on-time messages."""

    needs_broker_order = True

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.counts = UpsertTable(
            spark,
            f"{output_dir}/hours",
            "window_start timestamp, boro_nm string, incidents long",
            sum_by_keys("window_start", "boro_nm"),
        )

    def read(self) -> DataFrame:
        return self.counts.read()

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        messages = usable_messages(source, ["boro_nm", "add_ts"]).where(
            ~is_empty("boro_nm")
        )
        calls = (
            evaluate_once(messages, entered=parse_seconds("add_ts"))
            .where(is_timely("entered"))
            .selectExpr(EVENT_ID, "boro_nm", "timestamp_seconds(entered) AS entered_at")
            .withWatermark("entered_at", WATERMARK_DELAY)
        )
        new_incidents = deduplicate_stream(
            calls, window("entered_at", "1 hour"), "boro_nm", EVENT_ID
        ).selectExpr("window.start AS window_start", "boro_nm", "1L AS incidents")
        return new_incidents.writeStream.outputMode("update").foreachBatch(
            self.counts.upsert
        )


class SlidingSlowRateJob(StreamJob):
    """Aggregates responses by borough in 60-minute arrival-time windows with a 15-minute slide."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._responses = Ledger(
            spark,
            f"{output_dir}/responses",
            f"{EVENT_ID} string, boro_nm string, response_seconds long, arrived_at timestamp",
            "arrived_at",
        )
        self.totals = UpsertTable(
            spark,
            f"{output_dir}/windows",
            "window_start timestamp, boro_nm string, responses long, seconds long, slow long",
            sum_by_keys("window_start", "boro_nm"),
        )

    def read(self) -> DataFrame:
        return self.totals.read().selectExpr(
            "window_start",
            "boro_nm",
            "responses",
            "seconds / responses AS avg_seconds",
            "slow / responses AS slow_share",
        )

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        messages = usable_messages(source, [*KEY_COLUMNS, "disp_ts", "arrivd_ts"])
        arrivals = (
            evaluate_once(
                messages,
                dispatched=parse_seconds("disp_ts"),
                arrived=parse_seconds("arrivd_ts"),
            )
            .withColumn("response_seconds", expr("arrived - dispatched"))
            .where(is_clean() & is_timely("arrived"))
            .selectExpr(
                EVENT_ID,
                "boro_nm",
                "response_seconds",
                "timestamp_seconds(arrived) AS arrived_at",
            )
        )
        return arrivals.writeStream.foreachBatch(self._process)

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct()) as responses:
            stored = self._responses.stored_around(responses, batch_id)
            new_responses = responses.join(stored, responses.columns, "left_anti")
            self._responses.upsert(new_responses, batch_id)
            window_deltas = new_responses.select(
                window("arrived_at", "60 minutes", "15 minutes")["start"].alias(
                    "window_start"
                ),
                "boro_nm",
                expr("1L AS responses"),
                col("response_seconds").alias("seconds"),
                slow_flag("response_seconds").cast("long").alias("slow"),
            )
            self.totals.upsert(window_deltas, batch_id)
