"""Detection of call bursts from a single location."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, timestamp_seconds, when
from pyspark.sql.streaming import DataStreamWriter

from sirenlake.functions.evaluation import evaluate_once
from sirenlake.functions.formats import MINUTE, floor_to, is_located, parse_seconds
from sirenlake.operators.messages import usable_messages
from sirenlake.schema import EVENT_ID
from sirenlake.sources.scratch import stage
from sirenlake.streaming.clock import is_timely
from sirenlake.streaming.job import StreamJob, cached
from sirenlake.streaming.sinks import UpsertTable

# Maximum gap between consecutive calls in the same burst.
BURST_GAP_SECONDS = 30 * MINUTE

_LOCATION_KEY = ["geo_cd_x", "geo_cd_y"]
_SPAN_COLUMNS = ["first_call", "last_call"]


class CallBurstsJob(StreamJob):
    """Detects call bursts that involve two or more incidents, using only timely messages.

    The table has one row per burst and incident. Each batch sessionizes its own calls, and the
    merge combines bursts at the same location that are within the maximum gap of each other. The
    result is independent of message order, and a batch never looks up stored state, even for a
    long-running burst at a busy location.

    Spark's session windows would emit a burst only after it ends, and would cause skew by sending
    all calls from a busy location to one task.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.bursts = UpsertTable(
            spark,
            f"{output_dir}/bursts",
            f"geo_cd_x string, geo_cd_y string, {EVENT_ID} string, first_call long, last_call long",
            _merge_bursts,
        )

    def read(self) -> DataFrame:
        """Return both completed and ongoing bursts."""
        first, last = (
            timestamp_seconds(name).alias(f"{name}_at") for name in _SPAN_COLUMNS
        )
        bursts = self.bursts.read().groupBy(*_LOCATION_KEY, first, last)
        return bursts.agg(count("*").alias("incidents")).where("incidents >= 2")

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        return _timely_calls(source).writeStream.foreachBatch(self._process)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch.distinct()) as calls:
            self.bursts.upsert(calls, batch_id)


def _merge_bursts(spans: DataFrame) -> DataFrame:
    bucketed = spans.withColumn("slot", floor_to("first_call", BURST_GAP_SECONDS))
    burst_bounds = stage(_sessionize_slots(bucketed)).for_join()
    return (
        bucketed.drop(*_SPAN_COLUMNS)
        .join(burst_bounds, [*_LOCATION_KEY, "slot"])
        .drop("slot")
        .distinct()
    )


def _timely_calls(feed: DataFrame) -> DataFrame:
    """Return each timely call as its own burst, with ``first_call`` and ``last_call`` in epoch seconds."""
    located = usable_messages(feed, [*_LOCATION_KEY, "add_ts"]).where(is_located())
    return (
        evaluate_once(located, entered=parse_seconds("add_ts"))
        .where(is_timely("entered"))
        .selectExpr(
            *_LOCATION_KEY, EVENT_ID, "entered AS first_call", "entered AS last_call"
        )
    )


def _sessionize_slots(bucketed: DataFrame) -> DataFrame:
    """Return the enclosing burst's ``first_call`` and ``last_call`` for each location and slot.

    Spans that start in the same half-hour slot always share a burst, so gaps are only checked
    between slots. This limits each location's window to 48 rows a day, regardless of call volume.
    """
    window = Window.partitionBy(*_LOCATION_KEY).orderBy("slot")
    previous_end = F.max("latest").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = col("earliest") - previous_end <= BURST_GAP_SECONDS
    return (
        bucketed.groupBy(*_LOCATION_KEY, "slot")
        .agg(F.min("first_call").alias("earliest"), F.max("last_call").alias("latest"))
        .withColumn("opening", when(is_within_gap, None).otherwise(col("earliest")))
        .withColumn("first_call", F.max("opening").over(window))
        .withColumn(
            "last_call",
            F.max("latest").over(Window.partitionBy(*_LOCATION_KEY, "first_call")),
        )
        .select(*_LOCATION_KEY, "slot", "first_call", "last_call")
    )
