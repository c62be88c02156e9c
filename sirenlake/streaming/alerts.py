"""Alerts for dispatches that exceed the slow-response threshold with no arrival or closure reported."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    expr,
    lit,
    struct,
    timestamp_seconds,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from sirenlake.functions.evaluation import evaluate_once
from sirenlake.functions.formats import is_timestamp, parse_seconds
from sirenlake.functions.response import SLOW_SECONDS
from sirenlake.operators.messages import usable_messages
from sirenlake.schema import EVENT_ID
from sirenlake.streaming.clock import OUT_OF_ORDER_SECONDS
from sirenlake.streaming.job import StreamJob, cached
from sirenlake.streaming.sinks import BatchTable, Ledger, UpsertTable, sum_by_keys

_DISPATCH_KEY = [EVENT_ID, "dispatched_at"]
_DISPATCH_SCHEMA = f"{EVENT_ID} string, dispatched_at timestamp"
_ALERT_COLUMNS = [*_DISPATCH_KEY, "boro_nm", "alert_at"]
_ALERT_SCHEMA = f"{_DISPATCH_SCHEMA}, boro_nm string, alert_at timestamp"
_DEADLINE = f"timestamp_seconds(unix_seconds(dispatched_at) + {SLOW_SECONDS})"

# Sentinel in epoch microseconds. With either sign, it is outside the range of valid timestamps.
_UNBOUNDED_MICROS = 10**18


class OverdueAlertsJob(StreamJob):
    """Writes one alert per unanswered dispatch as soon as broker time passes its deadline.

    A dispatch is keyed by event id and dispatch time. A ledger stores the state that determines
    its alert: whether it was answered, and its first message. Both merge in any order. Each batch
    looks up the dispatches that it references or whose deadline it passes, and writes the changes
    to their alerts. If messages arrive in broker order, each alert is written once. An out-of-order
    message can also retract or correct an alert, using a row with ``change`` -1.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.alerts = UpsertTable(
            spark,
            f"{output_dir}/alerts",
            f"{_ALERT_SCHEMA}, change long",
            sum_by_keys(*_ALERT_COLUMNS),
        )
        self.final_alerts = BatchTable(
            spark, f"{output_dir}/final_alerts", _ALERT_SCHEMA
        )
        self._dispatches = Ledger(
            spark,
            f"{output_dir}/dispatches",
            f"{_DISPATCH_SCHEMA}, answered boolean,"
            " first_message struct<received_at timestamp, msg_id long, boro_nm string>",
            "dispatched_at",
            _merge_dispatch_reports,
        )

    def read(self) -> DataFrame:
        final_alerts = self.final_alerts.read_batch(self.alerts.latest_batch())
        return self.alerts.read().drop("change").union(final_alerts)

    def finish(self) -> None:
        """Write the remaining alerts for a drained feed, treating all deadlines as expired.

        These alerts are valid only until the next batch, so they are re-evaluated if the feed resumes.
        """
        latest_id = self.alerts.latest_batch()
        if latest_id >= 0 and not self.final_alerts.has_batch(latest_id):
            pending = self._made_within(
                self._overdue_before(latest_id), _UNBOUNDED_MICROS, latest_id + 1
            )
            self.final_alerts.append(
                _build_alerts(pending, _UNBOUNDED_MICROS), latest_id
            )

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        return source.writeStream.foreachBatch(self._process)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        previous_cutoff = self._overdue_before(batch_id - 1)
        delay_micros = (SLOW_SECONDS + OUT_OF_ORDER_SECONDS) * 1_000_000
        cutoff_expr = f"greatest(max(unix_micros(received_at)) - {delay_micros}, {previous_cutoff})"
        cutoff = batch.selectExpr(cutoff_expr).first()[0]
        with cached(_merge_dispatch_reports(_dispatch_reports(batch))) as updates:
            candidates = self._dispatches.stored_around(updates, batch_id)
            existing = candidates.join(updates, _DISPATCH_KEY, "left_semi")
            existing = existing.unionByName(
                self._made_within(previous_cutoff, cutoff, batch_id)
            )
            retractions = _build_alerts(existing, previous_cutoff).withColumn(
                "change", lit(-1)
            )
            additions = _build_alerts(existing.unionByName(updates), cutoff).withColumn(
                "change", lit(1)
            )
            self._dispatches.upsert(updates, batch_id)
            self._files.publish_text(self._clock_file(batch_id), str(cutoff))
            self.alerts.upsert(retractions.union(additions), batch_id)

    def _made_within(self, start: int, end: int, batch_id: int) -> DataFrame:
        return self._dispatches.stored_within([(start, end - 1)], batch_id)

    def _overdue_before(self, batch_id: int) -> int:
        """Return this batch's cutoff in epoch microseconds. Earlier dispatches are past their deadline."""
        return (
            int(self._files.read_text(self._clock_file(batch_id)))
            if batch_id >= 0
            else -_UNBOUNDED_MICROS
        )

    def _clock_file(self, batch_id: int) -> str:
        # A retried batch needs only the previous batch's cutoff, so alternate between two files.
        return f"{self.output_dir}/clock/{batch_id % 2}"


def _merge_dispatch_reports(reports: DataFrame) -> DataFrame:
    return reports.groupBy(*_DISPATCH_KEY).agg(
        bool_or("answered").alias("answered"),
        F.min("first_message").alias("first_message"),
    )


def _build_alerts(reports: DataFrame, cutoff_micros: int) -> DataFrame:
    """Return alerts for unanswered dispatches made before ``cutoff_micros``."""
    overdue = _merge_dispatch_reports(reports).where(
        unix_micros("dispatched_at") < cutoff_micros
    )
    return overdue.where("NOT answered").selectExpr(
        *_DISPATCH_KEY,
        "first_message.boro_nm",
        f"greatest({_DEADLINE}, first_message.received_at) AS alert_at",
    )


def _dispatch_reports(feed: DataFrame) -> DataFrame:
    messages = usable_messages(feed, ["boro_nm", "disp_ts", "arrivd_ts", "closng_ts"])
    has_arrival_or_closure = is_timestamp("arrivd_ts") | is_timestamp("closng_ts")
    return (
        evaluate_once(
            messages, dispatched_at=timestamp_seconds(parse_seconds("disp_ts"))
        )
        .where("dispatched_at IS NOT NULL")
        .select(
            *_DISPATCH_KEY,
            (expr(f"received_at <= {_DEADLINE}") & has_arrival_or_closure).alias(
                "answered"
            ),
            struct("received_at", "msg_id", "boro_nm").alias("first_message"),
        )
    )
