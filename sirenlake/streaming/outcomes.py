"""Production performance monitoring for the slow-response classifier."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, timestamp_seconds
from pyspark.sql.streaming import DataStreamWriter

from sirenlake.functions.evaluation import evaluate_once
from sirenlake.functions.formats import parse_seconds, utc_date
from sirenlake.functions.response import is_plausible, slow_flag
from sirenlake.models.response import SlowResponseModel
from sirenlake.operators.cleaning import with_response_seconds
from sirenlake.operators.messages import usable_messages
from sirenlake.schema import EVENT_ID
from sirenlake.sources.parquet import write_verified
from sirenlake.streaming.ingest import DISPATCH_FIELDS, open_dispatches
from sirenlake.streaming.job import StreamJob, cached
from sirenlake.streaming.sinks import UpsertTable

log = logging.getLogger(__name__)

_DISPATCH_KEY = [EVENT_ID, "dispatched_at"]
_SCHEMA = (
    f"{EVENT_ID} string, dispatched_at timestamp,"
    " forecast struct<received_at timestamp, msg_id long,"
    " boro_nm string, probability double, prediction int>,"
    " outcome struct<received_at timestamp, msg_id long, response_seconds long>"
)


class PredictionOutcomesJob(StreamJob):
    """Keeps the first prediction and the last plausible arrival for each dispatch.

    A dispatch is keyed by event id and dispatch time. Predictions and outcomes may arrive late,
    out of order or more than once, because min and max are order-independent and idempotent.
    """

    def __init__(self, spark: SparkSession, output_dir: str, model: SlowResponseModel):
        super().__init__(spark, output_dir)
        self._model = model
        self.dispatches = UpsertTable(
            spark, f"{output_dir}/dispatches", _SCHEMA, _merge_forecasts_and_outcomes
        )

    def read(self) -> DataFrame:
        """Return the dispatches that have both a prediction and an outcome."""
        matched = self.dispatches.read().where(
            "forecast IS NOT NULL AND outcome IS NOT NULL"
        )
        flattened = matched.select(
            *_DISPATCH_KEY, "forecast.*", "outcome.response_seconds"
        )
        return flattened.drop("received_at").withColumn(
            "slow_response", slow_flag("response_seconds")
        )

    def publish_daily_accuracy(self) -> DataFrame:
        """Overwrite the table of match counts, accuracy and mean squared error per dispatch day."""
        daily_metrics = (
            self.read()
            .groupBy(utc_date("dispatched_at").alias("dispatch_day"))
            .agg(
                expr("count(*) AS matches"),
                expr("avg(int(prediction = slow_response)) AS accuracy"),
                expr("avg(pow(probability - slow_response, 2)) AS mean_squared_error"),
            )
        )
        path = f"{self.output_dir}/daily_accuracy"
        table = write_verified(daily_metrics, path)
        log.info("the accuracy on %d dispatch days is in %s", table.rows, path)
        return table.frame

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        messages = with_response_seconds(usable_messages(source, DISPATCH_FIELDS))
        parsed = evaluate_once(
            messages, dispatched_at=timestamp_seconds(parse_seconds("disp_ts"))
        )
        return parsed.where("dispatched_at IS NOT NULL").writeStream.foreachBatch(
            self._process
        )

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        forecast = struct(
            "received_at", "msg_id", "boro_nm", "probability", "prediction"
        )
        outcome = struct("received_at", "msg_id", "response_seconds")
        with cached(batch):
            scored = self._model.score(open_dispatches(batch))
            arrivals = batch.where(is_plausible("response_seconds"))
            updates = scored.select(
                *_DISPATCH_KEY, forecast.alias("forecast")
            ).unionByName(
                arrivals.select(*_DISPATCH_KEY, outcome.alias("outcome")),
                allowMissingColumns=True,
            )
            self.dispatches.upsert(updates, batch_id)


def _merge_forecasts_and_outcomes(halves: DataFrame) -> DataFrame:
    return halves.groupBy(*_DISPATCH_KEY).agg(
        F.min("forecast").alias("forecast"), F.max("outcome").alias("outcome")
    )
