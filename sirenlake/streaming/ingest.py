"""Jobs that process every message exactly once, despite late or duplicate deliveries.

A watermark cannot bound the deduplication state, so it is kept in a ledger instead of Spark's
state store. A redelivered message has the same ``received_at``, so each batch looks up only its
own time range in the ledger.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, timestamp_seconds, unix_seconds
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from sirenlake.functions.formats import HOUR, floor_to
from sirenlake.functions.missing import is_empty
from sirenlake.models.dataset import awaiting_arrival
from sirenlake.models.response import SlowResponseModel
from sirenlake.operators.cleaning import KEY_COLUMNS
from sirenlake.operators.messages import decode, usable_messages
from sirenlake.operators.profiling import SCORECARD_COLUMNS
from sirenlake.schema import (
    CLEAN_SCHEMA,
    EVENT_ID,
    FEATURE_COLUMNS,
    FEED_SCHEMA,
    INCIDENT_SCHEMA,
)
from sirenlake.streaming.job import StreamJob, cached
from sirenlake.streaming.sinks import DayTable, Ledger, UpsertTable, sum_by_keys

# Message fields required to make a prediction.
DISPATCH_FIELDS = (*KEY_COLUMNS, "incident_time", "disp_ts", "arrivd_ts", "closng_ts")

_ENVELOPE_SCHEMA = FEED_SCHEMA[:2]


class IngestJob(StreamJob):
    """Stores each usable message as a record, and quarantines the others with their payload."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        message_schema = StructType([*_ENVELOPE_SCHEMA, *INCIDENT_SCHEMA])
        quarantine_schema = StructType([*FEED_SCHEMA]).add("status", "string")
        self.messages = DayTable(
            spark, f"{output_dir}/messages", message_schema, "received_at"
        )
        self.quarantine = DayTable(
            spark, f"{output_dir}/quarantine", quarantine_schema, "received_at"
        )
        self._seen = Ledger(
            spark, f"{output_dir}/seen", _ENVELOPE_SCHEMA, "received_at"
        )

    def read(self) -> DataFrame:
        """Return every message with its ``status`` and any record fields that could be decoded."""
        columns = [*_ENVELOPE_SCHEMA.names, "status", *INCIDENT_SCHEMA.names]
        accepted = self.messages.read().withColumn("status", lit("ok"))
        rejected = decode(self.quarantine.read().drop("status"))
        return accepted.select(*columns).union(rejected.select(*columns))

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        return source.writeStream.foreachBatch(self._process)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        seen = self._seen.stored_around(batch, batch_id)
        unseen = batch.dropDuplicates(["msg_id"]).join(seen, "msg_id", "left_anti")
        with cached(decode(unseen)) as decoded:
            self.messages.append(decoded.where("status = 'ok'"), batch_id)
            self.quarantine.append(decoded.where("status <> 'ok'"), batch_id)
            self._seen.upsert(decoded.select(*_ENVELOPE_SCHEMA.names), batch_id)


class FeedHealthJob(StreamJob):
    """Maintains the data quality scorecard: hourly counts of deliveries, bad messages and missing fields."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._faults = ["unusable", *SCORECARD_COLUMNS]
        metrics_ddl = ", ".join(
            f"{name} long" for name in ["deliveries", "messages", *self._faults]
        )
        self._seen = Ledger(
            spark, f"{output_dir}/seen", _ENVELOPE_SCHEMA, "received_at"
        )
        self.counts = UpsertTable(
            spark,
            f"{output_dir}/hours",
            f"window_start timestamp, {metrics_ddl}",
            sum_by_keys("window_start"),
        )

    def read(self) -> DataFrame:
        return self.counts.read()

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        is_usable = col("status") == "ok"
        quality_flags = decode(source, list(SCORECARD_COLUMNS.values())).select(
            *_ENVELOPE_SCHEMA.names,
            (~is_usable).alias("unusable"),
            *(
                (is_usable & is_empty(name)).alias(flag)
                for flag, name in SCORECARD_COLUMNS.items()
            ),
        )
        return quality_flags.writeStream.foreachBatch(self._process)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        messages = batch.groupBy(*batch.columns).agg(count("*").alias("deliveries"))
        with cached(messages):
            seen = self._seen.stored_around(messages, batch_id).selectExpr(
                "msg_id", "true AS seen"
            )
            flagged = messages.join(seen, "msg_id", "left")
            self._seen.upsert(
                flagged.where("seen IS NULL").select(*_ENVELOPE_SCHEMA.names), batch_id
            )
            counts = flagged.withColumn("second", unix_seconds("received_at")).select(
                timestamp_seconds(floor_to("second", HOUR)).alias("window_start"),
                "deliveries",
                expr("bigint(seen IS NULL) AS messages"),
                *(
                    expr(f"bigint(seen IS NULL AND {flag}) AS {flag}")
                    for flag in self._faults
                ),
            )
            self.counts.upsert(counts, batch_id)


class PredictionJob(StreamJob):
    """Predicts for each dispatch message whether the response will be slow."""

    def __init__(self, spark: SparkSession, output_dir: str, model: SlowResponseModel):
        super().__init__(spark, output_dir)
        self._model = model
        inputs = [
            *_ENVELOPE_SCHEMA,
            *(CLEAN_SCHEMA[name] for name in (EVENT_ID, *FEATURE_COLUMNS)),
        ]
        self._inputs = [field.name for field in inputs]
        schema = (
            StructType(inputs).add("probability", "double").add("prediction", "integer")
        )
        self.predictions = DayTable(
            spark, f"{output_dir}/predictions", schema, "received_at"
        )
        self._seen = Ledger(
            spark, f"{output_dir}/seen", _ENVELOPE_SCHEMA, "received_at"
        )

    def read(self) -> DataFrame:
        return self.predictions.read().drop("received_at")

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        dispatches = open_dispatches(usable_messages(source, DISPATCH_FIELDS))
        return dispatches.select(*self._inputs).writeStream.foreachBatch(self._process)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch.distinct()) as dispatches:
            scored = self._seen.stored_around(dispatches, batch_id)
            unscored = dispatches.join(scored, "msg_id", "left_anti")
            self.predictions.append(self._model.score(unscored), batch_id)
            self._seen.upsert(unscored.select(*_ENVELOPE_SCHEMA.names), batch_id)


def open_dispatches(messages: DataFrame) -> DataFrame:
    """Return dispatch messages that have no arrival or closure, with the model's features added."""
    return awaiting_arrival(messages.where(is_empty("closng_ts")))
