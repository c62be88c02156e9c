"""Streaming job that maintains the current record for each incident."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from sirenlake.operators.duplicates import deduplicate_by_key
from sirenlake.operators.messages import reported_stage, usable_messages
from sirenlake.schema import EVENT_ID, INCIDENT_SCHEMA
from sirenlake.streaming.job import StreamJob
from sirenlake.streaming.sinks import UpsertTable

_SCHEMA = (
    StructType([*INCIDENT_SCHEMA])
    .add("stage", "integer")
    .add("msg_id", "long")
    .add("received_at", "timestamp")
)


class CurrentIncidentsJob(StreamJob):
    """Keeps the message with the highest stage for each event id.

    ``stage`` is 0 (entered), 1 (dispatched), 2 (arrived) or 3 (closed). Ties are broken by latest
    ``received_at``, then highest ``msg_id``, so message order and redelivery do not affect the result.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.incidents = UpsertTable(
            spark, f"{output_dir}/incidents", _SCHEMA, furthest_reports
        )

    def read(self) -> DataFrame:
        return self.incidents.read()

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        records = usable_messages(source).withColumn("stage", reported_stage())
        return records.writeStream.foreachBatch(self.incidents.upsert)


def furthest_reports(records: DataFrame) -> DataFrame:
    """Deduplicate by event id, keeping the latest message at the highest stage."""
    return deduplicate_by_key(records, [EVENT_ID], ["stage", "received_at", "msg_id"])
