"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sirenlake.sources.filesystem import FileSystem

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

_START_LOCK = Lock()
_POLL_SECONDS = 5


class LateDataError(RuntimeError):
    """Raised when valid messages were dropped because they arrived behind the watermark."""


class StreamJob(ABC):
    """A streaming query together with the tables that it maintains under ``output_dir``."""

    # Whether the job finalizes time windows, and so requires batches in `received_at` order.
    needs_broker_order = False

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir
        self.checkpoint_dir = f"{output_dir}/checkpoint"
        self._files = FileSystem(spark, output_dir)
        self._loss_note = f"{output_dir}/incomplete.txt"

    def start(
        self, source: DataFrame, partitions: int | None = None, **trigger: str | bool
    ) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to ``DataStreamWriter.trigger``.

        Spark does not adapt streaming shuffles to the data size, and the number of state partitions
        is fixed at the first start. ``partitions`` overrides the session's shuffle partition count.
        """
        if self._files.exists(self._loss_note):
            raise LateDataError(self._files.read_text(self._loss_note))
        writer = self._writer(source).option("checkpointLocation", self.checkpoint_dir)
        with _shuffle_partitions(source.sparkSession, partitions):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def drain(self, source: DataFrame, partitions: int | None = None) -> StreamingQuery:
        """Process all currently available data, then stop."""
        return self.supervise(self.start(source, partitions, availableNow=True))

    def supervise(self, query: StreamingQuery) -> StreamingQuery:
        """Wait for the query to terminate, stopping it early if data loss is detected."""
        try:
            while not query.awaitTermination(_POLL_SECONDS):
                self.verify_order(query)
            self.verify_order(query)
        finally:
            query.stop()
        return query

    def verify_order(self, query: StreamingQuery) -> None:
        """Raise :class:`LateDataError`, now and on every restart, if a watermark has dropped rows.

        Jobs apply their own late-message filter first, so any row the watermark drops is data loss.
        """
        batches = query.recentProgress if self.needs_broker_order else []
        if any(
            state.numRowsDroppedByWatermark
            for batch in batches
            for state in batch.stateOperators
        ):
            message = (
                f"the tables in {self.output_dir} lack messages that came out of the order of"
                " received_at; replay the whole feed into a new folder"
            )
            self._files.publish_text(self._loss_note, message)
            raise LateDataError(message)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    @abstractmethod
    def _writer(self, source: DataFrame) -> DataStreamWriter:
        """Build the streaming query and configure its sink."""


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse across multiple writes, and unpersist it on exit."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def _shuffle_partitions(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Override the shuffle partition count while a starting query copies the session config."""
    with _START_LOCK:
        original = spark.conf.get(PARTITIONS_SETTING)
        spark.conf.set(PARTITIONS_SETTING, partitions or original)
        try:
            yield
        finally:
            spark.conf.set(PARTITIONS_SETTING, original)
