"""Streaming sources for Parquet tables and Kafka."""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from sirenlake.schema import FEED_SCHEMA
from sirenlake.sources.filesystem import FileInfo, FileSystem, literal_path, total_size
from sirenlake.streaming.job import PARTITIONS_SETTING, StreamJob

_BATCH_BYTES_PER_CORE = 128 << 20
_MIN_SPLIT_BYTES = 4 << 20
_MIN_PARTITION_BYTES = 1 << 20

# Kafka offsets are unique only within a partition, so the partition id is packed above these bits.
_OFFSET_BITS = 48


def default_batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch size in bytes that gives each core one task."""
    return spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE


def file_source_options(batch_bytes: int | None) -> dict[str, str | int]:
    """Return file source options that accept files of any age and limit batches to ``batch_bytes``."""
    return {"maxFileAge": "36500d"} | (
        {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    )


def stream_parquet(
    spark: SparkSession, schema: StructType, path: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet directory or single file at ``path``, oldest file first."""
    reader = spark.readStream.schema(schema).options(**file_source_options(batch_bytes))
    # The file source requires a directory unless the path is a glob, so convert the path to a glob.
    parent, _, name = literal_path(FileSystem(spark, path).qualified(path)).rpartition(
        "/"
    )
    return reader.parquet(f"{parent}/{{{name}}}")


def stream_kafka(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Stream a Kafka topic as a feed. Requires Spark's Kafka connector and passes ``options`` to it."""
    return feed_from_kafka(spark.readStream.format("kafka").options(**options).load())


def feed_from_kafka(records: DataFrame) -> DataFrame:
    """Convert records from a single Kafka topic to ``msg_id``, ``received_at`` and ``payload``.

    The topic should use broker timestamps (``LogAppendTime``).
    """
    return records.selectExpr(
        f"shiftleft(bigint(partition), {_OFFSET_BITS}) + offset AS msg_id",
        "timestamp AS received_at",
        "string(value) AS payload",
    )


def replay_feed(job: StreamJob, archive: str, batch_bytes: int | None = None) -> None:
    """Replay an archived feed through a job in micro-batches.

    Calling this again resumes the replay and picks up new files in the archive. Archived rows are
    unordered, so for a job that requires broker order, the new files are first range-partitioned
    by ``received_at`` into slices, which are released to the job one at a time.
    """
    spark = job.spark
    size_bytes = total_size(spark, archive)
    batch_bytes = batch_bytes or default_batch_bytes(spark)
    partitions = _shuffle_partition_count(spark, size_bytes)
    if not job.needs_broker_order:
        source = stream_parquet(spark, FEED_SCHEMA, archive, batch_bytes)
        job.drain(_repartition_small_feed(source, size_bytes), partitions)
        return

    slices = _TimeSlices(spark, f"{job.output_dir}/replay")
    slices.take_in(archive, size_bytes, batch_bytes)
    pending = slices.waiting()
    if len(pending) > 1:
        query = job.start(slices.released(), partitions)
        try:
            while len(pending) > 1:
                slices.release(pending.pop(0))
                query.processAllAvailable()
                job.verify_order(query)
        finally:
            query.stop()
    if pending:
        slices.release(pending.pop())
    job.drain(slices.released(), partitions)


class _TimeSlices(StreamJob):
    """Range-partitions archived messages into time slices and stages them for ordered replay."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._count = 1
        self._released = f"{output_dir}/released"
        self._files.make_folder(self._released)

    def take_in(self, archive: str, size_bytes: int, slice_bytes: int) -> None:
        """Slice the files not yet in the checkpoint, inferring their size from the archive's growth."""
        size_file = f"{self.output_dir}/archive_bytes"
        previous_bytes = (
            int(self._files.read_text(size_file))
            if self._files.exists(size_file)
            else 0
        )
        self._count = max(ceil((size_bytes - previous_bytes) / slice_bytes), 1)
        self.drain(stream_parquet(self.spark, FEED_SCHEMA, archive))
        self._files.publish_text(size_file, str(size_bytes))

    def read(self) -> DataFrame:
        return self.spark.read.schema(FEED_SCHEMA).parquet(
            f"{literal_path(self._released)}/*"
        )

    def released(self) -> DataFrame:
        reader = self.spark.readStream.schema(FEED_SCHEMA).options(
            **file_source_options(None)
        )
        return reader.parquet(f"{literal_path(self._released)}/*")

    def waiting(self) -> list[FileInfo]:
        """Return the slices that have not been released yet, earliest first."""
        return self._files.find(self.output_dir, "waiting/*/slice=*")

    def release(self, folder: FileInfo) -> None:
        self._files.rename(
            folder.path, f"{self._released}/{folder.name.removeprefix('slice=')}"
        )

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        return source.writeStream.foreachBatch(self._process)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        # Write one file per core in each slice.
        files_per_slice = self.spark.sparkContext.defaultParallelism
        slice_name = expr(
            f"format_string('{batch_id:08}-%08d', spark_partition_id() DIV {files_per_slice})"
        )
        partitioned = batch.repartitionByRange(
            self._count * files_per_slice, "received_at", "msg_id"
        )
        partitioned.withColumn("slice", slice_name).write.parquet(
            f"{self.output_dir}/waiting/{batch_id:08}",
            mode="overwrite",
            partitionBy="slice",
        )


def _shuffle_partition_count(spark: SparkSession, size_bytes: int) -> int:
    """Return the session's shuffle partition count, reduced for small feeds."""
    max_partitions = max(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_PARTITION_BYTES
    )
    return min(int(spark.conf.get(PARTITIONS_SETTING)), max_partitions)


def _repartition_small_feed(feed: DataFrame, size_bytes: int) -> DataFrame:
    """Repartition a feed too small to give each core a split; decoding costs far more than the shuffle."""
    cores = feed.sparkSession.sparkContext.defaultParallelism
    return feed.repartition(cores) if size_bytes < cores * _MIN_SPLIT_BYTES else feed
