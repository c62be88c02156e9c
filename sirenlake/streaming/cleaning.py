"""Streaming jobs that clean raw records and newly arrived CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if
from pyspark.sql.streaming import DataStreamWriter

from sirenlake.functions.response import slow_flag
from sirenlake.operators.cleaning import (
    clean,
    is_clean,
    with_features,
    with_response_seconds,
)
from sirenlake.schema import CLEAN_SCHEMA
from sirenlake.sources.csv_exports import read_csv_records
from sirenlake.sources.filesystem import literal_path
from sirenlake.sources.parquet import read_parquet
from sirenlake.sources.scratch import stage
from sirenlake.sources.splits import drop_header_rows
from sirenlake.streaming.job import StreamJob
from sirenlake.streaming.sinks import BatchTable
from sirenlake.streaming.sources import file_source_options

FILES_PER_BATCH = 1000

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


class CleaningJob(StreamJob):
    """Cleans a stream of raw records and appends the result to a Parquet table, exactly once."""

    def read(self) -> DataFrame:
        return read_parquet(self.spark, CLEAN_SCHEMA, f"{self.output_dir}/clean")

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        writer = clean(source).writeStream.format("parquet")
        return writer.option("path", f"{self.output_dir}/clean")


def watch_csv_folder(
    spark: SparkSession, raw_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``path`` of each new CSV file in ``raw_dir``, as input to :class:`FolderLoadJob`.

    The job parses the files the same way as the batch jobs, so a large file is split across tasks.
    """
    options = file_source_options(None) | {"maxFilesPerTrigger": files_per_batch}
    reader = spark.readStream.format("binaryFile").schema(_FILE_LISTING_SCHEMA)
    return reader.load(literal_path(raw_dir), **options).select("path")


class FolderLoadJob(StreamJob):
    """Cleans and loads each new CSV file into ``clean_table`` once, and logs its row counts."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.clean_table = BatchTable(spark, f"{output_dir}/clean", CLEAN_SCHEMA)
        self.load_log = BatchTable(
            spark,
            f"{output_dir}/load_log",
            "file_name string, records long, clean_rows long, slow_rows long",
        )

    def read(self) -> DataFrame:
        """Return the load log, with one row per file that contains records."""
        return self.load_log.read()

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        return source.writeStream.foreachBatch(self._process)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        if paths := [file.path for file in batch.collect()]:
            # Even a single file may not fit in memory, so stage the records in shared storage.
            records = with_response_seconds(
                drop_header_rows(read_csv_records(self.spark, paths))
            )
            self._load(stage(records).frame, batch_id)

    def _load(self, records: DataFrame, batch_id: int) -> None:
        self.clean_table.append(with_features(records.where(is_clean())), batch_id)
        counts = records.groupBy("file_name").agg(
            count("*").alias("records"),
            count_if(is_clean()).alias("clean_rows"),
            count_if(is_clean() & (slow_flag("response_seconds") == 1)).alias(
                "slow_rows"
            ),
        )
        self.load_log.append(counts, batch_id)
