"""Idempotent Parquet sinks for ``foreachBatch``.

Spark retries interrupted batches. Each table writes a batch to directories named after its batch
id and depends only on earlier batches, so a retry overwrites its own output without losing or
duplicating rows.
"""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, timestamp_micros, unix_micros
from pyspark.sql.types import StructType

from sirenlake.functions.formats import DAY, utc_date
from sirenlake.sources.filesystem import FileSystem
from sirenlake.sources.parquet import read_parquet

_DAY_MICROS = DAY * 1_000_000


class _Table:
    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._spark = spark
        self._files = FileSystem(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.path = self._files.qualified(path)

    def exists(self) -> bool:
        return self._files.exists(self.path)

    def _scan(self, folders: list[str]) -> DataFrame:
        df = read_parquet(self._spark, self.schema, *folders, root=self.path)
        return df.select(*self.schema.names)


class DayTable(_Table):
    """An append-only table partitioned as ``day=<date of time_column>/batch=<batch_id>``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, time_column: str
    ):
        super().__init__(spark, path, schema)
        self._time_column = time_column

    def append(self, df: DataFrame, batch_id: int) -> None:
        day = utc_date(self._time_column).alias("day")
        (
            df.select(*self.schema.names, day, lit(batch_id).alias("batch"))
            .hint("rebalance", "day")
            .write.partitionBy("day", "batch")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self.path, mode="overwrite")
        )

    def read(self) -> DataFrame:
        return self._scan([self.path] if self.exists() else [])


class _BatchFolders(_Table):
    """Base class for tables with one ``batch=<batch_id>`` directory per batch."""

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch's write has completed."""
        return self._files.exists(f"{self._folder(batch_id)}/_SUCCESS")

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def _scan_batches(self, batch_ids: list[int]) -> DataFrame:
        return self._scan([self._folder(batch_id) for batch_id in batch_ids])

    def _write(self, df: DataFrame, batch_id: int, *partition_columns: str) -> None:
        (
            df.select(*self.schema.names, *partition_columns)
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(
                self._folder(batch_id),
                mode="overwrite",
                partitionBy=list(partition_columns),
            )
        )


class BatchTable(_BatchFolders):
    """An append-only table that any Parquet reader can read directly."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        self._write(df, batch_id)

    def read(self) -> DataFrame:
        return self._scan([self.path] if self.exists() else [])

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._scan_batches([batch_id] if self.has_batch(batch_id) else [])


class UpsertTable(_BatchFolders):
    """A merge-on-read table. ``merge`` reduces rows to one per key and must be associative.

    Each batch writes only its own keys, and reads merge the active batch directories. To limit
    their number, every 8th batch compacts the last 8 into its directory, every 64th the last 64,
    and so on, so each row is rewritten a logarithmic number of times.
    """

    FOLD_FACTOR = 8
    _FOLD_LEVELS = 12

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema)
        self._merge = merge

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        first_id = batch_id + 1 - self._span(batch_id)
        ids_to_compact = [
            active_id for active_id in self._live(batch_id - 1) if active_id >= first_id
        ]
        if ids_to_compact:
            df = df.unionByName(self._scan_batches(ids_to_compact))
        self._write(self._merge(df), batch_id)

    def read(self) -> DataFrame:
        active_ids = self._live(self.latest_batch())
        df = self._scan_batches(active_ids)
        return self._merge(df).select(*self.schema.names) if len(active_ids) > 1 else df

    def unmerged(self, before: int) -> DataFrame:
        """Return unmerged rows from batches preceding ``before``, so callers can filter them first."""
        return self._scan_batches(self._live(before - 1))

    def latest_batch(self) -> int:
        """Return the last completed batch id, or -1 if there is none, without listing directories."""
        batch_count = 0
        for level in reversed(range(self._FOLD_LEVELS)):
            while self.has_batch(batch_count + self.FOLD_FACTOR**level - 1):
                batch_count += self.FOLD_FACTOR**level
        return batch_count - 1

    def superseded_folders(self) -> list[str]:
        """Return the directories that are safe to delete, even if the latest batch is retried."""
        latest_id = self.latest_batch()
        required_paths = {
            self._folder(batch_id) for batch_id in self._live(latest_id - 1)
        }
        paths = (folder.path for folder in self._files.find(self.path, "batch=*"))
        return [
            path
            for path in paths
            if path not in required_paths and _parse_batch_id(path) < latest_id
        ]

    def _span(self, batch_id: int) -> int:
        """Return how many batches this batch's directory covers, up to and including itself."""
        span = 1
        while (batch_id + 1) % (span * self.FOLD_FACTOR) == 0:
            span *= self.FOLD_FACTOR
        return span

    def _live(self, batch_id: int) -> list[int]:
        """Return the ids of the batches whose directories make up the table as of ``batch_id``."""
        active_ids = []
        while batch_id >= 0:
            active_ids.append(batch_id)
            batch_id -= self._span(batch_id)
        return active_ids


class Ledger(UpsertTable):
    """A time-indexed table for job state that cannot be bounded by a watermark.

    Batches are compacted as in :class:`UpsertTable`. Each batch directory is partitioned by day,
    sorted by time, and has a metadata file with its time range. A lookup reads only the active
    batches and day partitions that overlap the requested range.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        time_column: str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        super().__init__(spark, path, schema, merge)
        self._time = time_column

    def has_batch(self, batch_id: int) -> bool:
        return self._files.exists(self._span_file(batch_id))

    def stored_around(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return rows from earlier batches covering the time range of each day in ``df``.

        Collects one row per calendar day to the driver for partition pruning.
        """
        if not batch_id:
            return self._scan([])
        micros = unix_micros(self._time)
        daily_ranges = (
            df.groupBy(utc_date(self._time)).agg(F.min(micros), F.max(micros)).collect()
        )
        return self.stored_within([row[1:] for row in daily_ranges], batch_id)

    def stored_within(
        self, time_ranges: list[tuple[int, int]], batch_id: int
    ) -> DataFrame:
        """Return rows from earlier batches within ``time_ranges`` (inclusive, in epoch microseconds).

        The result may also contain rows that fall between the ranges.
        """
        folders = []
        for active_id in self._live(batch_id - 1):
            min_micros, max_micros = json.loads(
                self._files.read_text(self._span_file(active_id))
            )
            day_ranges = [
                range(start // _DAY_MICROS, end // _DAY_MICROS + 1)
                for start, end in time_ranges
                if start <= max_micros and min_micros <= end
            ]
            for folder in (
                self._files.find(self._folder(active_id), "day=*") if day_ranges else []
            ):
                if any(
                    _parse_batch_id(folder.path) in day_range
                    for day_range in day_ranges
                ):
                    folders.append(folder.path)
        if not folders:
            return self._scan([])
        starts, ends = zip(*time_ranges)
        bounds = (timestamp_micros(lit(bound)) for bound in (min(starts), max(ends)))
        return self._scan(folders).where(col(self._time).between(*bounds))

    def _span_file(self, batch_id: int) -> str:
        return f"{self._folder(batch_id)}/_span.json"

    def _write(self, df: DataFrame, batch_id: int) -> None:
        micros = f"unix_micros({self._time})"
        observation = Observation()
        day = expr(f"({micros} - pmod({micros}, {_DAY_MICROS})) DIV {_DAY_MICROS}")
        by_day = (
            df.withColumn("day", day)
            .hint("rebalance", "day")
            .observe(
                observation,
                expr(f"coalesce(min({micros}), 1) AS first"),
                expr(f"coalesce(max({micros}), 0) AS last"),
            )
        )
        super()._write(by_day.sortWithinPartitions("day", self._time), batch_id, "day")
        bounds = [observation.get["first"], observation.get["last"]]
        self._files.publish_text(self._span_file(batch_id), json.dumps(bounds))


def sum_by_keys(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return an :class:`UpsertTable` merge function that groups by ``keys`` and sums the other columns.

    Keys whose counters all sum to zero are dropped.
    """

    def merge(df: DataFrame) -> DataFrame:
        counters = [name for name in df.columns if name not in keys]
        sums = df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in counters))
        return sums.where(" OR ".join(f"{name} <> 0" for name in counters))

    return merge


def _parse_batch_id(folder: str) -> int:
    return int(folder.rpartition("=")[2])
