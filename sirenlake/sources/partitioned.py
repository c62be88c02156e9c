"""A date-partitioned Parquet table with atomic partition replacement.

Overwriting partitions in place would leave a mix of old and new rows if a job failed midway,
and it cannot remove a partition that has become empty. Instead, new partitions are written to a new
folder and committed by renaming a small version manifest, listing the table's folders, into place::

    <path>/data/write=<id>/<date column>=<date>/part-*.parquet
    <path>/versions/<number>.json
"""

import json
from collections.abc import Collection
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import DateType, StructField, StructType

from sirenlake.sources.filesystem import FileSystem
from sirenlake.sources.key_filters import semi_join_keys, anti_join_keys
from sirenlake.sources.parquet import read_parquet
from sirenlake.sources.scratch import StagedFrame

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartitionedTable:
    """A versioned table with ``schema`` plus the nullable date column ``partition``.

    Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition: str
    ):
        self._spark = spark
        self._files = FileSystem(spark, path)
        self._schema = StructType([*schema, StructField(partition, DateType())])
        self._scans: dict[int, DataFrame] = {}
        self.path = self._files.qualified(path)
        self.partition = partition

    @property
    def version(self) -> int:
        """The latest committed version, or 0 if the table does not exist yet."""
        manifests = self._files.find(self.path, "versions/*.json")
        return int(manifests[-1].name.removesuffix(".json")) if manifests else 0

    def folders(self, version: int | None = None) -> dict[str, str]:
        """Return the folder of each partition, relative to the table's path."""
        version = self.version if version is None else version
        return (
            json.loads(self._files.read_text(self._version_file(version)))
            if version
            else {}
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        version = self.version if version is None else version
        if version not in self._scans:
            paths = [
                f"{self.path}/{folder}" for folder in self.folders(version).values()
            ]
            df = read_parquet(
                self._spark, self._schema, *paths, root=f"{self.path}/data"
            )
            self._scans[version] = df.drop("write")
        return self._scans[version]

    def create_if_absent(self, df: DataFrame) -> None:
        if not self.version:
            self._commit(df, base_version=0, replaced=())

    def replace_rows(self, key: str, replaced: StagedFrame, new_df: DataFrame) -> None:
        """Delete the existing rows whose ``key`` is in ``replaced``, and insert ``new_df``.

        A scan of the key column finds the affected partitions; only those are rewritten.
        Only partition values are collected to the driver, at most one per date.
        """
        version = self.version
        if not version:
            self._commit(new_df, version, replaced=())
            return

        existing_df = self.read(version)
        partition_value = coalesce(
            col(self.partition).cast("string"), lit(_NULL_PARTITION)
        )
        matched_df = semi_join_keys(
            existing_df.select(key, self.partition), key, replaced
        ).select(partition_value)
        affected_dates = [
            row[0]
            for row in matched_df.union(new_df.select(partition_value))
            .distinct()
            .collect()
        ]
        if affected_dates:
            retained_df = anti_join_keys(
                existing_df.where(partition_value.isin(affected_dates)), key, replaced
            )
            self._commit(
                retained_df.unionByName(new_df), version, replaced=set(affected_dates)
            )

    def superseded_folders(self) -> list[str]:
        """Return folders used only by earlier versions or failed writes, for retention cleanup."""
        current_paths = {f"{self.path}/{folder}" for folder in self.folders().values()}
        all_folders = self._files.find(self.path, f"data/write=*/{self.partition}=*")
        return [
            folder.path for folder in all_folders if folder.path not in current_paths
        ]

    def _commit(
        self, df: DataFrame, base_version: int, replaced: Collection[str]
    ) -> None:
        write_id = f"w{uuid4().hex}"
        write_dir = f"data/write={write_id}"
        # Rebalance so that small partitions get one file and large ones are split across tasks.
        rebalanced_df = df.hint("rebalance", self.partition)
        rebalanced_df.write.partitionBy(self.partition).parquet(
            f"{self.path}/{write_dir}"
        )

        base_folders = self.folders(base_version)
        folders = {
            date: folder
            for date, folder in base_folders.items()
            if date not in replaced
        }
        for new_folder in self._files.find(
            self.path, f"{write_dir}/{self.partition}=*"
        ):
            folders[new_folder.name.partition("=")[2]] = (
                f"{write_dir}/{new_folder.name}"
            )
        temp_path = f"{self.path}/versions/_{write_id}"
        self._files.write_text(temp_path, json.dumps(folders, indent=0, sort_keys=True))
        self._files.rename(temp_path, self._version_file(base_version + 1))

    def _version_file(self, version: int) -> str:
        return f"{self.path}/versions/{version:08}.json"
