"""Write export files to the data lake's raw folder, line for line, and verify the result."""

import os
import re
import shutil
from collections import defaultdict
from itertools import accumulate
from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, expr

from sirenlake.sources.filesystem import FileInfo, FileSystem, literal_path
from sirenlake.sources.parquet import verify_count
from sirenlake.sources.splits import file_name

MAX_LINES_PER_TASK = 1_000_000

_MIN_LINES_PER_TASK = 100_000


def land_files(
    lines_df: DataFrame, raw_dir: str, lines_per_task: int = MAX_LINES_PER_TASK
) -> None:
    """Write rows of ``file_name``, ``line_no`` and ``line_text`` as files in the raw folder.

    Each task writes an equal range of lines, so a large file is written as part files that are then
    concatenated. Object stores do not support concatenation and use a single writer per file. Files
    are staged next to the raw folder and renamed into it under deterministic names, so readers
    never see a partial file and reruns are idempotent.
    """
    spark = lines_df.sparkSession
    fs = FileSystem(spark, raw_dir)
    raw_dir = fs.qualified(raw_dir)
    fs.make_folder(raw_dir)
    can_concat = fs.can_concatenate or fs.is_mounted
    range_cols = ["file_name", "line_no"] if can_concat else ["file_name"]
    observation = Observation()

    with fs.temporary_folder(f"{raw_dir.rpartition('/')[0]}/_landing-") as staging_dir:
        (
            lines_df.repartitionByRange(
                _writer_task_count(lines_df, lines_per_task), *range_cols
            )
            .observe(
                observation,
                expr("coalesce(sum(octet_length(line_text) + 1), 0) AS bytes"),
            )
            .sortWithinPartitions("file_name", "line_no")
            .select("file_name", "line_text")
            .write.partitionBy("file_name")
            .options(compression="none", lineSep="\n", maxRecordsPerFile=0)
            .text(f"{staging_dir}/parts")
        )
        parts = fs.find(staging_dir, "parts/file_name=*/part-*")
        # Part files will be missing if a local path is not shared across all nodes.
        verify_count(
            f"bytes in {staging_dir}",
            observation.get["bytes"],
            sum(part.size for part in parts),
        )
        for name, path in _concat_parts(spark, fs, _parts_by_file(parts)).items():
            fs.replace(path, f"{raw_dir}/{name}")


def landing_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return ``file_name``, ``size_bytes`` and ``line_count`` for each non-empty raw file."""
    lines_df = spark.read.text(literal_path(raw_dir), lineSep="\n")
    return lines_df.groupBy(
        file_name(), col("_metadata.file_size").alias("size_bytes")
    ).agg(count("*").alias("line_count"))


def with_file_names(df: DataFrame) -> DataFrame:
    """Replace ``file_id`` with the export's ``file_name`` in the raw folder."""
    return df.withColumn("file_name", expr("concat(file_id, '.csv')")).drop("file_id")


def with_file_ids(df: DataFrame) -> DataFrame:
    """Replace ``file_name`` with a leading ``file_id`` column, null if no ID can be parsed."""
    file_id = expr("try_cast(substring_index(file_name, '.', 1) AS bigint)")
    return df.select(file_id.alias("file_id"), "*").drop("file_name")


def _writer_task_count(lines_df: DataFrame, lines_per_task: int) -> int:
    line_count = lines_df.count()
    cores = lines_df.sparkSession.sparkContext.defaultParallelism
    return max(
        ceil(line_count / lines_per_task),
        min(cores, line_count // _MIN_LINES_PER_TASK),
        1,
    )


def _parts_by_file(part_files: list[FileInfo]) -> dict[str, list[FileInfo]]:
    def parse_part_path(part: FileInfo) -> tuple[str, int]:
        name, task_id = re.search(
            r"/file_name=([^/]+)/part-(\d+)[^/]*$", part.path
        ).groups()
        return unquote(name), int(task_id)

    parts = defaultdict(list)
    for part in sorted(part_files, key=parse_part_path):
        parts[parse_part_path(part)[0]].append(part)
    return parts


def _concat_parts(
    spark: SparkSession, fs: FileSystem, parts_by_file: dict[str, list[FileInfo]]
) -> dict[str, str]:
    """Concatenate each file's parts and return the resulting paths, keyed by file name.

    HDFS concatenates by relinking blocks. On a shared mount, one task per part copies it to its own
    byte range; retries are idempotent because they write the same bytes at the same offset.
    """
    merged_paths, copy_tasks = {}, []
    for name, parts in parts_by_file.items():
        if len(parts) == 1:
            merged_paths[name] = parts[0].path
            continue
        merged_path = merged_paths[name] = f"{parts[0].path}.whole"
        if fs.can_concatenate:
            fs.concatenate(merged_path, [part.path for part in parts])
            continue
        offsets = accumulate((part.size for part in parts), initial=0)
        for part, offset in zip(parts, offsets):
            copy_tasks.append(
                (fs.mounted_path(part.path), fs.mounted_path(merged_path), offset)
            )

    def copy_part(copy_task: tuple[str, str, int]) -> None:
        source_path, target_path, offset = copy_task
        target_fd = os.open(
            target_path, os.O_WRONLY | os.O_CREAT, 0o644
        )  # Must not truncate.
        with open(target_fd, "wb") as target, open(source_path, "rb") as source:
            target.seek(offset)
            shutil.copyfileobj(source, target)

    if copy_tasks:
        spark.sparkContext.parallelize(copy_tasks, len(copy_tasks)).foreach(copy_part)
    return merged_paths
