"""Text scans that track each row's position in its file, without a shuffle.

Spark packs several file splits into one task and gives text rows no position, so a plain scan
cannot identify a file's first line. This module assigns one task per split, which turns the
task's row counter into a position within the split. It also pins the split boundaries, so two
passes see the same splits even if executors are added or removed between them.
"""

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, expr

from sirenlake.sources.filesystem import literal_path, total_size

SPLIT_BYTES_SETTING = "spark.sirenlake.maxSplitBytes"
DEFAULT_MAX_SPLIT_BYTES = 128 << 20

_MIN_SPLIT_BYTES = 4 << 20

# monotonically_increasing_id() counts a task's rows in its low 33 bits.
_ROW_COUNTER_MASK = (1 << 33) - 1


def max_split_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes that one task reads."""
    return int(spark.conf.get(SPLIT_BYTES_SETTING, str(DEFAULT_MAX_SPLIT_BYTES)))


def file_name() -> Column:
    """Return each row's source ``file_name``, URL-decoded from Spark's file metadata."""
    encoded = "_metadata.file_name"
    decoded = f"url_decode(replace({encoded}, '+', '%2B'))"
    return expr(f"if(contains({encoded}, '%'), {decoded}, {encoded})").alias(
        "file_name"
    )


def scan_with_positions(
    spark: SparkSession,
    paths: Sequence[str],
    load: Callable[[DataFrameReader], DataFrame],
) -> DataFrame:
    """Scan ``paths`` using ``load``, adding ``file_name``, ``split_start`` and ``line_no``.

    ``line_no`` is 0 for a file's first row and increases monotonically, with gaps between splits.
    """
    bytes_per_core = total_size(spark, *paths) // spark.sparkContext.defaultParallelism
    split_bytes = min(max_split_bytes(spark), max(_MIN_SPLIT_BYTES, bytes_per_core))

    # Split sizes come from the config of the session that created the scan. Use a separate session
    # to leave the caller's config unchanged, and pass the scan back through a global temp view.
    scan_session = spark.newSession()
    scan_session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    scan_session.conf.set("spark.sql.files.openCostInBytes", split_bytes)
    scan_session.conf.set("spark.sql.files.maxPartitionNum", 2**31 - 1)
    view = f"scan_{uuid4().hex}"
    split_start = col("_metadata.file_block_start").alias("split_start")
    load(scan_session.read).select("*", file_name(), split_start).createGlobalTempView(
        view
    )
    df = spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    spark.catalog.dropGlobalTempView(view)

    row_in_split = f"(monotonically_increasing_id() & {_ROW_COUNTER_MASK})"
    return df.selectExpr("*", f"2 * split_start + {row_in_split} AS line_no")


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read every line, including empty lines, as ``line_text`` with its position."""

    def load(reader: DataFrameReader) -> DataFrame:
        return reader.text([literal_path(path) for path in paths], lineSep="\n")

    return scan_with_positions(spark, paths, load).withColumnRenamed(
        "value", "line_text"
    )


def drop_header_rows(df: DataFrame) -> DataFrame:
    """Filter out the rows flagged ``is_header`` and drop that column."""
    return df.where("NOT is_header").drop("is_header")
