"""Spark session configuration for Python tasks that process wide rows."""

from pyspark.sql import SparkSession

from sirenlake.workers import ship_package

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def configure_python_workers(spark: SparkSession) -> None:
    """Ship the package to executors and limit the Arrow batch size unless it is already set.

    The JVM and Python hold several off-heap copies of each batch. At Spark's default batch size,
    that adds up to hundreds of megabytes per task when rows contain full documents.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
