"""SparkSession setup for the CLI.

Library functions take the caller's session. Their results do not depend on its time zone or
ANSI mode.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SMOKE_CHECK_ROWS = 5

# Disable the Spark UI, and clean up unreferenced checkpoints in long-running jobs.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Applied only to keys that the deployment has not already set.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "sirenlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(app_name).config(map=_STARTUP_SETTINGS)
    if master:
        builder = builder.master(master)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def smoke_check(spark: SparkSession) -> None:
    """Run a five-row job to fail fast on a broken cluster, before any table is accessed."""
    ids = [row.id for row in spark.range(SMOKE_CHECK_ROWS, numPartitions=1).collect()]
    if ids != list(range(SMOKE_CHECK_ROWS)):
        raise RuntimeError(f"the session failed its smoke check: got {ids}")
