"""Late-data thresholds and the watermark delay."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from sirenlake.functions.formats import HOUR, MINUTE

# Maximum difference between a message's event time and receive time for it to be counted.
TIMELY_SECONDS = 2 * HOUR

# How far out of `received_at` order a source may deliver messages.
OUT_OF_ORDER_SECONDS = 1 * MINUTE

# Timely messages can be early or late, but always lag the maximum event time by less than this.
WATERMARK_DELAY_SECONDS = 2 * TIMELY_SECONDS + OUT_OF_ORDER_SECONDS + 1


def is_timely(seconds_column: str) -> Column:
    """Check that ``received_at`` is at most ``TIMELY_SECONDS`` before or after ``seconds_column``."""
    delay = f"unix_micros(received_at) - {seconds_column} * 1000000"
    return expr(f"abs({delay}) <= {TIMELY_SECONDS * 1_000_000}")
