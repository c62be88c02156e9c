"""Broker delivery metrics: message delays and outages in a stored feed.

A message's delay is the time from the latest event it reports to its receipt. Redelivered
messages are deduplicated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    timestamp_seconds,
)

from sirenlake.functions.evaluation import evaluate_once
from sirenlake.functions.formats import DAY, HOUR, MINUTE, floor_to, parse_seconds
from sirenlake.operators.messages import (
    STAGE_TIMESTAMPS,
    reported_stage,
    usable_messages,
)
from sirenlake.operators.workload import MAX_SPAN_SECONDS

# Inclusive upper bound of each delay bucket, in seconds. Buckets are not cumulative.
DELAY_LIMITS = {
    "within_minute": MINUTE,
    "within_ten_minutes": 10 * MINUTE,
    "within_two_hours": 2 * HOUR,
    "within_day": DAY,
}


def delay_profile(feed: DataFrame) -> DataFrame:
    """Count the messages in each delay bucket, per stage.

    Use this to choose how long the streaming jobs wait for late data. ``early`` messages arrived
    before their own timestamp and ``undated`` messages have no valid timestamp.
    """
    bucket_counts = [expr("count_if(delay < 0) AS early")]
    lower_bound = "delay >= 0"
    for name, limit in DELAY_LIMITS.items():
        bucket_counts.append(
            expr(f"count_if({lower_bound} AND delay <= {limit}) AS {name}")
        )
        lower_bound = f"delay > {limit}"
    return (
        _message_delays(feed)
        .groupBy("stage")
        .agg(
            count("*").alias("messages"),
            *bucket_counts,
            expr(f"count_if({lower_bound}) AS later"),
            expr("count_if(delay IS NULL) AS undated"),
        )
    )


def detect_outages(
    feed: DataFrame, max_delay_seconds: int = 10 * MINUTE, min_messages: int = 10
) -> DataFrame:
    """Return the event-time hours in which most messages exceeded ``max_delay_seconds``.

    Gaps in traffic would be an unreliable signal: some messages still arrive during an outage, and
    volume is low at night. Messages whose delay can only be a clock error are excluded.
    """
    hour_start = timestamp_seconds(floor_to("reported", HOUR)).alias("hour_start")
    return (
        _message_delays(feed)
        .where(F.abs("delay") <= MAX_SPAN_SECONDS)
        .groupBy(hour_start)
        .agg(
            count("*").alias("messages"),
            count_if(col("delay") > max_delay_seconds).alias("held_back"),
        )
        .where(f"messages >= {min_messages} AND 2 * held_back > messages")
        .orderBy("hour_start")
    )


def _message_delays(feed: DataFrame) -> DataFrame:
    """Return each usable message's ``stage``, and its ``reported`` time and ``delay`` in seconds."""
    messages = evaluate_once(
        usable_messages(feed, STAGE_TIMESTAMPS),
        stage=reported_stage(),
        reported=coalesce(*map(parse_seconds, reversed(STAGE_TIMESTAMPS))),
    )
    delay = "(unix_micros(received_at) - reported * 1000000) / 1000000 AS delay"
    return messages.selectExpr("msg_id", "stage", "reported", delay).distinct()
