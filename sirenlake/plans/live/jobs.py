"""Generate a message feed from stored incidents."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from sirenlake.operators.messages import encode, with_stage_send_times
from sirenlake.sources.parquet import write_verified

log = logging.getLogger(__name__)


class PublishedFeed(NamedTuple):
    feed: DataFrame
    messages: int
    silent_rows: int


def publish_feed(raw_df: DataFrame, feed_dir: str) -> PublishedFeed:
    """Encode the records as feed messages and overwrite ``feed_dir`` in a single pass.

    Records with no event id or no valid timestamp emit no messages and count as ``silent_rows``.
    """
    observation = Observation()
    skipped_count = expr("count_if(array_max(sent) IS NULL) AS silent")
    table = write_verified(
        encode(with_stage_send_times(raw_df).observe(observation, skipped_count)),
        feed_dir,
    )
    log.info(
        "published %d messages; %d rows sent none",
        table.rows,
        observation.get["silent"],
    )
    return PublishedFeed(table.frame, table.rows, observation.get["silent"])
