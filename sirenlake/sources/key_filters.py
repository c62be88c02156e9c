"""Skew-aware semi and anti joins for filtering a large table by a staged set of keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc

from sirenlake.sources.scratch import StagedFrame, stage

# Maximum number of hot keys excluded from the shuffle. This bounds skew: no remaining key can
# have more rows than the table's row count divided by this number.
MAX_HOT_KEYS = 10_000

_MIN_HOT_KEY_ROWS = 100


def semi_join_keys(df: DataFrame, key: str, staged_keys: StagedFrame) -> DataFrame:
    """Return the rows of a narrow table whose key is in ``staged_keys``.

    If the join requires a shuffle, the rows are deduplicated first.
    """
    if staged_keys.join_hint(key) != "broadcast":
        df = df.distinct()
    return df.join(staged_keys.for_join(key), key, "left_semi")


def anti_join_keys(df: DataFrame, key: str, staged_keys: StagedFrame) -> DataFrame:
    """Return the rows whose key is null or not in ``staged_keys``.

    If ``staged_keys`` is too large to broadcast, hot keys (which may include null) are handled by a
    bounded broadcast join first, and only the remaining rows are shuffled.
    """
    if staged_keys.join_hint(key) == "broadcast":
        return df.join(staged_keys.for_join(key), key, "left_anti")

    key_counts_df = df.groupBy(key).count().where(col("count") >= _MIN_HOT_KEY_ROWS)
    hot_keys_df = stage(
        key_counts_df.orderBy(desc("count")).limit(MAX_HOT_KEYS).select(key)
    ).frame
    unmatched_hot_keys_df = hot_keys_df.join(
        staged_keys.for_join(key), key, "left_anti"
    )

    def broadcast_join(keys_df: DataFrame, how: str) -> DataFrame:
        join_condition = col(key).eqNullSafe(col("hot_key"))
        return df.join(broadcast(keys_df.toDF("hot_key")), join_condition, how)

    non_hot_df = broadcast_join(hot_keys_df, "left_anti").join(
        staged_keys.for_join(key), key, "left_anti"
    )
    return non_hot_df.unionByName(broadcast_join(unmatched_hot_keys_df, "left_semi"))
