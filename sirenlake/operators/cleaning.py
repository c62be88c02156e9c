"""Data cleaning rules and row-level feature derivation.

Every step is stateless and row-wise, so it also works on streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, dayofweek, when

from sirenlake.functions.evaluation import evaluate_once
from sirenlake.functions.formats import parse_date, parse_hour, parse_seconds
from sirenlake.functions.missing import is_empty, all_not_null
from sirenlake.functions.response import (
    IMPLAUSIBLE_SECONDS,
    is_plausible,
    seconds_to_minutes,
    night_flag,
    slow_flag,
    weekend_flag,
)

# Required columns: a record missing any of them cannot be used in any report.
KEY_COLUMNS = ("boro_nm", "typ_desc", "incident_date")


def has_keys() -> Column:
    """Check that all key columns are non-null. Empty and whitespace-only strings pass."""
    return all_not_null(*KEY_COLUMNS)


def has_timestamps() -> Column:
    """Check that dispatch and arrival timestamps are non-empty, without validating them."""
    return ~(is_empty("disp_ts") | is_empty("arrivd_ts"))


def is_clean() -> Column:
    """Check that the row passes every cleaning rule. Requires ``response_seconds``."""
    return has_keys() & is_plausible("response_seconds")


def with_response_seconds(raw: DataFrame) -> DataFrame:
    """Add ``response_seconds`` from dispatch to arrival, null unless both are valid."""
    elapsed = parse_seconds("arrivd_ts") - parse_seconds("disp_ts")
    return evaluate_once(raw, response_seconds=elapsed)


def with_calendar_features(raw: DataFrame) -> DataFrame:
    """Add ``hour_of_day`` and ``day_of_week`` (null if unparseable) and night and weekend flags."""
    return raw.withColumns(
        {
            "hour_of_day": parse_hour("incident_time"),
            "day_of_week": dayofweek(parse_date("incident_date")),
        }
    ).withColumns(
        {
            "is_night": night_flag("hour_of_day"),
            "is_weekend": weekend_flag("day_of_week"),
        }
    )


def with_features(df: DataFrame) -> DataFrame:
    """Add response minutes, calendar features and the label, then drop ``response_seconds``."""
    with_minutes = df.withColumn(
        "response_time_mins", seconds_to_minutes("response_seconds")
    )
    return (
        with_calendar_features(with_minutes)
        .withColumn("slow_response", slow_flag("response_seconds"))
        .drop("response_seconds")
    )


def plausible_responses(raw: DataFrame) -> DataFrame:
    """Return the rows that pass every cleaning rule, with ``response_seconds`` added."""
    complete_df = raw.where(has_keys() & has_timestamps())
    return with_response_seconds(complete_df).where(is_plausible("response_seconds"))


def clean(raw: DataFrame) -> DataFrame:
    """Build the clean table of valid rows with features and label. Does not deduplicate."""
    return with_features(plausible_responses(raw))


def funnel_counts() -> list[Column]:
    """Return row count aggregates for each cleaning step. Requires ``response_seconds``."""
    return [
        count("*").alias("before_rows"),
        count_if(has_keys()).alias("after_rows"),
        count_if(~has_keys()).alias("dropped_rows"),
        count_if(has_keys() & has_timestamps()).alias("timestamped_rows"),
        count_if(is_clean()).alias("clean_rows"),
    ]


def funnel(raw: DataFrame) -> DataFrame:
    """Return one row of counts before, during and after cleaning, computed in a single pass."""
    return with_response_seconds(raw).agg(*funnel_counts())


def rejection_reason() -> Column:
    """Return the first rule the row fails, or null if it is clean. Requires ``response_seconds``."""
    seconds = col("response_seconds")
    return (
        when(~has_keys(), "missing_key")
        .when(~has_timestamps(), "missing_timestamp")
        .when(seconds.isNull(), "invalid_timestamp")
        .when(seconds <= 0, "not_positive")
        .when(seconds >= IMPLAUSIBLE_SECONDS, "too_long")
    )


def cleaning_loss_by(raw: DataFrame, key: str = "typ_desc") -> DataFrame:
    """Count retained rows and the two main rejection reasons for each value of ``key``."""
    return (
        with_response_seconds(raw)
        .groupBy(key)
        .agg(
            count("*").alias("total_rows"),
            count_if(is_empty("arrivd_ts")).alias("missing_arrival"),
            count_if(col("response_seconds") == 0).alias("instant_arrival"),
            count_if(is_clean()).alias("clean_rows"),
        )
        .withColumn("kept_share", col("clean_rows") / col("total_rows"))
    )
