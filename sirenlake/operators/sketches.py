"""Approximate aggregations using mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from sirenlake.functions.formats import is_located
from sirenlake.functions.missing import is_blank, is_empty
from sirenlake.functions.names import quoted
from sirenlake.operators.response import PERCENTILES
from sirenlake.operators.trends import with_incident_day

# HyperLogLog sketches of 2^14 buckets have a standard error of 0.8% and take 16 KiB at most.
SKETCH_BITS = 14

# The rank error of an approximate percentile is at most the group's row count divided by this.
PERCENTILE_ACCURACY = 1000

_MERGE_GROUPS = 256


def approx_percentiles(
    clean: DataFrame, key: str = "typ_desc", percents: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return the incident count and approximate response percentiles (minutes) per ``key``."""
    fractions = [percent / 100 for percent in percents]
    estimates = percentile_approx("response_time_mins", fractions, PERCENTILE_ACCURACY)
    return (
        clean.groupBy(key)
        .agg(count("*").alias("incidents"), estimates.alias("estimates"))
        .selectExpr(
            key,
            "incidents",
            *(
                f"estimates[{index}] AS p{percent}_mins"
                for index, percent in enumerate(percents)
            ),
        )
    )


def distinct_profile(df: DataFrame) -> DataFrame:
    """Return the count and approximate distinct count of non-blank values in each column.

    Partial sketches are merged in two stages so that no single task receives them all.
    """
    hashes = df.select(
        *(
            when(~is_blank(name), xxhash64(quoted(name))).alias(name)
            for name in df.columns
        ),
        (spark_partition_id() % _MERGE_GROUPS).alias("_merge_group"),
    )
    summaries = (
        struct(
            lit(name).alias("column_name"),
            expr(f"count({quoted(name)}) AS filled_rows"),
            expr(f"hll_sketch_agg({quoted(name)}, {SKETCH_BITS}) AS sketch"),
        )
        for name in df.columns
    )
    # Add an all-null row so that every column gets a summary even if the input is empty.
    null_row = df.sparkSession.sql("SELECT 0 AS _merge_group")
    return (
        hashes.unionByName(null_row, allowMissingColumns=True)
        .groupBy("_merge_group")
        .agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .groupBy("column_name")
        .agg(
            F.sum("filled_rows").alias("filled_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def daily_location_sketches(raw: DataFrame, key: str = "boro_nm") -> DataFrame:
    """Count geocoded rows and build a ``locations`` HLL sketch per non-empty ``key`` and day."""
    location_hash = xxhash64("geo_cd_x", "geo_cd_y")
    return (
        with_incident_day(raw.where(~is_empty(key) & is_located()))
        .groupBy(key, "incident_day")
        .agg(
            count("*").alias("incidents"),
            hll_sketch_agg(location_hash, SKETCH_BITS).alias("locations"),
        )
    )


def roll_up_locations(daily_sketches: DataFrame, key: str = "boro_nm") -> DataFrame:
    """Roll up daily sketches to incident and distinct location counts by day, month and overall."""
    grains = "'day', incident_day, 'month', trunc(incident_day, 'month'), 'all', NULL"
    return (
        daily_sketches.selectExpr("*", f"stack(3, {grains}) AS (grain, period_start)")
        .groupBy(key, "grain", "period_start")
        .agg(
            F.sum("incidents").alias("incidents"),
            hll_sketch_estimate(hll_union_agg("locations")).alias("approx_locations"),
        )
    )
