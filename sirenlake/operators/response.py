"""Response-time reports over the clean table.

Every report aggregates before the shuffle, and window functions run only on those aggregates, so
a large borough or incident type does not cause task skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, col, count, desc, expr, row_number

from sirenlake.functions.response import (
    minutes_to_hundredths,
    rounded_mean,
    minutes_to_seconds,
)

PERCENTILES = (50, 90, 99)


def response_totals(clean: DataFrame, *keys: str | Column) -> DataFrame:
    """Return ``incidents``, ``slow_count`` and ``hundredths`` (total minutes * 100) per group."""
    return clean.groupBy(*keys).agg(
        expr("count(*) AS incidents"),
        expr("sum(slow_response) AS slow_count"),
        F.sum(minutes_to_hundredths()).alias("hundredths"),
    )


def by_borough(clean: DataFrame, key: str = "boro_nm") -> DataFrame:
    """Report incidents, rounded mean minutes and slow responses per borough, slowest first."""
    return (
        response_totals(clean, key)
        .select(
            key,
            col("incidents").alias("total_incidents"),
            rounded_mean("hundredths", "incidents").alias("avg_response_mins"),
            "slow_count",
        )
        .orderBy(desc("avg_response_mins"), key)
    )


def by_hour(clean: DataFrame, key: str = "hour_of_day") -> DataFrame:
    """Report incidents, rounded mean minutes and slow percentage per hour, null hours first."""
    return (
        response_totals(clean, key)
        .withColumn("slow_basis_points", col("slow_count") * 10_000)
        .select(
            key,
            col("incidents").alias("total"),
            rounded_mean("hundredths", "incidents").alias("avg_response"),
            rounded_mean("slow_basis_points", "incidents").alias("slow_pct"),
        )
        .orderBy(key)
    )


def label_balance(frame: DataFrame, label: str = "slow_response") -> DataFrame:
    """Return the row ``count`` for each label value."""
    return frame.groupBy(label).count()


def percentiles(
    clean: DataFrame, key: str = "boro_nm", percents: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute exact nearest-rank percentiles and the maximum of response minutes per ``key``.

    Response time has fewer than 7,200 distinct values, so this uses cumulative counts instead of
    sorting the rows.
    """
    cumulative_counts = _cumulative_counts(clean, key, "response_time_mins")
    percentile_exprs = (
        expr(
            f"min(response_time_mins) FILTER (WHERE reached * 100 >= total * {percent})"
            f" AS p{percent}_mins"
        )
        for percent in percents
    )
    return cumulative_counts.groupBy(key).agg(
        F.max("total").alias("incidents"),
        *percentile_exprs,
        F.max("response_time_mins").alias("max_mins"),
    )


def histogram(clean: DataFrame, key: str = "boro_nm") -> DataFrame:
    """Return the incident count and cumulative share per ``key`` and one-minute bucket."""
    bucketed = clean.withColumn("within_mins", ceil("response_time_mins").cast("int"))
    return _cumulative_counts(bucketed, key, "within_mins").selectExpr(
        key, "within_mins", "incidents", "reached / total AS reached_share"
    )


def slowest_types(
    clean: DataFrame, key: str = "boro_nm", top_n: int = 5, min_incidents: int = 10
) -> DataFrame:
    """Return the ``top_n`` incident types with the highest mean response time per ``key``.

    Types with fewer than ``min_incidents`` incidents for that key are excluded.
    """
    slowest_first = Window.partitionBy(key).orderBy(desc("avg_seconds"), "typ_desc")
    return (
        clean.groupBy(key, "typ_desc")
        .agg(
            count("*").alias("incidents"),
            avg(minutes_to_seconds()).alias("avg_seconds"),
            avg("slow_response").alias("slow_share"),
        )
        .where(col("incidents") >= min_incidents)
        .withColumn("slow_rank", row_number().over(slowest_first))
        .where(col("slow_rank") <= top_n)
        .select(key, "slow_rank", "typ_desc", "incidents", "avg_seconds", "slow_share")
    )


def cube(
    clean: DataFrame, keys: Sequence[str] = ("boro_nm", "is_night", "is_weekend")
) -> DataFrame:
    """Aggregate response metrics over every subset of ``keys``, with null meaning all values.

    Subtotals are rolled up from the finest-grained aggregates.
    """
    return (
        response_totals(clean, *keys)
        .cube(*keys)
        .agg(
            expr("sum(incidents) AS incidents"),
            expr("sum(slow_count) AS slow_count"),
            expr("sum(hundredths) / (100 * sum(incidents)) AS avg_response_mins"),
        )
    )


def _cumulative_counts(frame: DataFrame, key: str, value_column: str) -> DataFrame:
    window = Window.partitionBy(key)
    return (
        frame.groupBy(key, value_column)
        .agg(count("*").alias("incidents"))
        .withColumns(
            {
                "reached": F.sum("incidents").over(window.orderBy(value_column)),
                "total": F.sum("incidents").over(window),
            }
        )
    )
