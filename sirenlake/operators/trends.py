"""Daily and monthly trend metrics.

Rows are first aggregated to one per group and calendar period, so the size of each time window is
bounded by the number of periods.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    datediff,
    desc,
    expr,
    lag,
    rank,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from sirenlake.functions.evaluation import evaluate_once
from sirenlake.functions.formats import parse_date
from sirenlake.functions.missing import is_blank, is_empty
from sirenlake.operators.response import response_totals


def with_incident_day(df: DataFrame) -> DataFrame:
    """Parse ``incident_date`` into ``incident_day`` and drop rows with an invalid date.

    Each date has only one valid string form, so rows can be grouped by the string before parsing.
    """
    with_day = evaluate_once(df, incident_day=parse_date("incident_date"))
    return with_day.where("incident_day IS NOT NULL")


def daily_response(clean: DataFrame, key: str = "boro_nm", days: int = 7) -> DataFrame:
    """Compute daily response metrics per ``key`` and rolling ones over ``days`` calendar days."""
    day_window = Window.partitionBy(key).orderBy(unix_date("incident_day"))
    trailing = day_window.rangeBetween(1 - days, 0)
    incidents = F.sum("incidents").over(trailing)
    hundredths = F.sum("hundredths").over(trailing)
    return with_incident_day(response_totals(clean, key, "incident_date")).select(
        key,
        "incident_day",
        "incidents",
        expr("hundredths / (100 * incidents) AS avg_response_mins"),
        incidents.alias(f"incidents_{days}d"),
        (hundredths / (100 * incidents)).alias(f"avg_response_mins_{days}d"),
        (F.sum("slow_count").over(trailing) / incidents).alias(f"slow_share_{days}d"),
    )


def detect_volume_surges(
    raw: DataFrame,
    key: str = "boro_nm",
    days: int = 28,
    sigmas: int = 3,
    min_calls: int = 5,
) -> DataFrame:
    """Flag days when a key's calls are over ``sigmas`` standard deviations above the baseline mean.

    The baseline is the preceding ``days`` days, with days without calls counted as 0. A key's first
    ``days`` days have no baseline and are omitted. The comparison is squared and uses integer
    arithmetic, so a day exactly at the threshold is never a surge.
    """
    day_window = Window.partitionBy(key).orderBy(unix_date("incident_day"))
    baseline = day_window.rangeBetween(-days, -1)
    calls = col("calls").cast("decimal(16, 0)")
    return (
        with_incident_day(
            raw.where(~is_empty(key)).groupBy(key, "incident_date").count()
        )
        .withColumnRenamed("count", "calls")
        .withColumns(
            {
                "first_day": F.min("incident_day").over(day_window),
                "total": zeroifnull(F.sum(calls).over(baseline)),
                "squares": zeroifnull(F.sum(calls * calls).over(baseline)),
            }
        )
        .where(datediff("incident_day", "first_day") >= days)
        .selectExpr(
            "*",
            f"{days} * calls - total AS excess",
            f"{days} * squares - total * total AS spread",
        )
        .selectExpr(
            key,
            "incident_day",
            "calls",
            f"double(total) / {days} AS baseline_mean",
            f"sqrt(spread) / {days} AS baseline_sd",
            f"calls >= {min_calls} AND excess > 0 AND excess * excess > {sigmas**2} * spread"
            " AS is_surge",
        )
    )


def monthly_slow_ranking(clean: DataFrame, key: str = "nypd_pct_cd") -> DataFrame:
    """Rank non-blank ``key`` values by monthly slow share, including the previous month's share."""
    month = trunc("incident_day", "month").alias("month_start")
    rank_window = Window.partitionBy("month_start").orderBy(desc("slow_share"))
    history = Window.partitionBy(key).orderBy("month_start")
    consecutive = add_months(lag("month_start").over(history), 1) == col("month_start")
    return (
        response_totals(with_incident_day(clean.where(~is_blank(key))), month, key)
        .selectExpr(
            "month_start", key, "incidents", "slow_count / incidents AS slow_share"
        )
        .withColumn("slow_rank", rank().over(rank_window))
        .withColumn(
            "previous_slow_share", when(consecutive, lag("slow_share").over(history))
        )
    )
