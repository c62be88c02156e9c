"""One-week forecast of call volume per borough and hour.

Each hourly forecast is the expected daily total times that hour's typical share of the weekday.
Both are estimated from the full history. Daily totals are recency-weighted and adjusted for the
citywide trend. Hourly shares exclude each hour's busiest day, so that duplicate reports of one
incident are not mistaken for seasonality. Weekdays with little history fall back on the other days.
"""

from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    tanh,
    when,
)

from sirenlake.functions.formats import HOUR, parse_hour
from sirenlake.functions.literals import array_literal
from sirenlake.functions.missing import is_empty
from sirenlake.operators.trends import with_incident_day
from sirenlake.sources.scratch import stage

HORIZON_HOURS = 7 * 24

# A day's weight decays to 1/4 at this age and 1/16 at three times this age, but never reaches 0.
QUARTER_WEIGHT_DAYS = 56

# The trend is damped past the end of the history, adding at most this many days of growth.
TREND_WINDOW_DAYS = 56

# Prior weight, in full-weight days, for shrinking weekday totals towards the borough's daily mean.
MEAN_DAY_WEIGHT = 0.1

# A borough's own hourly pattern outweighs the city's once it has this many calls on a weekday.
CITY_PATTERN_CALLS = 2000

# A weekday's citywide pattern outweighs the all-days pattern once it has this many calls.
DAILY_PATTERN_CALLS = 240

_TREND_LAG_DAYS = 28


class _CityProfile(NamedTuple):
    """Citywide call statistics. Days and weekdays are offsets from the cutoff."""

    usual_calls: float
    last_day: int
    daily_growth: float
    weekday_weights: list[float]
    hour_shares: list[float]


def forecast_hourly_volume(
    raw: DataFrame, cutoff: date, key: str = "boro_nm"
) -> DataFrame:
    """Return ``forecast_calls`` and ``actual_calls`` for 168 hours from the start of ``cutoff``.

    Covers every non-empty ``key`` with a call before the cutoff. Only calls before the cutoff are
    used to fit the forecast.
    """
    cutoff_day = (cutoff - date(1970, 1, 1)).days
    counts = (
        raw.where(~is_empty(key))
        .withColumn("hour", parse_hour("incident_time"))
        .groupBy(key, "incident_date", "hour")
        .agg(count("hour").alias("calls"))
    )
    hourly_counts = stage(
        with_incident_day(counts)
        .selectExpr(
            key, f"unix_date(incident_day) - {cutoff_day} AS day", "hour", "calls"
        )
        .where("calls > 0 AND day < 7")
        .withColumn("weekday", expr("pmod(day, 7)"))
    ).frame
    history = hourly_counts.where("day < 0")
    city = _fit_city_profile(history)

    forecast_grid = (
        history.select(key)
        .distinct()
        .selectExpr(key, f"explode(sequence(0, {HORIZON_HOURS - 1})) AS slot")
        .selectExpr(key, "int(slot DIV 24) AS weekday", "slot % 24 AS hour")
    )
    slot_counts = hourly_counts.groupBy(*forecast_grid.columns).agg(
        expr("sum(if(day < 0, calls, 0)) - max(if(day < 0, calls, 0)) AS past_calls"),
        expr("sum(if(day >= 0, calls, 0)) AS actual_calls"),
    )
    # One row for each of the 168 hours of the week, few enough to broadcast.
    city_slots = slot_counts.groupBy("weekday", "hour").agg(
        F.sum("past_calls").alias("city_calls")
    )

    weekday_window = Window.partitionBy(key, "weekday")
    daily_share = array_literal(city.hour_shares, "double")[col("hour")]
    city_calls = col("city_calls") + DAILY_PATTERN_CALLS * daily_share
    city_share = city_calls / F.sum(city_calls).over(weekday_window)
    smoothed_calls = col("past_calls") + CITY_PATTERN_CALLS * city_share
    hourly_share = smoothed_calls / (
        F.sum("past_calls").over(weekday_window) + CITY_PATTERN_CALLS
    )

    weight = array_literal(city.weekday_weights, "double")[col("weekday")]
    week_total = F.sum("weighted_calls").over(Window.partitionBy(key, "hour"))
    day_mean = week_total / sum(city.weekday_weights)
    day_total = (col("weighted_calls") + MEAN_DAY_WEIGHT * day_mean) / (
        weight + MEAN_DAY_WEIGHT
    )
    return (
        forecast_grid.join(slot_counts, forecast_grid.columns, "left")
        .join(broadcast(city_slots), ["weekday", "hour"], "left")
        .join(_weighted_calls(history, key, city), [key, "weekday"], "left")
        .fillna(0, ["past_calls", "actual_calls", "city_calls", "weighted_calls"])
        .select(
            key,
            expr(
                f"timestamp_seconds((({cutoff_day}L + weekday) * 24 + hour) * {HOUR}) AS hour_start"
            ),
            "actual_calls",
            (day_total * hourly_share).alias("forecast_calls"),
        )
    )


def _day_weight(age, completeness):
    """Weight a day by recency and completeness. Accepts Spark columns or NumPy arrays.

    ``completeness`` is the citywide call count relative to a typical day, capped at 1. Low-volume
    days are treated as partially recorded, and days with no calls get zero weight.
    """
    return (completeness / (1 + age / QUARTER_WEIGHT_DAYS)) ** 2


def _fit_city_profile(history: DataFrame) -> _CityProfile:
    """Fit the citywide profile on the driver, collecting at most one row per calendar day."""
    table = (
        history.groupBy("day")
        .pivot("hour", list(range(24)))
        .sum("calls")
        .fillna(0)
        .toArrow()
    )
    if not len(table):
        return _CityProfile(1.0, 0, 0.0, [1.0] * 7, [1 / 24] * 24)
    days, *by_hour = (column.to_numpy() for column in table.sort_by("day").columns)
    calls = np.sum(by_hour, axis=0)
    # Weight days by sqrt(calls) so that neither mistyped dates nor a single spike set the median.
    median = _weighted_median(calls, np.sqrt(calls))
    completeness = np.minimum(calls / median, 1)
    last_day = int(days[completeness >= 0.5].max())
    weights = _day_weight((last_day - days).clip(0), completeness)

    _, current_idx, lagged_idx = np.intersect1d(
        days, days + _TREND_LAG_DAYS, return_indices=True
    )
    pair_weights = np.minimum(completeness[current_idx], completeness[lagged_idx]) ** 2
    growth = 0.0
    if pair_weights.sum() >= _TREND_LAG_DAYS / 2:
        growth_rates = np.log(calls[current_idx] / calls[lagged_idx]) / _TREND_LAG_DAYS
        growth = _weighted_median(growth_rates, weights[current_idx] * pair_weights)

    trimmed = np.sum(by_hour, axis=1) - np.max(by_hour, axis=1) + 1
    by_weekday = np.bincount(days % 7, weights, minlength=7).tolist()
    return _CityProfile(
        median, last_day, growth, by_weekday, (trimmed / trimmed.sum()).tolist()
    )


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = values.argsort()
    return float(
        values[order][np.searchsorted(weights[order].cumsum(), weights.sum() / 2)]
    )


def _weighted_calls(history: DataFrame, key: str, city: _CityProfile) -> DataFrame:
    """Sum weighted daily totals per ``key`` and weekday, trend-adjusted to the forecast week.

    Each total is first clipped to within three Poisson standard deviations of the weighted median,
    so that outliers such as storms or outages do not carry into the forecast.
    """
    age = city.last_day - col("day")
    completeness = least(F.sum("calls") / city.usual_calls, lit(1))
    weight = _day_weight(greatest(age, lit(0)), completeness)
    day_weights = history.groupBy("day").agg(weight.alias("weight"))
    damped_days = TREND_WINDOW_DAYS * tanh(
        (col("weekday") - city.last_day) / TREND_WINDOW_DAYS
    )
    # Cap the exponent so that a date with a mistyped century cannot cause an overflow.
    growth_factor = exp(least(city.daily_growth * (age + damped_days), lit(5)))

    window = Window.partitionBy(key, "weekday")
    weight_sum = array_literal(city.weekday_weights, "double")[col("weekday")]
    cum_weight = col("silent") + F.sum("weight").over(window.orderBy("total"))
    median = when(col("silent") > weight_sum / 2, 0).when(
        cum_weight >= weight_sum / 2, col("total")
    )
    clipped = "least(greatest(total, usual - leeway), usual + leeway)"
    zero_days_term = "max(silent * greatest(usual - leeway, 0))"
    return (
        history.groupBy(key, "weekday", "day")
        .agg((F.sum("calls") * growth_factor).alias("total"))
        .join(broadcast(day_weights), "day")
        .withColumn(
            "silent", greatest(weight_sum - F.sum("weight").over(window), lit(0))
        )
        .withColumn("usual", median)
        .withColumn("usual", F.min("usual").over(window))
        .withColumn("leeway", expr("3 * sqrt(usual + 1)"))
        .groupBy(key, "weekday")
        .agg(expr(f"sum(weight * {clipped}) + {zero_days_term} AS weighted_calls"))
    )
