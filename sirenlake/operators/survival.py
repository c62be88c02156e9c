"""Survival analysis of response times, treating dispatches without an arrival as censored."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, product

from sirenlake.functions.evaluation import evaluate_once
from sirenlake.functions.formats import MINUTE, parse_seconds
from sirenlake.functions.missing import is_empty
from sirenlake.functions.response import IMPLAUSIBLE_SECONDS
from sirenlake.operators.cleaning import has_keys


def arrival_curve(raw: DataFrame, key: str = "boro_nm") -> DataFrame:
    """Estimate the Kaplan-Meier share of incidents reached, per ``key`` and minute after dispatch.

    The clean table drops every dispatch without an arrival, which biases response times downward.
    Here such a dispatch is right-censored: it counts as ``waiting`` until the minute it was closed,
    capped at ``IMPLAUSIBLE_SECONDS``. A window partition holds one row per minute up to that cap.
    """
    dispatches = raw.where(has_keys()).select(
        key,
        "disp_ts",
        (~is_empty("arrivd_ts")).alias("arrived"),
        expr("coalesce(nullif(arrivd_ts, ''), closng_ts) AS end_ts"),
    )
    minute = expr(
        f"int(ceil(least(seconds, {IMPLAUSIBLE_SECONDS}) / {MINUTE})) AS within_mins"
    )
    window = Window.partitionBy(key).orderBy("within_mins")
    reverse_window = Window.partitionBy(key).orderBy(desc("within_mins"))
    return (
        evaluate_once(
            dispatches, seconds=parse_seconds("end_ts") - parse_seconds("disp_ts")
        )
        .where(f"seconds > 0 AND (seconds < {IMPLAUSIBLE_SECONDS} OR NOT arrived)")
        .groupBy(key, minute)
        .agg(
            expr("count_if(arrived) AS arrivals"),
            expr("count_if(NOT arrived) AS closed_unreached"),
        )
        .withColumn(
            "waiting", expr("sum(arrivals + closed_unreached)").over(reverse_window)
        )
        .withColumn(
            "reached_share", 1 - product(expr("1 - arrivals / waiting")).over(window)
        )
    )
