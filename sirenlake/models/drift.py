"""Month-over-month feature and label drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from sirenlake.operators.trends import with_incident_day
from sirenlake.sources.scratch import stage

MONITORED_COLUMNS = (
    "boro_nm",
    "typ_desc",
    "hour_of_day",
    "day_of_week",
    "slow_response",
)


def monthly_drift(
    clean: DataFrame, columns: Sequence[str] = MONITORED_COLUMNS
) -> DataFrame:
    """Compute each column's month-over-month total variation ``distance`` and new value count.

    Null counts as a distinct value. A month is included only if the previous calendar month also
    has rows.
    """
    stack_args = ", ".join(f"'{name}', string({name})" for name in columns)
    counts = stage(
        with_incident_day(clean)
        .selectExpr(
            "trunc(incident_day, 'month') AS month",
            f"stack({len(columns)}, {stack_args}) AS (feature, value)",
        )
        .groupBy("month", "feature", "value")
        .count()
    ).frame

    # Emit each count twice: as `now` for its own month and as `before` for the next month.
    stacked_counts = counts.selectExpr(
        "feature",
        "value",
        "stack(2, month, count, 0L, add_months(month, 1), 0L, count) AS (month_start, now, before)",
    )
    value_counts = stacked_counts.groupBy("month_start", "feature", "value").agg(
        F.sum("now").alias("now"), F.sum("before").alias("before")
    )
    # Four-digit years allow 120,000 months at most, few enough to broadcast.
    monthly_totals = (
        stacked_counts.where(col("feature") == columns[0])
        .groupBy("month_start")
        .agg(F.sum("now").alias("incidents"), F.sum("before").alias("incidents_before"))
        .where("incidents > 0 AND incidents_before > 0")
    )
    share_diff = "abs(now / incidents - before / incidents_before)"
    return (
        value_counts.join(broadcast(monthly_totals), "month_start")
        .groupBy("month_start", "feature", "incidents")
        .agg(
            expr(f"least(sum({share_diff}) / 2, 1) AS distance"),
            expr("count_if(before = 0) AS new_values"),
        )
    )
