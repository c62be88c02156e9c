"""Workload metrics: demand by hour of the week, stage durations, backlog and recent load."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    expr,
    inline,
    lead,
    lit,
    struct,
    try_divide,
    when,
)

from sirenlake.functions.evaluation import evaluate_once
from sirenlake.functions.formats import DAY, HOUR, floor_to, parse_seconds
from sirenlake.functions.missing import is_blank, is_empty
from sirenlake.functions.response import minutes_to_hundredths
from sirenlake.operators.cleaning import is_clean, with_features, with_response_seconds
from sirenlake.schema import EVENT_ID
from sirenlake.sources.scratch import stage, stage_table

# Stage or incident durations above this limit are treated as timestamp errors.
MAX_SPAN_SECONDS = 30 * DAY

STAGES = {
    "queue": ("add_ts", "disp_ts"),
    "travel": ("disp_ts", "arrivd_ts"),
    "on_scene": ("arrivd_ts", "closng_ts"),
}


def weekday_hour_profile(raw: DataFrame) -> DataFrame:
    """Return call and response metrics for all 168 hours of the week, even those without calls."""
    features = with_features(
        with_response_seconds(raw).withColumn("is_clean", is_clean())
    )
    observed = features.groupBy("day_of_week", "hour_of_day").agg(
        expr("count(*) AS calls"),
        expr("count_if(is_clean) AS clean_rows"),
        (avg(when(col("is_clean"), minutes_to_hundredths())) / 100).alias(
            "avg_response_mins"
        ),
        expr("avg(slow_response) FILTER (WHERE is_clean) AS slow_share"),
    )
    week = raw.sparkSession.range(7 * 24, numPartitions=1).selectExpr(
        "int(id DIV 24 + 1) AS day_of_week", "int(id % 24) AS hour_of_day"
    )
    # Safe to broadcast: at most 8 x 25 rows, including the null day and null hour.
    return week.join(broadcast(observed), week.columns, "left").fillna(
        0, ["calls", "clean_rows"]
    )


def stage_durations(raw: DataFrame, key: str = "cip_jobs") -> DataFrame:
    """Summarize durations per ``key`` and stage.

    Returns counts of unknown, implausible and valid durations, and the mean and max of valid ones.
    """
    timestamps = {name for bounds in STAGES.values() for name in bounds}
    durations = raw.withColumns(
        {name: parse_seconds(name) for name in timestamps}
    ).selectExpr(
        key, *(f"{end} - {start} AS {name}" for name, (start, end) in STAGES.items())
    )

    def summarize_stage(name: str) -> Column:
        plausible = f"{name} >= 0 AND {name} <= {MAX_SPAN_SECONDS}"
        return struct(
            lit(name).alias("stage"),
            expr(f"count_if({name} IS NULL) AS unknown_rows"),
            expr(f"count_if(NOT ({plausible})) AS implausible_rows"),
            expr(f"count_if({plausible}) AS measured_rows"),
            expr(f"avg({name}) FILTER (WHERE {plausible}) AS avg_seconds"),
            expr(f"max({name}) FILTER (WHERE {plausible}) AS max_seconds"),
        )

    stages = array(*map(summarize_stage, STAGES)).alias("stages")
    return durations.groupBy(key).agg(stages).select(key, inline("stages"))


def hourly_backlog(raw: DataFrame, key: str = "boro_nm") -> DataFrame:
    """Count incidents opened, open at the start and open at the peak, per ``key`` and clock hour.

    Hours without an open incident are omitted. The backlog is a running sum of open and close
    events, computed first within each hour and then across hours. This limits a window partition
    to 3,600 rows or one row per hour, regardless of how many incidents a key has.
    """
    intervals = evaluate_once(
        raw.where(~is_empty(key)),
        opens=parse_seconds("add_ts"),
        closes=parse_seconds("closng_ts"),
    ).where(f"closes > opens AND closes - opens <= {MAX_SPAN_SECONDS}")
    deltas = (
        intervals.selectExpr(key, "stack(2, opens, 1, closes, -1) AS (second, step)")
        .groupBy(key, "second")
        .agg(expr("sum(step) AS change"), expr("count_if(step > 0) AS opened"))
        .withColumn("hour", floor_to("second", HOUR))
    )
    within_hour = Window.partitionBy("hour", key).orderBy("second")
    hourly_deltas = (
        deltas.withColumn("rise", F.sum("change").over(_cumulative_window(within_hour)))
        .groupBy(key, "hour")
        .agg(
            expr("sum(opened) AS opened"),
            expr("sum(change) AS change"),
            expr("sum(if(second = hour, change, 0)) AS first_rise"),
            expr("max(rise) AS highest_rise"),
        )
    )
    across_hours = Window.partitionBy(key).orderBy("hour")
    backlog = hourly_deltas.withColumns(
        {
            "open_at_end": F.sum("change").over(_cumulative_window(across_hours)),
            "next_hour": lead("hour").over(across_hours),
        }
    ).withColumn("carried_in", expr("open_at_end - change"))

    # Forward-fill a non-zero backlog into the following hours that have no events.
    fill_end = f"if(open_at_end > 0, next_hour - {HOUR}, hour)"
    return (
        backlog.selectExpr(
            "*", f"explode(sequence(hour, {fill_end}, {HOUR})) AS covered"
        )
        .selectExpr(
            key,
            "timestamp_seconds(covered) AS hour_start",
            "if(covered = hour, opened, 0) AS opened",
            "if(covered = hour, carried_in + first_rise, open_at_end) AS open_at_start",
            "if(covered = hour, carried_in + greatest(first_rise, highest_rise), open_at_end)"
            " AS peak_open",
        )
        .where("peak_open > 0")
    )


def load_at_dispatch(raw: DataFrame, key: str = "nypd_pct_cd") -> DataFrame:
    """Compute precinct call volume and response time just before each clean incident's dispatch.

    ``calls_last_hour`` counts the calls entered in the previous hour and ``recent_avg_seconds`` is
    the mean response time of arrivals in the previous 24 hours. Both exclude the dispatch second
    itself, so they can be used as model features without leakage.

    To avoid a self-join, calls and arrivals become deltas on a per-second timeline. Its running
    sums reset at midnight, so a window partition holds at most 86,400 rows. Each incident is then
    joined to the timeline on its dispatch second.
    """
    parsed = evaluate_once(
        raw.where(~is_blank(key)),
        entered=parse_seconds("add_ts"),
        dispatched=parse_seconds("disp_ts"),
        arrived=parse_seconds("arrivd_ts"),
    ).withColumn("response_seconds", expr("arrived - dispatched"))
    response = when(is_clean(), col("response_seconds")).alias("response_seconds")
    calls = stage_table(
        parsed.select(EVENT_ID, key, "entered", "dispatched", response)
    ).frame

    timeline = stage(_load_timeline(calls, key))
    return (
        calls.where("response_seconds IS NOT NULL")
        .join(timeline.for_join(), ["dispatched", key])
        .selectExpr(
            EVENT_ID,
            key,
            "timestamp_seconds(dispatched) AS dispatched_at",
            "response_seconds",
            "calls_last_hour",
            "recent_avg_seconds",
        )
    )


def _load_timeline(calls: DataFrame, key: str) -> DataFrame:
    """Compute load metrics per ``key`` at each second in which a clean incident was dispatched."""

    def event_sql(
        second: str, calls: str = "0", arrivals: str = "0", emit: str = "false"
    ) -> str:
        deltas = f"{calls} AS calls, {arrivals} AS arrivals"
        return f"struct({second} AS second, {deltas}, {emit} AS asked)"

    def build_window_events(
        event_time: str, window_seconds: int, measure: str
    ) -> list[str]:
        start = f"({event_time} + 1)"
        end = f"({event_time} + 1 + {window_seconds})"
        midnight = f"{end} - pmod({end}, {DAY})"
        restart = f"if({midnight} > {start}, {midnight}, NULL)"
        deltas = {start: "1", restart: "1", end: "-1"}
        return [
            event_sql(second, **{measure: delta}) for second, delta in deltas.items()
        ]

    events = [
        *build_window_events("entered", HOUR, "calls"),
        *build_window_events("dispatched + response_seconds", DAY, "arrivals"),
        event_sql("if(response_seconds IS NULL, NULL, dispatched)", emit="true"),
    ]
    window = _cumulative_window(
        Window.partitionBy(floor_to("second", DAY), key).orderBy("second")
    )
    mean_response = try_divide(
        F.sum("seconds").over(window), F.sum("arrivals").over(window)
    )
    return (
        calls.selectExpr(key, "response_seconds", f"inline(array({', '.join(events)}))")
        .where("second IS NOT NULL")
        .groupBy(key, "second")
        .agg(
            expr("sum(calls) AS calls"),
            expr("sum(arrivals) AS arrivals"),
            expr("sum(arrivals * response_seconds) AS seconds"),
            expr("bool_or(asked) AS asked"),
        )
        .withColumns(
            {
                "calls_last_hour": F.sum("calls").over(window),
                "recent_avg_seconds": mean_response,
            }
        )
        .where("asked")
        .selectExpr(
            key, "second AS dispatched", "calls_last_hour", "recent_avg_seconds"
        )
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
