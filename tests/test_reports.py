"""Tests for cases the specifications do not cover: row order, boundaries and arbitrary schemas."""

from collections import Counter

import pytest

from sirenlake.operators import delivery, profiling, survival, trends, volume, workload
from sirenlake.operators.cleaning import clean
from sirenlake.operators.ranking import with_row_number
from sirenlake.plans.quality import queries as quality
from sirenlake.plans.reports import queries as reports
from tests.records import (
    timestamp_at,
    make_dataframe,
    make_incident,
    make_message,
    format_timestamp,
)

HOUR = 3600
DAY = 24 * HOUR


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (reports.incidents_by_borough, lambda row: -row.total_incidents),
        (reports.top_incident_types, lambda row: (-row.frequency, row.typ_desc)),
        (reports.incidents_by_hour_prefix, lambda row: row.hour_of_day),
        (reports.response_by_borough, lambda row: -row.avg_response_mins),
        (
            reports.response_by_hour,
            lambda row: -1 if row.hour_of_day is None else row.hour_of_day,
        ),
        (quality.arrival_coverage_by_borough, lambda row: -row.total_incidents),
    ],
)
def test_report_rows_are_sorted(spark, awkward_tables, query, order):
    rows = query(spark, awkward_tables).collect()
    assert rows == sorted(rows, key=order)


def test_preview_returns_ten_unmodified_rows(spark, awkward_tables):
    preview_counts = Counter(quality.preview_incidents(spark, awkward_tables).collect())
    assert preview_counts.total() == 10
    assert preview_counts <= Counter(
        quality.project_incident_columns(spark, awkward_tables).collect()
    )


def test_profiles_and_counts_support_arbitrary_schemas(spark):
    rows = [(1, " ", "b"), (None, "", "a"), (3, None, "b"), (4, "\t", "")]
    df = spark.createDataFrame(
        rows, "`order.no` int, `odd `` name` string, `item.kind` string"
    )
    assert profiling.blank_profile(df).first().asDict() == dict(
        zip(df.columns, [1, 3, 1])
    )
    assert profiling.scorecard(df, {"unnamed": "odd ` name"}).collect() == [(4, 2)]
    assert volume.most_frequent(df, "item.kind", top=1).collect() == [("b", 2)]


@pytest.mark.parametrize(("calls", "is_surge"), [(5, False), (6, True)])
def test_surge_requires_more_than_three_standard_deviations(spark, calls, is_surge):
    daily_counts = [1, 3] * 14 + [calls]
    records = [
        make_incident(entered=day * DAY)
        for day, n in enumerate(daily_counts)
        for _ in range(n)
    ]
    (row,) = trends.detect_volume_surges(
        make_dataframe(spark, "raw_incidents", records)
    ).collect()
    assert row[2:] == (calls, 2.0, 1.0, is_surge)


def test_backlog_fills_empty_hours_and_adjacent_intervals_do_not_overlap(spark):
    intervals = [(600, 3 * HOUR), (3 * HOUR, 4 * HOUR), (700, 800), (800, 900)]
    records = [
        make_incident(entered=start, closng_ts=format_timestamp(end))
        for start, end in intervals
    ]
    backlog = workload.hourly_backlog(
        make_dataframe(spark, "raw_incidents", records)
    ).toArrow()
    assert sorted(tuple(row.values())[1:] for row in backlog.to_pylist()) == [
        (timestamp_at(0), 3, 0, 2),
        (timestamp_at(HOUR), 0, 1, 1),
        (timestamp_at(2 * HOUR), 0, 1, 1),
        (timestamp_at(3 * HOUR), 1, 1, 1),
    ]


def test_load_windows_include_start_and_exclude_dispatch_time(spark):
    records = [
        make_incident("asking", entered=DAY),
        make_incident("call just in", entered=DAY - HOUR, arrivd_ts=None),
        make_incident("call just out", entered=DAY - HOUR - 1, arrivd_ts=None),
        make_incident("arrival just in", entered=-100, response=100),
        make_incident("arrival just out", entered=-201, response=200),
        make_incident("arrival at dispatch", entered=DAY - 7000, response=7000),
    ]
    load_df = workload.load_at_dispatch(make_dataframe(spark, "raw_incidents", records))
    row = load_df.where("cad_evnt_id = 'asking'").first()
    assert (row.calls_last_hour, row.recent_avg_seconds) == (1, 100.0)


def test_dispatch_without_arrival_is_censored_at_close_time(spark):
    censored = make_incident(arrivd_ts="", closng_ts=format_timestamp(150))
    records = [
        make_incident(response=60),
        censored,
        make_incident(response=300),
        make_incident(response=301),
    ]
    curve_df = survival.arrival_curve(make_dataframe(spark, "raw_incidents", records))
    assert sorted(
        curve_df.select("within_mins", "waiting", "reached_share").collect()
    ) == [
        (1, 4, 0.25),
        (3, 3, 0.25),
        (5, 2, 0.625),
        (6, 1, 1.0),
    ]


def test_detects_partial_outage_and_ignores_low_volume_hour(spark):
    on_time = [(second, second + 5) for second in range(0, HOUR + 301, 300)]
    delayed = [(second, 3 * HOUR) for second in range(HOUR, 2 * HOUR, 300)]
    low_volume = [(9 * HOUR, 11 * HOUR)]
    clock_skewed = [(-365 * DAY, HOUR)] * 10
    messages = [
        make_message(
            i, received, make_incident(i, entered, arrivd_ts=None, closng_ts=None)
        )
        for i, (entered, received) in enumerate(
            on_time + delayed + low_volume + clock_skewed
        )
    ]
    outages = (
        delivery.detect_outages(make_dataframe(spark, "incident_feed", messages * 2))
        .toArrow()
        .to_pylist()
    )
    assert outages == [
        {"hour_start": timestamp_at(HOUR), "messages": 14, "held_back": 12}
    ]


def test_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(1000).selectExpr("id % 3 AS kind", "id * 37 % 1000 AS value")
    numbered_rows = with_row_number(df, "kind", ["value"], "place").collect()
    for kind in range(3):
        row_numbers = [row.place for row in sorted(numbered_rows) if row.kind == kind]
        assert row_numbers == list(range(len(row_numbers)))
