"""Check strict parsing against Python's datetime module. The malformed inputs are synthetic."""

from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import explode, lit

from sirenlake.functions import formats, response
from sirenlake.functions.missing import is_blank, is_empty, all_not_null


def evaluate(spark, expression, texts):
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return df.select(expression).toArrow().column(0).to_pylist()


def test_parse_date_matches_python_datetime(spark):
    def try_make_date(year, month, day):
        try:
            return date(year, month, day)
        except ValueError:
            return None

    date_parts = [
        (y, m, d)
        for y in (0, 1, 1582, 2023, 2024, 9999)
        for m in range(14)
        for d in range(33)
    ]
    date_parts += [(year, 2, 29) for year in range(10_000)]
    texts = [f"{month:02}/{day:02}/{year:04}" for year, month, day in date_parts]
    parsed = evaluate(spark, formats.parse_date("text"), texts)
    assert parsed == [try_make_date(*parts) for parts in date_parts]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_timestamps_parse_as_utc_and_invalid_input_returns_null(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    valid = {
        "01/02/2024 12:00:00 AM": datetime(2024, 1, 2, 0, 0, 0),
        "01/02/2024 12:30:00 PM": datetime(2024, 1, 2, 12, 30, 0),
        "01/02/2024 11:59:59 pm": datetime(2024, 1, 2, 23, 59, 59),
        "10/06/2024 02:15:00 aM": datetime(2024, 10, 6, 2, 15, 0),
        "12/31/1969 11:59:59 PM": datetime(1969, 12, 31, 23, 59, 59),
    }
    invalid = [
        *(None, "", "  ", "n/a", "2024-01-02 01:05:00", "1/2/2024 1:05:00 PM"),
        *("01/02/2024 13:05:00 PM", "01/02/2024 00:05:00 AM", "01/02/2024 01:05:60 AM"),
        *("02/30/2024 01:05:00 PM", "01/02/2024 01:05:00", "01/02/٢٠٢٤ 01:05:00 PM"),
        *(
            " 01/02/2024 01:05:00 PM",
            "01/02/2024 01:05:00 PM ",
            "01/02/2024 01:05:00 PM\n",
        ),
    ]
    expected = [dt.replace(tzinfo=UTC).timestamp() for dt in valid.values()]
    parsed = evaluate(spark, formats.parse_seconds("text"), [*valid, *invalid])
    assert parsed == expected + [None] * len(invalid)
    validity_flags = evaluate(spark, formats.is_timestamp("text"), [*valid, *invalid])
    assert validity_flags == [True] * len(valid) + [False] * len(invalid)


def test_parse_hour_requires_complete_zero_padded_time(spark):
    texts = [
        "00:00:01",
        "23:59:59",
        "24:00:00",
        "7:05:00",
        "07:05",
        "07:60:00",
        "",
        None,
    ]
    assert evaluate(spark, formats.parse_hour("text"), texts) == [0, 23] + [None] * 6


def test_missing_value_predicates_distinguish_null_empty_and_blank(spark):
    texts = [None, "", "  ", "\t", "x"]
    assert evaluate(spark, all_not_null("text"), texts) == [
        False,
        True,
        True,
        True,
        True,
    ]
    assert evaluate(spark, is_empty("text"), texts) == [True, True, False, False, False]
    assert evaluate(spark, is_blank("text"), texts) == [True, True, True, False, False]


def test_seconds_to_minutes_rounds_exactly_and_round_trips(spark):
    df = (
        spark.range(-100, 10_000)
        .withColumn("response_time_mins", response.seconds_to_minutes("id"))
        .select("*", response.minutes_to_seconds(), response.minutes_to_hundredths())
    )
    for seconds, minutes, restored_seconds, hundredths in df.collect():
        expected = (Decimal(seconds) / 60).quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert (minutes, restored_seconds, hundredths) == (
            float(expected),
            seconds,
            expected * 100,
        )


def test_rounded_mean_rounds_half_up(spark):
    totals_df = spark.createDataFrame(
        [(201, 2), (200, 3), (2, 5)], "total long, rows long"
    )
    means = totals_df.select(response.rounded_mean("total", "rows")).collect()
    assert [mean for (mean,) in means] == [1.01, 0.67, 0.0]


def test_flags_are_never_null(spark):
    def evaluate_flag(flag_fn, values):
        df = spark.range(1).select(explode(lit(values)).alias("value"))
        return [row[0] for row in df.select(flag_fn("value")).collect()]

    assert evaluate_flag(response.night_flag, [0, 6, 7, 21, 22, 23, None]) == [
        1,
        1,
        0,
        0,
        1,
        1,
        0,
    ]
    assert evaluate_flag(response.weekend_flag, [1, 2, 6, 7, None]) == [1, 0, 0, 1, 0]
    assert evaluate_flag(response.slow_flag, [600, 601, None]) == [0, 1, 0]
