"""Strict parsing of the export's date, time, timestamp and grid coordinate strings.

A value is valid if the entire untrimmed string matches its format in zero-padded ASCII digits
and, for dates and times, actually exists. Invalid values parse to null. A regex validates the
format, then the date is rearranged into ISO order and cast, which rejects invalid calendar dates.
Unlike ``to_timestamp``, this is independent of the session time zone, ANSI mode and parser
policy. All times are UTC.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from sirenlake.functions.names import quoted

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Export formats: MM/dd/yyyy, HH:mm:ss, MM/dd/yyyy hh:mm:ss a, and grid coordinates in feet.
_DATE = r"\d\d/\d\d/(?!0000)\d\d\d\d"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_TIMESTAMP = rf"{_DATE} (?:0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm]"
_GRID_VALUE = r"[1-9]\d{0,6}"


def parse_date(name: str) -> Column:
    """Parse an ``MM/dd/yyyy`` string as a date."""
    return _when_matches(name, _DATE, _date_prefix_sql(name))


def parse_hour(name: str) -> Column:
    """Extract the hour (0-23) from an ``HH:mm:ss`` string."""
    return _when_matches(name, _TIME, _two_digits_sql(name, 1))


def parse_seconds(name: str) -> Column:
    """Parse an ``MM/dd/yyyy hh:mm:ss AM`` string as epoch seconds."""
    is_pm_sql = f"contains({quoted(name)}, 'P') OR contains({quoted(name)}, 'p')"
    # Doubles represent these values exactly and avoid integer overflow checks.
    hour_sql = f"{_two_digits_sql(name, 12)} % 12 + if({is_pm_sql}, 12D, 0D)"
    seconds_sql = (
        f"unix_date({_date_prefix_sql(name)}) * {DAY}D + ({hour_sql}) * {HOUR}D"
        f" + {_two_digits_sql(name, 15)} * {MINUTE}D + {_two_digits_sql(name, 18)}"
    )
    return _when_matches(name, _TIMESTAMP, f"bigint({seconds_sql})")


def is_date(name: str) -> Column:
    """Check whether the string is a valid date."""
    return parse_date(name).isNotNull()


def is_time(name: str) -> Column:
    """Check whether the string is a valid time of day."""
    return _matches_pattern(name, _TIME)


def is_timestamp(name: str) -> Column:
    """Check whether the string is a valid timestamp. This is cheaper than parsing it."""
    return _when_matches(name, _TIMESTAMP, _date_prefix_sql(name)).isNotNull()


def is_grid_value(name: str) -> Column:
    """Check whether the string is a valid grid coordinate in feet."""
    return _matches_pattern(name, _GRID_VALUE)


def is_located(x_col: str = "geo_cd_x", y_col: str = "geo_cd_y") -> Column:
    """Check whether both grid coordinates are valid and therefore safe to cast to integers."""
    return is_grid_value(x_col) & is_grid_value(y_col)


def floor_to(name: str, step: int) -> Column:
    """Round an integer to a multiple of ``step``, towards negative infinity."""
    return expr(f"{quoted(name)} - pmod({quoted(name)}, {step})")


def utc_date(name: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({quoted(name)}) / {DAY})))"
    )


def _matches_sql(name: str, pattern: str) -> str:
    return rf"{quoted(name)} RLIKE r'\A(?:{pattern})\z'"


def _matches_pattern(name: str, pattern: str) -> Column:
    return expr(f"{quoted(name)} IS NOT NULL AND {_matches_sql(name, pattern)}")


def _when_matches(name: str, pattern: str, value_sql: str) -> Column:
    return expr(f"CASE WHEN {_matches_sql(name, pattern)} THEN {value_sql} END")


def _date_prefix_sql(name: str) -> str:
    col = quoted(name)
    iso_sql = f"concat(substr({col}, 7, 4), '-', substr({col}, 1, 2), '-', substr({col}, 4, 2))"
    return f"try_cast({iso_sql} AS date)"


def _two_digits_sql(name: str, start: int) -> str:
    return f"try_cast(substr({quoted(name)}, {start}, 2) AS int)"
