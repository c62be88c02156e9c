"""Response time conversions, thresholds and related calendar flags."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from sirenlake.functions.formats import MINUTE
from sirenlake.functions.names import quoted

# The service's reporting rules: responses over 10 minutes are slow, those of 120 minutes or more
# are recording errors, night is 22:00 to 06:59, and days of the week start at 1 (Sunday).
SLOW_SECONDS = 10 * MINUTE
IMPLAUSIBLE_SECONDS = 120 * MINUTE
FIRST_NIGHT_HOUR = 22
LAST_NIGHT_HOUR = 6
WEEKEND_DAYS = (1, 7)


def is_plausible(seconds: str) -> Column:
    """Check whether the response time is positive and below ``IMPLAUSIBLE_SECONDS``."""
    return expr(f"{quoted(seconds)} > 0 AND {quoted(seconds)} < {IMPLAUSIBLE_SECONDS}")


def seconds_to_minutes(seconds: str) -> Column:
    """Convert integer seconds to minutes, rounded to two decimal places.

    A second is 5/3 hundredths of a minute, so rounding ties cannot occur. This allows using
    ``rint``, which avoids the per-row decimal arithmetic of ``round``.
    """
    return expr(f"rint({quoted(seconds)} * 100 / {MINUTE}) / 100")


def minutes_to_seconds(minutes_col: str = "response_time_mins") -> Column:
    """Invert :func:`seconds_to_minutes`. Two decimal places suffice to recover exact seconds."""
    return expr(f"bigint(rint({quoted(minutes_col)} * {MINUTE}))")


def minutes_to_hundredths(minutes_col: str = "response_time_mins") -> Column:
    """Convert minutes to integer hundredths so that sums are independent of row order."""
    return expr(f"bigint(rint({quoted(minutes_col)} * 100))")


def rounded_mean(sum_col: str, count_col: str) -> Column:
    """Compute the mean from a non-negative sum of hundredths and a row count.

    Integer arithmetic gives exact half-up rounding to two decimal places.
    """
    total, count = quoted(sum_col), quoted(count_col)
    return expr(f"((2 * {total} + {count}) DIV (2 * {count})) / 100")


def slow_flag(seconds: str) -> Column:
    """Return 1 for a slow response and 0 otherwise, including for null."""
    return _flag(f"{quoted(seconds)} > {SLOW_SECONDS}")


def night_flag(hour: str) -> Column:
    """Return 1 for a night hour and 0 otherwise, including for null."""
    return _flag(
        f"{quoted(hour)} >= {FIRST_NIGHT_HOUR} OR {quoted(hour)} <= {LAST_NIGHT_HOUR}"
    )


def weekend_flag(day_of_week: str) -> Column:
    """Return 1 for Saturday or Sunday and 0 otherwise, including for null."""
    return _flag(f"{quoted(day_of_week)} IN {WEEKEND_DAYS}")


def _flag(condition: str) -> Column:
    return expr(f"if({condition}, 1, 0)")
