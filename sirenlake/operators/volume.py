"""Raw row counts by category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, lit, substring

from sirenlake.functions.missing import is_empty, all_not_null
from sirenlake.functions.names import quoted
from sirenlake.operators.measures import unpivot_measures
from sirenlake.operators.profiling import SCORECARD_COLUMNS
from sirenlake.sources.scratch import stage

TOP_TYPES = 10


def count_by(df: DataFrame, key: str, measure: str = "total_incidents") -> DataFrame:
    """Count rows per ``key``, excluding null and ``''``, sorted by descending count, then key."""
    counts = (
        df.where(~is_empty(key)).groupBy(quoted(key)).agg(count("*").alias(measure))
    )
    return counts.orderBy(desc(measure), quoted(key))


def most_frequent(df: DataFrame, key: str, top: int = TOP_TYPES) -> DataFrame:
    """Return the ``top`` most frequent non-empty values of ``key``, with their ``frequency``."""
    return count_by(df, key, "frequency").limit(top)


def count_by_hour_prefix(
    df: DataFrame, time_column: str = "incident_time"
) -> DataFrame:
    """Count rows by the time's first two characters, unparsed so malformed values stay visible."""
    return (
        df.where(all_not_null(time_column))
        .groupBy(substring(time_column, 1, 2).alias("hour_of_day"))
        .agg(count("*").alias("incidents"))
        .orderBy("hour_of_day")
    )


def standard_reports(raw: DataFrame) -> DataFrame:
    """Return the five standard reports as ``report``, ``group_key``, ``measure``, ``amount`` rows.

    The reports are the counts by borough, top type and hour prefix, the quality scorecard and the
    arrival coverage. All are computed from a single scan with three grouping sets.
    """
    missing = [
        count_if(is_empty(name)).alias(label)
        for label, name in SCORECARD_COLUMNS.items()
    ]
    keys = ["boro_nm", "typ_desc", "hour_of_day"]
    groups = stage(
        raw.withColumn("hour_of_day", substring("incident_time", 1, 2))
        .groupingSets([[key] for key in keys], *keys)
        .agg(
            count("*").alias("rows"),
            *missing,
            expr("grouping(hour_of_day) = 0 AS by_hour")
        )
    ).frame

    boroughs = groups.where(~is_empty("boro_nm"))
    types = (
        groups.where(~is_empty("typ_desc"))
        .orderBy(desc("rows"), "typ_desc")
        .limit(TOP_TYPES)
    )
    hours = groups.where(all_not_null("hour_of_day"))
    totals = groups.where("by_hour").agg(
        *(F.sum(name).alias(name) for name in ["rows", *SCORECARD_COLUMNS])
    )
    quality = {
        "total_rows": "coalesce(rows, 0)",
        **{name: name for name in SCORECARD_COLUMNS},
    }
    arrival = {
        "total_incidents": "rows",
        "has_arrival": "rows - null_arrival",
        "missing_arrival": "null_arrival",
    }
    return (
        unpivot_measures(
            "borough", boroughs, col("boro_nm"), {"total_incidents": "rows"}
        )
        .union(
            unpivot_measures("top_types", types, col("typ_desc"), {"frequency": "rows"})
        )
        .union(
            unpivot_measures("hour", hours, col("hour_of_day"), {"incidents": "rows"})
        )
        .union(unpivot_measures("quality", totals, lit("all"), quality))
        .union(unpivot_measures("arrival", boroughs, col("boro_nm"), arrival))
    )
