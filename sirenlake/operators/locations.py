"""Incident counts by location on the map grid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from sirenlake.functions.evaluation import evaluate_once
from sirenlake.functions.formats import is_located


def count_by_location(raw: DataFrame) -> DataFrame:
    """Count ``incidents`` per valid location, with ``x`` and ``y`` in feet.

    Aggregates on the raw strings first, so validation runs once per location instead of per row.
    """
    counts = raw.groupBy("geo_cd_x", "geo_cd_y").agg(count("*").alias("incidents"))
    return (
        evaluate_once(counts, is_located=is_located())
        .where("is_located")
        .selectExpr(
            "try_cast(geo_cd_x AS int) AS x",
            "try_cast(geo_cd_y AS int) AS y",
            "incidents",
        )
    )


def find_frequent_locations(raw: DataFrame, share_denominator: int = 500) -> DataFrame:
    """Return locations with at least ``1 / share_denominator`` of all calls with a valid location.

    Location cardinality within a city is low enough for each task to count exactly. This shuffles
    no more data than a frequency sketch would and has no approximation error.
    """
    counts = count_by_location(raw)
    return (
        counts.withColumn("located_rows", counts.agg(F.sum("incidents")).scalar())
        .where(f"incidents * {share_denominator} >= located_rows")
        .selectExpr(
            "string(x) AS geo_cd_x",
            "string(y) AS geo_cd_y",
            "incidents AS approx_incidents",
            "located_rows",
        )
    )
