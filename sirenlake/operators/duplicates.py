"""Duplicate key detection and deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, desc, expr, row_number, struct, when

from sirenlake.functions.formats import parse_seconds
from sirenlake.functions.missing import is_blank
from sirenlake.functions.names import quoted
from sirenlake.schema import EVENT_ID
from sirenlake.sources.scratch import stage


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, sorted by the ``order_by`` columns in descending order.

    Spark also applies the window group limit before the shuffle, so each task shuffles only one
    row per key.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc, order_by))
    ranked = df.withColumn("_place", row_number().over(window))
    return ranked.where("_place = 1").drop("_place")


def one_row_per_incident(raw: DataFrame) -> DataFrame:
    """Deduplicate by non-blank event id, keeping the record with the latest closing time.

    Adds ``source_rows``, the number of input rows with that id. Records without a valid closing
    time rank last. Ties are broken by the remaining columns in ascending order, so the result does
    not depend on the input order.
    """
    non_key_columns = [quoted(name) for name in raw.columns if name != EVENT_ID]
    sortable_record = f"struct(closed IS NULL, -closed, {', '.join(non_key_columns)})"
    return (
        raw.where(~is_blank(EVENT_ID))
        .withColumn("closed", parse_seconds("closng_ts"))
        .groupBy(EVENT_ID)
        .agg(expr(f"min({sortable_record}) AS kept"), count("*").alias("source_rows"))
        .selectExpr(
            *(
                name if name == EVENT_ID else f"kept.{quoted(name)}"
                for name in raw.columns
            ),
            "source_rows",
        )
    )


def find_duplicate_keys(df: DataFrame, key: str = EVENT_ID) -> DataFrame:
    """Report total rows, distinct rows and differing columns for each non-blank duplicate key.

    Keys are counted first so that only rows with a duplicate key are compared. Those rows are then
    grouped by all columns, which distributes the distinct rows of a skewed key across tasks.
    """
    duplicate_keys = stage(
        df.where(~is_blank(key)).groupBy(key).count().where("count > 1").select(key)
    )
    differing = (
        when(_has_multiple_values(name), name) for name in df.columns if name != key
    )
    return (
        df.join(duplicate_keys.for_join(), key, "left_semi")
        .groupBy(struct(*map(quoted, df.columns)).alias("version"))
        .agg(count("*").alias("copies"))
        .select("version.*", "copies")
        .groupBy(key)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("distinct_rows"),
            concat_ws(",", *differing).alias("differing_columns"),
        )
    )


def _has_multiple_values(name: str) -> Column:
    column = quoted(name)
    return expr(
        f"min({column}) <> max({column}) OR count({column}) NOT IN (0, count(*))"
    )
