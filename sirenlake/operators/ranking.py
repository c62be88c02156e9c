"""Distributed row numbering that avoids sorting in a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from sirenlake.sources.scratch import stage


def with_row_number(
    df: DataFrame, key: str, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a zero-based row number within each non-null ``key``, sorted by ``order_by``.

    Rows are range-partitioned and sorted, then numbered within each partition. The window runs
    only over the per-partition row counts, to compute each partition's starting offset.
    """
    sorted_df = stage(
        df.orderBy(key, *order_by).withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    ).frame
    rows_before = F.sum("rows").over(Window.partitionBy(key).orderBy("_range")) - col(
        "rows"
    )
    offsets = (
        sorted_df.groupBy(key, "_range")
        .agg(count("*").alias("rows"), F.min("_serial").alias("first_serial"))
        .select(key, "_range", (rows_before - col("first_serial")).alias("_shift"))
    )
    return sorted_df.join(stage(offsets).for_join(), [key, "_range"]).select(
        *df.columns, expr("_serial + _shift").alias(output_column)
    )
