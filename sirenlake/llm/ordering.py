"""Global sorting and running totals without an unpartitioned window."""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    get,
    lit,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType

from sirenlake.functions.literals import array_literal
from sirenlake.sources.scratch import stage_table


def sort_in_ranges(
    df: DataFrame, sample_df: DataFrame, sort_cols: Sequence[str], num_partitions: int
) -> DataFrame:
    """Range-partition and sort ``df`` by the integer columns ``sort_cols``, nulls first.

    ``repartitionByRange`` evaluates its input twice, first to sample the partition bounds. This
    function derives the bounds from the collected keys of a small ``sample_df`` instead. The
    sample only affects how balanced the partitions are.
    """
    keys_df = sample_df.select(*sort_cols)
    sort_keys = [(name, "ascending") for name in sort_cols]
    sorted_keys = keys_df.toArrow().sort_by(sort_keys, null_placement="at_start")
    indices = np.unique(np.arange(num_partitions) * len(sorted_keys) // num_partitions)[
        1:
    ]
    bounds = array_literal(
        sorted_keys.take(indices).to_pylist(), keys_df.schema.simpleString()
    )

    def advance_search(acc: Column, step: Column) -> Column:
        meets_bound = get(bounds, acc + step - 1) <= struct(*sort_cols)
        return when(meets_bound, acc + step).otherwise(acc)

    # Binary search for the partition id: the number of bounds at or below the row's sort key.
    steps = [1 << bit for bit in reversed(range(num_partitions.bit_length()))]
    partition_id = aggregate(array_literal(steps, "int"), lit(0), advance_search)
    return df.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        *sort_cols
    )


def with_running_total(
    df: DataFrame, sort_cols: Sequence[Column | str], value_col: str, output_col: str
) -> DataFrame:
    """Add the inclusive running total of ``value_col``, which must not contain nulls.

    Rows are range-partitioned and sorted. Each partition computes a local cumulative sum, which
    is then offset by the total of all preceding partitions.
    """

    def add_cumsum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            totals = running_total + np.cumsum(
                batch[value_col].to_numpy(), dtype=np.int64
            )
            running_total = totals[-1]
            yield batch.append_column(output_col, pa.array(totals))

    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    cumsum_df = sorted_df.mapInArrow(
        add_cumsum, StructType([*df.schema, StructField(output_col, LongType())])
    )
    staged_df = stage_table(cumsum_df.withColumn("range", spark_partition_id())).frame
    preceding_total = sum_preceding_partitions(staged_df, "range", value_col)
    return staged_df.withColumn(output_col, col(output_col) + preceding_total).drop(
        "range"
    )


def sum_preceding_partitions(
    staged_df: DataFrame, partition_col: str, value_col: str
) -> Column:
    """Return a column with the sum of ``value_col`` over all rows with a lower ``partition_col``.

    Collects one total per partition to the driver.
    """
    totals = dict(staged_df.groupBy(partition_col).agg(F.sum(value_col)).collect())
    ordered_totals = (
        totals.get(partition, 0) for partition in range(max(totals, default=0))
    )
    return array_literal(list(accumulate(ordered_totals, initial=0)), "long")[
        col(partition_col)
    ]
