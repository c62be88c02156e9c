"""Range-partitioned sorting orders every row regardless of the partition boundaries."""

from itertools import product

import pytest
from pyspark.sql.functions import spark_partition_id

from sirenlake.llm.ordering import sort_in_ranges

KEYS = list(product([None, -(2**63), -1, 0, 2**63 - 2, 2**63 - 1], [None, *range(9)]))


@pytest.mark.parametrize(
    ("sampled", "ranges", "filled"),
    [
        ("true", 1, 1),
        ("true", 8, 8),
        ("true", 11, 11),
        ("a IS NULL", 12, 10),
        ("false", 3, 1),
    ],
)
def test_sample_only_affects_partition_boundaries(spark, sampled, ranges, filled):
    df = spark.createDataFrame(KEYS[::-1], "a long, b long").coalesce(2)
    sorted_df = sort_in_ranges(df, df.where(sampled), ["a", "b"], ranges)
    rows = sorted_df.withColumn("range", spark_partition_id()).collect()
    assert [(row.a, row.b) for row in rows] == KEYS
    assert {row.range for row in rows} == set(range(filled))
