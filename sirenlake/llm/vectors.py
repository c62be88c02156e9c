"""Validation, matrix conversion and tiled joins for vector columns."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    ceil,
    col,
    expr,
    greatest,
    pmod,
    xxhash64,
)

from sirenlake.sources.scratch import stage

BLOCK_VALUES = 1 << 20


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is not null, empty or zero, and that all its elements are finite."""
    # array_contains returns null if the array has a null but no NaN, so this also rejects nulls.
    has_no_missing = ~array_contains(vector, float("nan"))
    max_abs = greatest(array_max(vector), -array_min(vector))
    return (has_no_missing & (max_abs > 0) & (max_abs < float("inf"))).eqNullSafe(True)


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a float64 matrix, one per row."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def normalize_rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = as_matrix(column)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def tile_join(
    queries: DataFrame,
    candidates: DataFrame,
    join_keys: Sequence[str],
    tile_func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Apply ``tile_func`` to every pair of query and candidate blocks with matching join keys.

    ``join_keys`` must include ``dims``, the vector dimension. Rows are hash-partitioned on their
    unique ``id`` into blocks of about ``block_values`` vector elements, so tile size is bounded
    regardless of key skew. ``tile_func`` is never called with an empty block.
    """

    def count_blocks(side: str) -> Column:
        return ceil(F.sum(side) * col("dims") / block_values).alias(f"{side}_blocks")

    def group_by_tile(df: DataFrame, side: str, other_side: str):
        return (
            df.join(block_counts.for_join(), list(join_keys))
            .withColumn(f"{side}_block", pmod(xxhash64("id"), f"{side}_blocks"))
            .withColumn(
                f"{other_side}_block",
                expr(f"explode(sequence(0, {other_side}_blocks - 1))"),
            )
            .select(*(col(name).alias(name) for name in [*df.columns, *tile_keys]))
            .groupBy(*join_keys, *tile_keys)
        )

    def apply_if_nonempty(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return (
            tile_func(query_block, candidate_block)
            if len(query_block) and len(candidate_block)
            else pa.table({})
        )

    tile_keys = ["query_block", "candidate_block"]
    tagged_df = queries.selectExpr(*join_keys, "1 AS query", "0 AS candidate").union(
        candidates.selectExpr(*join_keys, "0", "1")
    )
    counts_df = tagged_df.groupBy(*join_keys).agg(
        count_blocks("query"), count_blocks("candidate")
    )
    block_counts = stage(counts_df.where("query_blocks > 0 AND candidate_blocks > 0"))
    tiles = group_by_tile(queries, "query", "candidate").cogroup(
        group_by_tile(candidates, "candidate", "query")
    )
    return tiles.applyInArrow(apply_if_nonempty, schema)
