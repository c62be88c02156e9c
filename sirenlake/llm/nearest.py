"""Exact k-nearest-neighbour search using a block matrix join on int8-quantised vectors.

A vector x is stored as a scale times int8 codes, with a quantisation error of known norm e(x). By
the triangle inequality, the distance between two quantised vectors is within e(x) + e(y) of the
true distance, so one matrix product of codes bounds every distance in a tile. Only pairs whose
lower bound could still make a query's top k are rescored in double precision. Results are merged
with heaps, first within each task and then across tasks. No true neighbour is pruned, so recall
is 1.
"""

import heapq
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, size

from sirenlake.llm.arrays import ranks_in_runs
from sirenlake.llm.tasks import configure_python_workers
from sirenlake.llm.vectors import BLOCK_VALUES, as_matrix, is_valid_vector, tile_join
from sirenlake.sources.scratch import stage_table

_TILE_QUERIES = 256
_TILE_CANDIDATES = 2048
_RECOMPUTED_VALUES = 1 << 21
# Tolerance, relative to the vector norm, for rounding error in the bounds themselves.
_ROUNDING_SLACK = 1e-6
_LISTS_SCHEMA = "query_id long, nearest array<struct<score: double, vec_id: long>>"
_LIST_TYPE = pa.list_(pa.struct({"score": pa.float64(), "vec_id": pa.int64()}))


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's ``k`` neighbours.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the
    Euclidean distance between the original vectors in double precision, with ties broken by the
    smaller id. A query never matches its own id, and gets all candidates if there are fewer
    than ``k``.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a
    null or non-finite component. Only vectors of the same dimension are compared. Duplicate ids
    keep only their lexicographically smallest vector. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    configure_python_workers(queries.sparkSession)

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        heaps = _search_block(
            Quantised.of(query_block), Quantised.of(candidate_block), k
        )
        neighbour_lists = [
            [(-score, -vec_id) for score, vec_id in heap] for heap in heaps
        ]
        return pa.table(
            {
                "query_id": query_block["id"],
                "nearest": pa.array(neighbour_lists, _LIST_TYPE),
            }
        )

    def merge_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        query_ids, neighbour_lists = [], []
        for query_id, query_rows in groupby(rows, itemgetter("query_id")):
            neighbours = chain.from_iterable(row["nearest"] for row in query_rows)
            query_ids.append(query_id)
            neighbour_lists.append(
                heapq.nsmallest(k, neighbours, itemgetter("score", "vec_id"))
            )
            if len(query_ids) == _TILE_QUERIES:
                yield _to_record_batch(query_ids, neighbour_lists)
                query_ids, neighbour_lists = [], []
        yield _to_record_batch(query_ids, neighbour_lists)

    join_inputs = _stage_valid_vectors(queries), _stage_valid_vectors(candidates)
    partial_top_k = tile_join(
        *join_inputs, ["dims"], search, _LISTS_SCHEMA, block_values
    )
    return (
        partial_top_k.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge_top_k, _LISTS_SCHEMA)
        .select("query_id", posexplode("nearest").alias("place", "found"))
        .selectExpr("query_id", "place + 1 AS rank", "found.vec_id", "found.score")
    )


class Quantised(NamedTuple):
    """Vectors with their int8 codes, plus the squared norm and error of each quantised vector."""

    ids: np.ndarray
    exact: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    squares: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, block: pa.Table) -> "Quantised":
        vectors = as_matrix(block["vector"])
        scales = np.abs(vectors).max(axis=1) / 127
        codes = np.rint(vectors / scales[:, None]).astype(np.int8)
        dequantised = codes * scales[:, None]
        squared_norms = (dequantised**2).sum(axis=1)
        errors = np.linalg.norm(
            vectors - dequantised, axis=1
        ) + _ROUNDING_SLACK * np.sqrt(squared_norms)
        return cls(
            block["id"].to_numpy(), vectors, codes, scales, squared_norms, errors
        )

    def tiles(self, tile_size: int) -> Iterator["Quantised"]:
        for start in range(0, len(self.ids), tile_size):
            yield Quantised(*(field[start : start + tile_size] for field in self))

    def bounds(self, other: "Quantised") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each pairwise distance."""
        # BLAS has no integer matmul, but a float type wide enough for every sum is exact.
        exact_dtype = np.float32 if self.codes.shape[1] * 127**2 < 2**24 else np.float64
        dot_products = (
            self.codes.astype(exact_dtype) @ other.codes.astype(exact_dtype).T
        )
        scaled = dot_products * self.scales[:, None] * other.scales
        distances = np.sqrt(
            (self.squares[:, None] + other.squares - 2 * scaled).clip(0)
        )
        errors = self.errors[:, None] + other.errors
        return distances - errors, distances + errors


def _stage_valid_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.where(col("vec_id").isNotNull() & is_valid_vector(col("embedding")))
    by_id = valid_df.groupBy(col("vec_id").cast("long").alias("id"))
    vectors = by_id.agg(F.min("embedding").alias("vector"))
    return stage_table(vectors.withColumn("dims", size("vector"))).frame


def _search_block(queries: Quantised, candidates: Quantised, k: int) -> Iterator[list]:
    """Yield a top-k heap of ``(-distance, -id)`` per query, with the farthest at the root."""
    for query_tile in queries.tiles(_TILE_QUERIES):
        heaps = [[] for _ in query_tile.ids]
        for candidate_tile in candidates.tiles(_TILE_CANDIDATES):
            cutoffs = np.array(
                [-heap[0][0] if len(heap) == k else np.inf for heap in heaps]
            )
            for query_idx, score, vec_id in _candidate_pairs(
                query_tile, candidate_tile, cutoffs, k
            ):
                push = (
                    heapq.heappushpop if len(heaps[query_idx]) == k else heapq.heappush
                )
                push(heaps[query_idx], (-score, -vec_id))
        yield from heaps


def _candidate_pairs(
    query_tile: Quantised, candidate_tile: Quantised, cutoffs: np.ndarray, k: int
) -> Iterator:
    """Return the tile's pairs that may be within their query's cutoff, with exact distances."""
    lower, upper = query_tile.bounds(candidate_tile)
    is_self_match = query_tile.ids[:, None] == candidate_tile.ids
    if np.isinf(cutoffs).any() and len(candidate_tile.ids) >= k:
        upper[is_self_match] = np.inf
        cutoffs = np.minimum(cutoffs, np.partition(upper, k - 1, axis=1)[:, k - 1])
    query_idx, candidate_idx = np.nonzero((lower <= cutoffs[:, None]) & ~is_self_match)

    scores = np.empty(len(query_idx))
    chunk_size = max(1, _RECOMPUTED_VALUES // query_tile.exact.shape[1])
    for start in range(0, len(query_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        differences = (
            query_tile.exact[query_idx[chunk]]
            - candidate_tile.exact[candidate_idx[chunk]]
        )
        scores[chunk] = np.sqrt((differences**2).sum(axis=1))
    ids = candidate_tile.ids[candidate_idx]
    order = np.lexsort((ids, scores, query_idx))
    top_k = order[ranks_in_runs(query_idx[order]) < k]
    return zip(query_idx[top_k].tolist(), scores[top_k].tolist(), ids[top_k].tolist())


def _to_record_batch(
    query_ids: list[int], neighbour_lists: list[list[dict]]
) -> pa.RecordBatch:
    columns = {
        "query_id": pa.array(query_ids, pa.int64()),
        "nearest": pa.array(neighbour_lists, _LIST_TYPE),
    }
    return pa.record_batch(columns)
