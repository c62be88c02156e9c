"""Corpus counts, pre-aggregated within each task before the shuffle."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenlake.llm.arrays import run_offsets, unpack

COUNTS_SCHEMA = "id long, n long"

_IDS_PER_SLICE = 1 << 20
_HELD_HASHES = 2_000_000


def sparse_counts(counts: np.ndarray) -> pa.RecordBatch:
    """Return a task's non-zero counts per id as a record batch matching ``COUNTS_SCHEMA``."""
    nonzero_ids = np.flatnonzero(counts)
    return pa.record_batch({"id": nonzero_ids, "n": counts[nonzero_ids]})


def sum_counts(partial_counts_df: DataFrame, id_count: int) -> np.ndarray:
    """Sum the per-task counts, collecting one row per id (at most ``id_count``) to the driver."""
    totals = partial_counts_df.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(id_count, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def count_ids(packed: DataFrame, dtype: np.dtype, id_count: int) -> np.ndarray:
    """Count the occurrences of each id in the single binary column of ``packed``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(id_count, np.int64)
        for batch in batches:
            ids, _ = unpack(batch.column(0), dtype)
            for start in range(0, len(ids), _IDS_PER_SLICE):
                counts += np.bincount(
                    ids[start : start + _IDS_PER_SLICE], minlength=id_count
                )
        yield sparse_counts(counts)

    return sum_counts(packed.mapInArrow(count_partition, COUNTS_SCHEMA), id_count)


def merge_hash_counts(
    partial_counts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sum (hashes, counts) batches by hash, flushing a partial result whenever the buffer fills."""
    buffer, num_buffered = [], 0
    for batch in partial_counts:
        buffer.append(batch)
        num_buffered += len(batch[0])
        if num_buffered >= _HELD_HASHES:
            yield _sum_by_hash(buffer)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield _sum_by_hash(buffer)


def _sum_by_hash(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    hashes, counts = map(np.concatenate, zip(*partial_counts))
    order = hashes.argsort()
    hashes = hashes[order]
    run_starts = run_offsets(hashes)[:-1]
    return hashes[run_starts], np.add.reduceat(
        counts[order], run_starts, dtype=np.int64
    )
