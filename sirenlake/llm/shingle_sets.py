"""The shingle sets of a corpus, ordered by exact document frequency.

The full frequency table does not fit on one machine, and most shingles occur only once. Distinct
texts are therefore hash-partitioned into chunks of bounded size. Each chunk shuffles its partial
counts to buckets keyed by shingle hash and gets back totals for the shared shingles only. Even a
hot shingle adds at most one entry per chunk to its bucket, and nothing is broadcast.
"""

from collections.abc import Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from sirenlake.llm.arrays import (
    HashLookup,
    as_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    pack,
    ranges,
    reduce_rows,
    run_offsets,
    unpack,
)
from sirenlake.llm.texts import Texts, count_hashes_per_row

CHUNK_BYTES = 2 << 20
SIGNATURE_WORDS = 4

_CHUNKS_PER_BUCKET = 4
_MAX_SEEN_TEXTS = 200_000
_SETS_SCHEMA = (
    "text_key binary, text_id long, size long, private long, "
    "shared array<long>, prefix array<long>, signature array<long>"
)


def build_shingle_sets(
    texts: DataFrame,
    total_bytes: int,
    width: int,
    threshold: Fraction,
    chunk_bytes: int,
) -> DataFrame:
    """Build one shingle set row for each distinct ``text_key`` in ``texts``.

    ``size`` counts the text's distinct shingles and ``private`` counts those unique to it.
    Shingles are sorted by ascending frequency, so private ones, which can never match, come first.
    ``shared`` lists the rest, and ``prefix`` is the subset used for prefix filtering: any text
    that meets the similarity threshold must contain one of them. ``signature`` holds the parity
    of the shared shingle count in each of 256 bins. ``shared`` and ``prefix`` are empty if a text
    has too many private shingles to match any other.
    """
    num_chunks = max(1, ceil(total_bytes / chunk_bytes))
    # Shingles are counted by their leading hash bits: the bucket id plus 32 more. A collision only
    # inflates the frequency of both shingles, and does so consistently for every text.
    dropped_bits = np.uint64(32 - (num_chunks // _CHUNKS_PER_BUCKET).bit_length())

    def count_shingles(chunk: pa.Table) -> pa.Table:
        _, shingles, _ = _distinct_shingle_sets(chunk, width)
        keys, counts = np.unique(shingles >> dropped_bits, return_counts=True)
        buckets = (keys >> np.uint64(32)).astype(np.int64)
        offsets = run_offsets(buckets)
        return pa.table(
            {
                "bucket": buckets[offsets[:-1]],
                "sender": np.full(len(offsets) - 1, chunk["chunk"][0].as_py()),
                "codes": pack(keys.astype(np.uint32), offsets),
                "counts": pack(counts.astype(np.uint32), offsets),
            }
        )

    def merge_counts(bucket: pa.Table) -> pa.Table:
        codes, offsets = unpack(bucket["codes"], np.uint32)
        _, inverse = np.unique(codes, return_inverse=True)
        totals = np.bincount(inverse, unpack(bucket["counts"], np.uint32)[0])[inverse]
        shared_idx = np.flatnonzero(totals > 1)
        offsets = np.searchsorted(shared_idx, offsets)
        keys = np.uint64(bucket["bucket"][0].as_py() << 32) | codes[shared_idx]
        columns = {
            "sender": bucket["sender"],
            "keys": pack(keys << dropped_bits, offsets),
            "totals": pack(totals[shared_idx].astype(np.float32), offsets),
        }
        return pa.table(columns).filter(np.diff(offsets) > 0)

    def build_sorted_sets(chunk: pa.Table, frequencies: pa.Table) -> pa.Table:
        text_keys, shingles, offsets = _distinct_shingle_sets(chunk, width)
        keys = unpack(frequencies["keys"], np.uint64)[0]
        sort_order = keys.argsort()
        totals = np.append(unpack(frequencies["totals"], np.float32)[0][sort_order], 1)
        indices = HashLookup(keys[sort_order]).find(
            shingles >> dropped_bits << dropped_bits
        )
        text_ids = chunk["chunk"][0].as_py() + num_chunks * np.arange(len(text_keys))
        columns = _build_prefixes(shingles, totals[indices], offsets, threshold)
        return pa.table({"text_key": text_keys, "text_id": text_ids, **columns})

    chunked = texts.select(
        pmod(xxhash64("text_key"), lit(num_chunks)).alias("chunk"), "*"
    )
    by_chunk = chunked.mapInArrow(
        _deduplicate_within_partition, chunked.schema
    ).groupBy("chunk")
    frequencies = (
        by_chunk.applyInArrow(
            count_shingles, "bucket long, sender long, codes binary, counts binary"
        )
        .groupBy("bucket")
        .applyInArrow(merge_counts, "sender long, keys binary, totals binary")
    )
    # Both consumers of by_chunk reuse the same shuffle.
    return by_chunk.cogroup(frequencies.groupBy("sender")).applyInArrow(
        build_sorted_sets, _SETS_SCHEMA
    )


def _deduplicate_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate texts map-side (best effort) so that exact duplicates do not skew a chunk."""
    seen = set()
    for batch in batches:
        if len(seen) > _MAX_SEEN_TEXTS:
            seen.clear()
        new_rows = {
            key: i
            for i, key in enumerate(batch["text_key"].to_pylist())
            if key not in seen
        }
        seen.update(new_rows)
        yield batch.take(pa.array(new_rows.values(), pa.int64()))


def _distinct_shingle_sets(
    chunk: pa.Table, width: int
) -> tuple[pa.ChunkedArray, np.ndarray, np.ndarray]:
    """Return the chunk's sorted distinct text keys, their distinct shingles and row offsets."""
    _, first_idx = np.unique(chunk["text_key"].to_numpy(), return_index=True)
    distinct = chunk.take(first_idx)
    shingles, _, offsets = count_hashes_per_row(
        *Texts.of(distinct["text"]).words().shingles(width)
    )
    return distinct["text_key"], shingles, offsets


def _build_prefixes(
    shingles: np.ndarray,
    frequencies: np.ndarray,
    offsets: np.ndarray,
    threshold: Fraction,
) -> dict[str, np.ndarray | pa.Array]:
    sizes = np.diff(offsets)
    private_counts = reduce_rows(np.add, frequencies == 1, offsets)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_lengths = np.where(
        sizes > 0, sizes - min_overlap + 1 - private_counts, 0
    ).clip(0)

    text_idx = offsets_to_row_indices(offsets)
    shared_idx = np.flatnonzero((frequencies > 1) & (prefix_lengths > 0)[text_idx])
    # The sort is stable, so shingles with equal frequency stay in hash order.
    shared_idx = shared_idx[np.lexsort((frequencies[shared_idx], text_idx[shared_idx]))]
    shared = shingles[shared_idx].view(np.int64)
    shared_offsets = lengths_to_offsets(
        np.bincount(text_idx[shared_idx], minlength=len(sizes))
    )
    prefixes = shared[ranges(shared_offsets[:-1], prefix_lengths)]

    signatures = np.zeros(len(sizes) * SIGNATURE_WORDS, np.int64)
    word_idx = text_idx[shared_idx] * SIGNATURE_WORDS + (shared >> 6) % SIGNATURE_WORDS
    np.bitwise_xor.at(signatures, word_idx, 1 << (shared & 63))
    return {
        "size": sizes,
        "private": private_counts,
        "shared": as_lists(shared, shared_offsets),
        "prefix": as_lists(prefixes, lengths_to_offsets(prefix_lengths)),
        "signature": as_lists(signatures, SIGNATURE_WORDS * np.arange(len(sizes) + 1)),
    }
