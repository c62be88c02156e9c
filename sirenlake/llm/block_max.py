"""Exact top-k cosine similarity search over sparse vectors using a block-max inverted index.

Examples are partitioned into blocks. Each block stores its own posting lists and the maximum weight
of each term, which gives an upper bound on its examples' scores for a query (Ding and Suel, 2011).
A query scans a block only if that bound exceeds its current k-th best score.
"""

from dataclasses import dataclass

import numpy as np

from sirenlake.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
    reduce_rows,
    run_offsets,
)

BLOCK_ROWS = 256

_QUERIES_PER_SEARCH = 1024


@dataclass(frozen=True)
class SparseRows:
    """Sparse vectors in CSR layout. Each row has ascending term ids and positive weights."""

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, rows: np.ndarray) -> "SparseRows":
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        entries = ranges(self.offsets[rows], lengths)
        return SparseRows(
            self.terms[entries], self.weights[entries], lengths_to_offsets(lengths)
        )

    def where(self, mask: np.ndarray) -> "SparseRows":
        return SparseRows(
            self.terms[mask], self.weights[mask], lengths_to_offsets(mask)[self.offsets]
        )

    def normalised(self) -> "SparseRows":
        norms = np.sqrt(reduce_rows(np.add, self.weights**2, self.offsets))
        return SparseRows(
            self.terms,
            self.weights / norms[offsets_to_row_indices(self.offsets)],
            self.offsets,
        )


class _PostingsBlock:
    """Posting lists for a block of consecutive examples."""

    def __init__(self, examples: SparseRows):
        order = examples.terms.argsort(kind="stable")
        self.size = len(examples)
        self.examples = offsets_to_row_indices(examples.offsets)[order]
        self.weights = examples.weights[order]
        self.offsets = run_offsets(examples.terms[order])
        self.terms = examples.terms[order][self.offsets[:-1]]
        self.maxima = reduce_rows(np.maximum, self.weights, self.offsets)


class BlockMaxIndex:
    """An index of unit vectors. Score bounds are tightest when similar examples are adjacent."""

    def __init__(self, examples: SparseRows, block_rows: int = BLOCK_ROWS):
        rows = np.arange(len(examples))
        self._blocks = {
            start: block
            for start in range(0, len(rows), block_rows)
            if len(
                (
                    block := _PostingsBlock(
                        examples.take(rows[start : start + block_rows])
                    )
                ).terms
            )
        }

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and cosine similarities of each query's ``k`` nearest neighbours.

        Ties are broken by lowest example index. Examples that share no terms with the query are
        excluded, and results are padded to ``k`` with index -1 and similarity 0.
        """
        neighbours = np.full((len(queries), k), -1)
        similarities = np.zeros((len(queries), k))
        non_empty_rows = np.flatnonzero(np.diff(queries.offsets))
        for start in range(0, len(non_empty_rows), _QUERIES_PER_SEARCH):
            rows = non_empty_rows[start : start + _QUERIES_PER_SEARCH]
            neighbours[rows], similarities[rows] = self._search(queries.take(rows), k)
        return neighbours, similarities

    def _search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        neighbours = np.full((len(queries), k), -1)
        similarities = np.zeros((len(queries), k))
        query_indices = offsets_to_row_indices(queries.offsets)
        for block_start, block in self._blocks.items():
            term_indices = block.terms.searchsorted(queries.terms).clip(
                max=len(block.terms) - 1
            )
            is_match = block.terms[term_indices] == queries.terms
            # Bounds and scores sum terms in the same order, so rounding cannot invalidate a bound.
            upper_bounds = np.bincount(
                query_indices, queries.weights * block.maxima[term_indices] * is_match
            )
            should_scan = upper_bounds > similarities[:, -1]
            if not should_scan.any():
                continue
            entries = np.flatnonzero(is_match & should_scan[query_indices])
            lengths = np.diff(block.offsets)[term_indices[entries]]
            postings = ranges(block.offsets[term_indices[entries]], lengths)
            score_rows = (should_scan.cumsum() - 1)[query_indices[entries]]
            scores = np.bincount(
                np.repeat(score_rows * block.size, lengths) + block.examples[postings],
                np.repeat(queries.weights[entries], lengths) * block.weights[postings],
                should_scan.sum() * block.size,
            ).reshape(-1, block.size)

            improves_top_k = scores.max(axis=1) > similarities[should_scan, -1]
            rows = np.flatnonzero(should_scan)[improves_top_k]
            merged_scores = np.hstack([similarities[rows], scores[improves_top_k]])
            top_k = np.argsort(-merged_scores, axis=1, kind="stable")[:, :k]
            previous_neighbours = np.take_along_axis(
                neighbours[rows], top_k.clip(max=k - 1), axis=1
            )
            neighbours[rows] = np.where(
                top_k < k, previous_neighbours, block_start + top_k - k
            )
            similarities[rows] = np.take_along_axis(merged_scores, top_k, axis=1)
        return neighbours, similarities
