"""A generalised additive model with pairwise interactions (Lou et al., 2013).

The log-odds are an intercept plus one lookup table entry per term. A term is a binned feature or
feature pair, and its table is the sum of many shallow trees. Terms are boosted round-robin with a
small learning rate so that contributions are spread across correlated features.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

_MAIN_BINS = 128
_PAIR_BINS = 16
_TREE_DEPTH = 2
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Term:
    """A lookup table over the bins of one or two features."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(
        cls, features: tuple[int, ...], edges_by_feature: list[np.ndarray]
    ) -> "Term":
        edges = tuple(edges_by_feature[feature] for feature in features)
        return cls(
            features,
            edges,
            np.zeros([len(feature_edges) + 1 for feature_edges in edges]),
        )

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened lookup table."""
        bin_indices = [
            edges.searchsorted(samples[:, f])
            for f, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def contributions(self, samples: np.ndarray) -> np.ndarray:
        """Return each term's log-odds contribution, with shape ``(n_samples, n_terms)``."""
        return np.column_stack(
            [term.table.take(term.cells(samples)) for term in self.terms]
        )

    def probabilities(self, contributions: np.ndarray) -> np.ndarray:
        return sigmoid(self.intercept + contributions.sum(axis=1))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))


def fit_additive_model(
    samples: np.ndarray,
    labels: np.ndarray,
    n_rounds: int = 60,
    pairs: int = 8,
    learning_rate: float = 0.05,
) -> AdditiveModel:
    """Boost the main effects, then the top ``pairs`` interactions by gain on the residuals."""
    intercept = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    log_odds = np.full(len(labels), intercept)

    def boost(terms: list[Term], n_rounds: int) -> None:
        cells_by_term = [term.cells(samples) for term in terms]
        for _ in range(n_rounds):
            for term, cells in zip(terms, cells_by_term):
                sums = _sum_by_cell(
                    cells, term.table.shape, *_residuals_and_hessians(log_odds, labels)
                )
                tree = (
                    _fit_tree(*sums, _TREE_DEPTH)
                    if term.table.ndim == 1
                    else _fit_pair_tree(*sums)[1]
                )
                term.table[...] += learning_rate * tree
                log_odds[...] += (learning_rate * tree).take(cells)

    features = range(samples.shape[1])
    main_edges = [_bin_edges(samples[:, feature], _MAIN_BINS) for feature in features]
    main_effects = [Term.blank((feature,), main_edges) for feature in features]
    boost(main_effects, n_rounds)

    pair_edges = [_bin_edges(samples[:, feature], _PAIR_BINS) for feature in features]
    bin_indices = [
        pair_edges[feature].searchsorted(samples[:, feature]) for feature in features
    ]
    derivatives = _residuals_and_hessians(log_odds, labels)

    def compute_gain(term: Term) -> float:
        first, second = term.features
        cells = bin_indices[first] * term.table.shape[1] + bin_indices[second]
        return _fit_pair_tree(*_sum_by_cell(cells, term.table.shape, *derivatives))[0]

    candidates = [Term.blank(pair, pair_edges) for pair in combinations(features, 2)]
    interactions = sorted(candidates, key=compute_gain, reverse=True)[:pairs]
    boost(interactions, n_rounds)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute quantile bin edges, each at the midpoint of two adjacent distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    target_ranks = np.arange(1, n_bins) * len(values) / n_bins
    lower_indices = np.unique(np.searchsorted(counts.cumsum(), target_ranks))
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _residuals_and_hessians(
    log_odds: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the residuals (negative gradients) and Hessians of the logistic loss."""
    predicted = sigmoid(log_odds)
    return labels - predicted, predicted * (1 - predicted)


def _sum_by_cell(
    cells: np.ndarray, shape: tuple[int, ...], *weight_arrays: np.ndarray
) -> list:
    return [
        np.bincount(cells, weights, np.prod(shape)).reshape(shape)
        for weights in weight_arrays
    ]


def _fit_tree(residuals: np.ndarray, hessians: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree over contiguous bin ranges and return the Newton step for each bin."""
    if depth == 0 or len(residuals) == 1:
        return np.full(len(residuals), residuals.sum() / (hessians.sum() + _L2_PENALTY))
    cum_resid = residuals.cumsum()
    cum_hess = hessians.cumsum()
    gains = cum_resid**2 / (cum_hess + _L2_PENALTY) + (
        cum_resid[-1] - cum_resid
    ) ** 2 / (cum_hess[-1] - cum_hess + _L2_PENALTY)
    split_index = int(gains[:-1].argmax()) + 1
    children = slice(None, split_index), slice(split_index, None)
    return np.concatenate(
        [_fit_tree(residuals[child], hessians[child], depth - 1) for child in children]
    )


def _fit_pair_tree(
    residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit the best tree with one split per feature. Return its gain and per-cell Newton steps."""

    def sum_quadrants(histogram: np.ndarray) -> np.ndarray:
        top_left = histogram.cumsum(axis=0).cumsum(axis=1)
        top = top_left[:, -1:]
        left = top_left[-1:, :]
        total = top_left[-1, -1]
        return np.stack(
            [top_left, top - top_left, left - top_left, total - top - left + top_left]
        )

    residual_sums = sum_quadrants(residuals)
    steps = residual_sums / (sum_quadrants(hessians) + _L2_PENALTY)
    gains = (residual_sums * steps).sum(axis=0)
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    rows, columns = np.indices(gains.shape, sparse=True)
    return gains[row, column], steps[2 * (rows > row) + (columns > column), row, column]
