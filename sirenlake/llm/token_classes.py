"""The second level of a class-factored softmax (Goodman, 2001): within-class token probabilities.

A class roughly corresponds to a token prefix. Within a class, probabilities come from corpus counts
conditioned on the previous token's suffix class, smoothed by absolute discounting (Ney et al.,
1994). Every bigram is counted, but the table size is bounded by the vocabulary size times the
number of suffix classes.
"""

from functools import cached_property
from typing import NamedTuple

import numpy as np

DISCOUNT = 0.8


class TokenSortOrders(NamedTuple):
    """All token ids, sorted by token (``forwards``) and by reversed token (``backwards``)."""

    forwards: np.ndarray
    backwards: np.ndarray


class TokenClasses:
    """Each token id's class and suffix class, from equal-frequency bins of the two sort orders."""

    def __init__(
        self,
        counts: np.ndarray,
        orders: TokenSortOrders,
        num_classes: int,
        num_suffixes: int,
    ):
        mass = (counts + 0.1) / (counts + 0.1).sum()
        self.endings = num_suffixes
        self.ending_of = _equal_frequency_bins(mass, orders.backwards, num_suffixes)
        self.class_of = _equal_frequency_bins(mass, orders.forwards, num_classes)
        self.class_mass = np.bincount(self.class_of, mass, num_classes)
        self.share_in_class = (mass / self.class_mass[self.class_of]).astype(np.float32)

    def pairs(self, prev_ids: np.ndarray, next_ids: np.ndarray) -> np.ndarray:
        """Encode each (previous token's suffix class, next token id) pair as one integer."""
        return next_ids.astype(np.int32) * self.endings + self.ending_of.take(prev_ids)


class TransitionModel:
    """Within-class token probabilities, estimated from the ``counts`` of distinct ``pairs``."""

    def __init__(self, classes: TokenClasses, pairs: np.ndarray, counts: np.ndarray):
        token_ids, suffix_classes = np.divmod(pairs, classes.endings)
        contexts = (
            classes.class_of[token_ids].astype(np.int32) * classes.endings
            + suffix_classes
        )
        num_contexts = len(classes.class_mass) * classes.endings
        totals = np.bincount(contexts, counts, num_contexts) + 1
        backoff_mass = 1 + DISCOUNT * np.bincount(contexts, minlength=num_contexts)
        self._classes = classes
        self._pairs = pairs.astype(np.int32)
        self._counted_shares = ((counts - DISCOUNT) / totals[contexts]).astype(
            np.float32
        )
        self._back_off = (backoff_mass / totals).astype(np.float32)

    @cached_property
    def _shares(self) -> np.ndarray:
        """Probabilities of all pairs, seen or unseen, computed once in the scoring process."""
        classes = self._classes
        table = self._back_off.reshape(-1, classes.endings).take(
            classes.class_of, axis=0
        )
        table *= classes.share_in_class[:, None]
        table.ravel()[self._pairs] += self._counted_shares
        return table.ravel()

    def shares(self, prev_ids: np.ndarray, next_ids: np.ndarray) -> np.ndarray:
        """Return P(next token | its class, previous token), positive and summing to 1 per class."""
        return self._shares.take(self._classes.pairs(prev_ids, next_ids))


def _equal_frequency_bins(
    mass: np.ndarray, order: np.ndarray, num_bins: int
) -> np.ndarray:
    bin_ids = np.empty(len(mass), np.int16)
    bin_ids[order] = (mass[order].cumsum() - mass[order] / 2) * num_bins
    return bin_ids
