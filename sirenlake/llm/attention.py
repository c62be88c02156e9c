"""A small causal self-attention language model and its gradients, implemented in numpy.

A single attention head with a learned relative position bias adds context to each token embedding.
The model predicts the next token's class from that sum, and :mod:`~sirenlake.llm.token_classes`
distributes each class's probability over its tokens. This gives a normalised distribution over the
whole vocabulary at a per-token cost that is independent of the vocabulary size.

Each text is split into blocks. For scoring, each block is the second half of a window that starts
with the previous block, so windows overlap by half and every token is scored in exactly one window.
Training uses non-overlapping windows and learns from all of their positions.

With matrices this narrow, memory traffic accounts for much of the runtime. Steps therefore reuse a
few buffers that fit in the CPU cache, overwriting intermediate results that are no longer needed.
"""

from collections.abc import Callable, Iterator
from copy import copy
from dataclasses import dataclass
from functools import cache, lru_cache, partial
from math import gcd, log, prod
from typing import NamedTuple

import numpy as np
from numpy.lib.introspect import opt_func_info
from numpy.lib.stride_tricks import sliding_window_view

from sirenlake.llm.arrays import lengths_to_offsets, ranges, reduce_rows, run_offsets
from sirenlake.llm.token_classes import TokenSortOrders, TransitionModel, TokenClasses

_TOKENS_PER_STEP = 4096
# BLAS multiplies narrow matrices fastest in bands of about this many rows.
_BAND_ROWS = 256
# Class logits are the widest rows in a step, so only this many are held in memory at a time.
_TILE_ROWS = 8 * _BAND_ROWS
_CACHE_LINE_BYTES = 64
# Scores up to this magnitude can be exponentiated and summed safely in float32.
_MAX_SCORE = np.float32(40)


class Weights(NamedTuple):
    embeddings: np.ndarray
    query_key: np.ndarray
    value: np.ndarray
    output: np.ndarray
    distance_bias: np.ndarray


@dataclass(frozen=True)
class Architecture:
    """Hyperparameters: embedding ``width``, ``window`` size in tokens and token group counts."""

    width: int = 16
    window: int = 16
    classes: int = 64
    endings: int = 256

    def shapes(self, vocab_size: int) -> Weights:
        square_shape = self.width, self.width
        output_shape = self.width, self.classes
        return Weights(
            (vocab_size, self.width),
            square_shape,
            square_shape,
            output_shape,
            (self.window,),
        )


class TokenStream(NamedTuple):
    """Block-aligned texts, each prefixed with a block of end tokens to isolate its context."""

    inputs: np.ndarray
    targets: np.ndarray
    is_scored: np.ndarray
    offsets: np.ndarray


class _Workspace:
    """Reusable buffers for steps that predict ``num_tokens`` tokens after ``lead`` context tokens."""

    def __init__(
        self, architecture: Architecture, dtype: np.dtype, lead: int, num_tokens: int
    ):
        width = architecture.width
        window = architecture.window
        classes = architecture.classes
        self.lead = lead
        self.stride = window - lead
        self.band = gcd(num_tokens, _BAND_ROWS)
        tile_rows = min(num_tokens, _TILE_ROWS)
        scratch_size = (lead + num_tokens) * max(width, window)
        self._spares = [
            _empty_aligned(dtype, max(scratch_size, tile_rows * classes)),
            _empty_aligned(dtype, scratch_size),
        ]
        self.embedded = _empty_aligned(dtype, lead + num_tokens, width)
        self.queries, self.context, self.hidden = (
            _empty_aligned(dtype, num_tokens, width) for _ in range(3)
        )
        self.attention = _empty_aligned(dtype, num_tokens, window)
        self.transposed = self.spare(width, lead + num_tokens, number=1)
        self.tokens = self.embedded[lead:]
        self.windows = sliding_window_view(self.embedded, (window, width))[
            :: self.stride, 0
        ]
        self.keys = sliding_window_view(self.transposed, (width, window))[
            0, :: self.stride
        ]
        self.scale = _empty_aligned(dtype, tile_rows, width)
        self.first_scores = np.arange(tile_rows) * classes
        identity = np.eye(gcd(num_tokens, 4), dtype=dtype)
        self._repeaters = {
            columns: identity.repeat(columns, axis=1) for columns in (width, window)
        }

    def spare(self, rows: int, columns: int, number: int = 0) -> np.ndarray:
        """Return a scratch matrix for a temporary result. Buffer 1 shares memory with the keys."""
        return self._spares[number][: rows * columns].reshape(rows, columns)

    def by_window(self, rows: np.ndarray) -> np.ndarray:
        return rows.reshape(-1, self.stride, rows.shape[1])

    def by_band(self, rows: np.ndarray) -> np.ndarray:
        return rows.reshape(-1, self.band, rows.shape[1])

    def multiply(
        self, rows: np.ndarray, matrix: np.ndarray, out: np.ndarray
    ) -> np.ndarray:
        np.matmul(
            self.by_band(rows), np.ascontiguousarray(matrix), out=self.by_band(out)
        )
        return out

    def multiply_windows(
        self, rows: np.ndarray, matrices: np.ndarray, out: np.ndarray
    ) -> np.ndarray:
        """Multiply the rows of each window by the corresponding matrix in ``matrices``."""
        np.matmul(self.by_window(rows), matrices, out=self.by_window(out))
        return out

    def outer_products(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the row-wise outer products, summed per band."""
        return self.by_band(left).transpose(0, 2, 1) @ self.by_band(right)

    def spread(self, values: np.ndarray, out: np.ndarray) -> np.ndarray:
        """Fill each row with its value using matmul, since broadcasting is slow for short rows."""
        repeat_matrix = self._repeaters[out.shape[1]]
        num_groups = len(values) // len(repeat_matrix)
        np.matmul(
            values.reshape(num_groups, -1),
            repeat_matrix,
            out=out.reshape(num_groups, -1),
        )
        return out


class _Prediction(NamedTuple):
    rows: slice
    odds: np.ndarray
    total_odds: np.ndarray
    chosen: np.ndarray
    chosen_scores: np.ndarray


class AttentionModel:
    """A language model over the token ids in ``counts``. The last id is the end-of-text token.

    All ``weights`` are views of the ``parameters`` matrix.
    """

    def __init__(
        self,
        architecture: Architecture,
        counts: np.ndarray,
        orders: TokenSortOrders,
        seed: int = 0,
    ):
        self.architecture = architecture
        self.end_id = len(counts) - 1
        self.classes = TokenClasses(
            counts, orders, architecture.classes, architecture.endings
        )

        num_params = sum(map(prod, architecture.shapes(len(counts))))
        shape = -(-num_params // architecture.width), architecture.width
        self.parameters = 0.1 * np.random.default_rng(seed).standard_normal(
            shape, np.float32
        )
        self.weights.output[-1] = np.log2(self.classes.class_mass + 1e-9)
        self.weights.distance_bias[:] = -np.log1p(np.arange(architecture.window))
        self._distances = np.subtract.outer(*[np.arange(architecture.window)] * 2)

    def copy(self) -> "AttentionModel":
        """Return a copy that can be trained without modifying this model."""
        clone = copy(self)
        clone.parameters = self.parameters.copy()
        return clone

    @property
    def weights(self) -> Weights:
        views, start = [], 0
        for shape in self.architecture.shapes(self.end_id + 1):
            views.append(
                self.parameters.ravel()[start : start + prod(shape)].reshape(shape)
            )
            start += prod(shape)
        return Weights(*views)

    def lay_out(self, ids: np.ndarray, offsets: np.ndarray) -> TokenStream:
        """Pack ragged texts into a stream, marking each text's ids and end token for scoring."""
        block_size = self.architecture.window // 2
        lengths = np.diff(offsets)
        stream_offsets = lengths_to_offsets((lengths // block_size + 2) * block_size)
        stream_offsets[-1] += -stream_offsets[-1] % self.architecture.window
        is_scored = np.zeros(stream_offsets[-1], bool)
        is_scored[ranges(stream_offsets[:-1] + block_size, lengths)] = True
        tokens = np.full(stream_offsets[-1] + 1, self.end_id, ids.dtype)
        tokens[1:][is_scored] = ids
        is_scored[stream_offsets[:-1] + block_size + lengths] = True
        return TokenStream(tokens[:-1], tokens[1:], is_scored, stream_offsets)

    def log_probabilities(
        self, stream: TokenStream, transitions: TransitionModel
    ) -> np.ndarray:
        """Return the base-2 log probability of each text."""
        weights = self.weights
        lead = self.architecture.window // 2
        log_probs = np.log2(transitions.shares(stream.inputs, stream.targets))
        get_workspace = self._workspaces(lead)
        for input_slice, target_slice in self._steps(stream, lead):
            step_log_probs = log_probs[target_slice]
            workspace = get_workspace(len(step_log_probs))
            self._attend(weights, stream.inputs[input_slice], workspace)
            for tile in self._predict(weights, stream.targets[target_slice], workspace):
                step_log_probs[tile.rows] += tile.chosen_scores - np.log2(
                    tile.total_odds
                )
        return reduce_rows(np.add, log_probs * stream.is_scored, stream.offsets)

    def learn(self, streams: Iterator[TokenStream], learning_rate: float) -> int:
        """Train with Adagrad for one pass over the streams and return the scored token count."""
        weights = self.weights
        num_tokens = 0
        get_workspace = self._workspaces(lead=0)
        accumulators = [
            np.full(len(weights.embeddings), 1, np.float32),
            *map(np.ones_like, weights[1:]),
        ]
        for stream in streams:
            num_tokens += int(stream.is_scored.sum())
            for _, step in self._steps(stream, lead=0):
                inputs = stream.inputs[step]
                targets = stream.targets[step]
                ids, (embedding_grads, *dense_grads) = self.gradients(
                    weights,
                    inputs,
                    targets,
                    stream.is_scored[step],
                    get_workspace(len(inputs)),
                )
                accumulators[0][ids] += (
                    _row_sums(embedding_grads**2) / embedding_grads.shape[1]
                )
                embedding_grads *= (learning_rate / np.sqrt(accumulators[0].take(ids)))[
                    :, None
                ]
                weights.embeddings[ids] = (
                    weights.embeddings.take(ids, axis=0) - embedding_grads
                )
                for weight, grad, accumulator in zip(
                    weights[1:], dense_grads, accumulators[1:]
                ):
                    accumulator += grad**2
                    weight -= learning_rate * grad / np.sqrt(accumulator)
        return num_tokens

    def gradients(
        self,
        weights: Weights,
        inputs: np.ndarray,
        targets: np.ndarray,
        is_scored: np.ndarray,
        workspace: _Workspace | None = None,
    ) -> tuple[np.ndarray, Weights]:
        """Return the distinct input ids and the gradients of the summed loss in bits.

        The embedding gradient has one row per returned id.
        """
        num_tokens = len(inputs)
        width = self.architecture.width
        window = self.architecture.window
        workspace = workspace or self._workspaces(lead=0)(num_tokens)
        self._attend(weights, inputs, workspace)

        # The logit gradient is exp_logits * scale; apply the scale to the narrower matrices instead.
        d_hidden = workspace.hidden
        d_output = []
        output_transposed = weights.output.T.copy()
        for rows, exp_logits, exp_sums, target_indices, _ in self._predict(
            weights, targets, workspace
        ):
            hidden = workspace.hidden[rows]
            scale = workspace.spread(
                is_scored[rows] / exp_sums, out=workspace.scale[: len(hidden)]
            )
            np.subtract.at(exp_logits.ravel(), target_indices, exp_sums)
            hidden *= scale
            d_output.append(workspace.outer_products(hidden, exp_logits))
            d_hidden_tile = workspace.multiply(
                exp_logits, output_transposed, out=d_hidden[rows]
            )
            d_hidden_tile *= scale
        d_hidden[:, -1] = 0

        d_value = workspace.outer_products(workspace.context, d_hidden)
        d_context = workspace.multiply(d_hidden, weights.value.T, out=workspace.context)
        d_scores = workspace.multiply_windows(
            d_context, workspace.keys, out=workspace.spare(num_tokens, window)
        )
        weighted = np.multiply(
            d_scores,
            workspace.attention,
            out=workspace.spare(num_tokens, window, number=1),
        )
        d_scores -= workspace.spread(_row_sums(weighted), out=weighted)
        d_scores *= workspace.attention
        d_pair_bias = workspace.by_window(d_scores).sum(axis=0)
        d_distance_bias = np.bincount(
            self._distances.clip(0).ravel(), d_pair_bias.ravel(), window
        )

        d_queries = workspace.spare(num_tokens, width, number=1)
        workspace.multiply_windows(d_scores, workspace.windows, out=d_queries)
        d_query_key = workspace.outer_products(workspace.tokens, d_queries)
        d_embedded = workspace.multiply(
            d_queries, weights.query_key.T, out=workspace.embedded
        )
        d_embedded += d_hidden
        for pairwise, rows in (d_scores, workspace.queries), (
            workspace.attention,
            d_context,
        ):
            pairwise_transposed = workspace.by_window(pairwise).transpose(0, 2, 1)
            np.matmul(
                pairwise_transposed,
                workspace.by_window(rows),
                out=workspace.by_window(workspace.hidden),
            )
            d_embedded += workspace.hidden

        order = inputs.argsort(kind="stable")
        run_starts = run_offsets(inputs[order])[:-1]
        return inputs[order[run_starts]].astype(np.intp), Weights(
            embeddings=np.add.reduceat(
                _take_rows(d_embedded, order, out=workspace.hidden), run_starts
            ),
            query_key=d_query_key.sum(axis=0),
            value=d_value.sum(axis=0),
            output=np.concatenate(d_output).sum(axis=0),
            distance_bias=d_distance_bias.astype(d_scores.dtype),
        )

    def _steps(self, stream: TokenStream, lead: int) -> Iterator[tuple[slice, slice]]:
        """Yield the input slice and target slice for each batch of windows."""
        step_size = (
            max(1, _TOKENS_PER_STEP // self.architecture.window)
            * self.architecture.window
        )
        for start in range(lead, len(stream.inputs), step_size):
            yield slice(start - lead, start + step_size), slice(
                start, start + step_size
            )

    def _workspaces(self, lead: int) -> Callable[[int], _Workspace]:
        """Return a workspace factory with an LRU cache keyed by step size.

        The second cache slot keeps a stream's last, partial step from evicting the full-size one.
        """
        return lru_cache(2)(
            partial(_Workspace, self.architecture, self.parameters.dtype, lead)
        )

    def _attend(
        self, weights: Weights, inputs: np.ndarray, workspace: _Workspace
    ) -> None:
        """Run the forward pass from ``inputs`` to hidden states, writing into ``workspace``."""
        distances = self._distances[workspace.lead :]
        workspace.transposed[:] = _take_rows(
            weights.embeddings, inputs, out=workspace.embedded
        ).T
        queries = workspace.multiply(
            workspace.tokens, weights.query_key, out=workspace.queries
        )

        attention = workspace.multiply_windows(
            queries, workspace.keys, out=workspace.attention
        )
        np.exp(attention.clip(-_MAX_SCORE, _MAX_SCORE, out=attention), out=attention)
        # Apply the causal mask: future tokens have a negative distance and get zero weight.
        window_attention = workspace.by_window(attention)
        window_attention *= np.exp(weights.distance_bias)[distances] * (distances >= 0)
        attention /= workspace.spread(
            _row_sums(attention), out=workspace.spare(*attention.shape)
        )
        context = workspace.multiply_windows(
            attention, workspace.windows, out=workspace.context
        )
        hidden = workspace.multiply(context, weights.value, out=workspace.hidden)
        hidden += workspace.tokens
        # Fix the last hidden unit at 1 so that the last row of the output weights acts as the bias.
        hidden[:, -1] = 1

    def _predict(
        self, weights: Weights, targets: np.ndarray, workspace: _Workspace
    ) -> Iterator[_Prediction]:
        """Yield unnormalised class probabilities per tile. Each tile overwrites the previous one."""
        target_classes = self.classes.class_of.take(targets).astype(np.intp)
        for start in range(0, len(targets), _TILE_ROWS):
            rows = slice(start, start + _TILE_ROWS)
            hidden = workspace.hidden[rows]
            logits = workspace.spare(len(hidden), self.architecture.classes)
            workspace.multiply(hidden, weights.output, out=logits)
            target_indices = (
                workspace.first_scores[: len(hidden)] + target_classes[rows]
            )
            target_logits = logits.take(target_indices)
            if logits.max() > _MAX_SCORE or target_logits.min() < -_MAX_SCORE:
                logits -= logits.max(axis=1, keepdims=True)
                target_logits = logits.take(target_indices)
            exp_logits = _exp2_in_place(logits)
            yield _Prediction(
                rows, exp_logits, _row_sums(exp_logits), target_indices, target_logits
            )


def _empty_aligned(dtype: np.dtype, *shape: int) -> np.ndarray:
    """Allocate an uninitialised, cache-line-aligned array so vector loads do not span two lines."""
    buffer = np.empty(prod(shape) * dtype.itemsize + _CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES)


def _take_rows(rows: np.ndarray, indices: np.ndarray, out: np.ndarray) -> np.ndarray:
    # Use mode="clip" because the default mode writes to a temporary copy of ``out``.
    return rows.take(indices, axis=0, out=out, mode="clip")


def _exp2_in_place(values: np.ndarray) -> np.ndarray:
    # Without AVX-512, numpy's exp2 is a scalar loop that is at least twice as slow as exp.
    if _is_vectorised("exp") and not _is_vectorised("exp2"):
        values *= log(2)
        return np.exp(values, out=values)
    return np.exp2(values, out=values)


@cache
def _is_vectorised(function: str) -> bool:
    """Return whether numpy has a float32 SIMD implementation of ``function`` for this CPU."""
    loops = opt_func_info(f"^{function}$", "float32").get(function, {})
    return any(not loop["current"].startswith("baseline") for loop in loops.values())


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum along the last axis using a matrix product, which is much faster for short rows."""
    ones = np.ones(values.shape[-1], values.dtype)
    return (values.reshape(-1, len(ones)) @ ones).reshape(values.shape[:-1])
