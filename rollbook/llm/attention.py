"""A small NumPy language model with one causal self-attention layer and manual backpropagation.

Uses a class-based softmax (Goodman, 2001): the network predicts the next token's class, and corpus
counts give the token's probability within that class. Probabilities sum to one over the whole
vocabulary while the softmax covers only a few dozen classes. All weights are stored as rows of a
single matrix, so replicas trained in different tasks can be averaged row by row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from copy import copy
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd

from rollbook.llm.batches import sizes_to_offsets, segment_ids, segment_positions

# Upper bound on attention scores and class logits, so softmax can skip subtracting the maximum.
_MAX_SCORE = 40.0

# Scale scores down so attention does not collapse onto one position early in training.
_SCORE_SCALE = 1 / 64

# Per-step decay of the accumulated squared gradients.
_RMSPROP_DECAY = 0.95

# Batch size in tokens, chosen so that each step's arrays fit in the CPU cache.
_TOKENS_PER_STEP = 4096


class ModelShape(NamedTuple):
    """Model dimensions.

    Attributes:
        width: Embedding dimension.
        context: Number of tokens per context window.
        overlap: Number of tokens repeated from the previous window, used only as context.
        classes: Number of token classes.
    """

    width: int = 8
    context: int = 32
    overlap: int = 8
    classes: int = 32


class ContextWindows(NamedTuple):
    """Input tokens, next-token targets, loss mask and source text index for each window."""

    inputs: np.ndarray
    targets: np.ndarray
    counted: np.ndarray
    owners: np.ndarray

    def take(self, indices: np.ndarray | slice) -> ContextWindows:
        """Return the windows at ``indices``, in that order."""
        return ContextWindows(*(field[indices] for field in self))


class _Activations(NamedTuple):
    """Forward-pass activations, with one column per token so NumPy vectorizes over long rows.

    ``query``, ``key``, ``value`` and ``attention`` hold one matrix per window. ``attention`` must
    still be normalized by ``totals``, and ``odds`` (one row per class) by its column sums.
    ``value`` and ``hidden`` end in a row of ones, so matmuls also compute the totals and add biases.
    """

    x: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    attention: np.ndarray
    totals: np.ndarray
    mixed: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray


def build_context_windows(
    token_ids: np.ndarray, offsets: np.ndarray, context: int, overlap: int
) -> ContextWindows:
    """Build windows in which every token after a text's first is an unmasked target exactly once."""
    stride = context - overlap
    window_offsets = sizes_to_offsets(
        np.maximum(1, -(-(np.diff(offsets) - 1 - overlap) // stride))
    )
    text_ids = segment_ids(window_offsets)
    window_indices = segment_positions(window_offsets)
    starts = offsets[text_ids] + window_indices * stride
    positions = np.arange(context)
    is_new = (positions >= overlap) | (window_indices == 0)[:, None]
    loss_mask = is_new & (positions < (offsets[text_ids + 1] - 1 - starts)[:, None])
    # A text's last window may read past its end. Those tokens come after every scored position,
    # so the causal mask hides them.
    padded = np.concatenate([token_ids, np.zeros(context + 1, token_ids.dtype)])
    tokens = np.lib.stride_tricks.sliding_window_view(padded, context + 1)[starts]
    return ContextWindows(tokens[:, :-1], tokens[:, 1:], loss_mask, text_ids)


class AttentionModel:
    """Token and position embeddings, causal attention with a residual, and a class softmax.

    An untrained model predicts unigram probabilities with add-one smoothing.
    """

    def __init__(self, counts: np.ndarray, shape: ModelShape, seed: int = 0) -> None:
        """``counts`` holds how often each vocabulary token is a target in the training text."""
        self.shape = shape
        self.vocabulary_size = len(counts)
        frequency = (counts + 1) / (counts + 1).sum()
        self._class_of = _assign_frequency_classes(frequency, shape.classes)
        class_mass = np.bincount(self._class_of, frequency)
        self._class_bias = np.log(class_mass).astype(np.float32)[:, None]
        self._within_class = np.log(frequency / class_mass[self._class_of])
        self._borders = np.cumsum([len(counts), shape.context, 3 * shape.width])
        self._scales = np.repeat(np.float32([_SCORE_SCALE, 1, 1]), shape.width)[:, None]
        # Causal mask: clamp the scores of future tokens to -inf.
        is_future = np.tri(shape.context, k=-1)
        self._ceiling = np.where(is_future, -np.inf, _MAX_SCORE).astype(np.float32)
        random_weights = np.random.default_rng(seed).normal(
            0, 0.1, (self._borders[-1], shape.width)
        )
        output_weights = np.zeros((len(class_mass), shape.width))
        self.weights = np.vstack([random_weights, output_weights], dtype=np.float32)

    def log10_probabilities(
        self, token_ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each text's log10 probability, excluding its first token."""
        windows = build_context_windows(
            token_ids, offsets, self.shape.context, self.shape.overlap
        )
        # Group the texts' first windows so that all other batches can skip predicting the overlap.
        windows = windows.take(np.argsort(windows.counted[:, 0], kind="stable"))
        sums = [
            self.log_likelihoods(batch).sum(axis=1) for batch in self.batches(windows)
        ]
        return np.bincount(windows.owners, np.concatenate([[], *sums])) / np.log(10)

    def batches(
        self, windows: ContextWindows, batch_tokens: int = _TOKENS_PER_STEP
    ) -> Iterator[ContextWindows]:
        """Yield the windows in batches of roughly ``batch_tokens`` tokens."""
        batch_size = max(1, batch_tokens // self.shape.context)
        for start in range(0, len(windows.owners), batch_size):
            yield windows.take(slice(start, start + batch_size))

    def log_likelihoods(self, batch: ContextWindows) -> np.ndarray:
        """Return the natural log probability of each target, or zero where it is masked."""
        skip = batch.counted.any(axis=0).argmax()
        exp_logits = self._forward(batch.inputs, skip).odds
        targets = batch.targets[:, skip:].ravel()
        class_probs = exp_logits.take(self._cells(targets)) / exp_logits.sum(axis=0)
        log_probs = np.zeros(batch.counted.shape)
        log_probs[:, skip:] = (
            np.log(class_probs) + self._within_class.take(targets)
        ).reshape(len(log_probs), -1)
        return log_probs * batch.counted

    def gradient(self, batch: ContextWindows) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse gradient of the summed log loss as (``weights`` row indices, values)."""
        _, _, projections, output_weights = self._parts()
        activations = self._forward(batch.inputs)
        x, query, key, value, attention, totals, attn_output, hidden, d_logits = (
            activations
        )
        loss_mask = batch.counted.ravel()
        n_windows = len(batch.inputs)
        d_logits *= loss_mask / d_logits.sum(axis=0)
        d_logits.ravel()[self._cells(batch.targets.ravel())] -= loss_mask
        d_output_weights = d_logits @ hidden[:-1].T
        d_x = output_weights.T @ d_logits
        d_x *= 1 - np.square(hidden[:-1])

        d_sums = _reshape_by_window(
            np.vstack([d_x, -(d_x * attn_output).sum(axis=0)]) / totals, n_windows
        )
        d_projected = np.empty((len(projections), len(loss_mask)), x.dtype)
        d_query, d_key, d_value = self._roles(d_projected, n_windows)
        np.matmul(d_sums[:, :-1], attention.mT, out=d_value)
        d_scores = np.multiply(attention, value.mT @ d_sums, out=attention)
        np.matmul(key, d_scores, out=d_query)
        np.matmul(query, d_scores.mT, out=d_key)
        d_x += (projections * self._scales).T @ d_projected

        codes, unique_tokens = pd.factorize(batch.inputs.ravel())
        d_token_emb = np.column_stack([np.bincount(codes, row) for row in d_x])
        d_position_emb = (
            np.ones(n_windows, x.dtype) @ d_x.reshape(len(x), n_windows, -1)
        ).T
        rows = np.concatenate(
            [unique_tokens, np.arange(self._borders[0], len(self.weights))]
        )
        gradients = [
            d_token_emb,
            d_position_emb,
            d_projected @ x.T * self._scales,
            d_output_weights,
        ]
        return rows, np.vstack(gradients, dtype=self.weights.dtype)

    def _forward(self, inputs: np.ndarray, skip: int = 0) -> _Activations:
        """Run a forward pass, using each window's first ``skip`` positions only as context."""
        token_emb, position_emb, projections, output_weights = self._parts()
        n_windows, width = len(inputs), self.shape.width
        x = (token_emb.take(inputs, axis=0) + position_emb).reshape(-1, width).T.copy()
        projected = _allocate_with_bias_row(len(projections), x)
        np.matmul(projections * self._scales, x, out=projected[:-1])
        query, key, value = self._roles(projected, n_windows)
        scores = key.mT @ query[..., skip:]
        max_scores = self._ceiling[:, skip:].copy()
        attention = np.exp(np.minimum(scores, max_scores, out=scores), out=scores)

        residual = x.reshape(width, n_windows, -1)[..., skip:].reshape(width, -1)
        hidden = _allocate_with_bias_row(width, residual)
        sums = np.empty_like(hidden)
        np.matmul(value, attention, out=_reshape_by_window(sums, n_windows))
        attn_output = sums[:-1]
        totals = sums[-1] + math.exp(-_MAX_SCORE)
        attn_output /= totals
        np.tanh(residual + attn_output, out=hidden[:-1])
        base2_logits = (
            np.hstack([output_weights, self._class_bias]) / math.log(2)
        ) @ hidden
        exp_logits = np.exp2(base2_logits, out=base2_logits)
        return _Activations(
            x, query, key, value, attention, totals, attn_output, hidden, exp_logits
        )

    def _roles(self, projected: np.ndarray, n_windows: int) -> tuple[np.ndarray, ...]:
        """Split the projections into query, key and value views, with one matrix per window."""
        stacked = _reshape_by_window(projected, n_windows)
        width = self.shape.width
        return (
            stacked[:, :width],
            stacked[:, width : 2 * width],
            stacked[:, 2 * width :],
        )

    def _parts(self) -> list[np.ndarray]:
        return [
            self.weights[start:end]
            for start, end in pairwise([0, *self._borders, None])
        ]

    def _cells(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of each target's class in the flattened ``odds`` array."""
        return self._class_of.take(targets) * len(targets) + np.arange(len(targets))


class Trainer:
    """Trains a copy of a model with RMSProp.

    Attributes:
        updates: Number of updates applied to each weight row.
    """

    def __init__(self, model: AttentionModel, rate: float) -> None:
        self.model = copy(model)
        self.model.weights = model.weights.copy()
        self.updates = np.zeros(len(model.weights), np.int64)
        self._rate = rate
        self._squares = np.ones_like(model.weights)
        self._random = np.random.default_rng(0)

    def learn(self, token_ids: np.ndarray, offsets: np.ndarray) -> None:
        """Train for one epoch over the given texts, using shuffled windows."""
        windows = build_context_windows(
            token_ids, offsets, self.model.shape.context, overlap=0
        )
        order = self._random.permutation(len(windows.owners))
        limit = _MAX_SCORE / self.model.shape.width
        for batch in self.model.batches(windows.take(order)):
            rows, gradient = self.model.gradient(batch)
            squared_grads = (
                _RMSPROP_DECAY * self._squares.take(rows, axis=0)
                + gradient * gradient
                + 1e-6
            )
            updated = self.model.weights.take(
                rows, axis=0
            ) - self._rate * gradient / np.sqrt(squared_grads)
            self.model.weights[rows], self._squares[rows] = (
                updated.clip(-limit, limit),
                squared_grads,
            )
            self.updates[rows] += 1


def _assign_frequency_classes(frequency: np.ndarray, n_classes: int) -> np.ndarray:
    """Bin tokens into classes by frequency. The most frequent tokens each get their own class."""
    descending_order = np.argsort(-frequency, kind="stable")
    cumulative_mass = np.cumsum(frequency[descending_order])[
        np.argsort(descending_order)
    ]
    return np.unique(
        ((cumulative_mass - frequency) * n_classes).astype(int), return_inverse=True
    )[1]


def _reshape_by_window(columns: np.ndarray, n_windows: int) -> np.ndarray:
    """Return a view of the per-token columns as one matrix per window."""
    return columns.reshape(len(columns), n_windows, -1).swapaxes(0, 1)


def _allocate_with_bias_row(n_rows: int, like: np.ndarray) -> np.ndarray:
    """Allocate ``n_rows`` uninitialized rows plus a row of ones, with ``like``'s width and dtype."""
    buffer = np.empty((n_rows + 1, like.shape[1]), like.dtype)
    buffer[-1] = 1
    return buffer
