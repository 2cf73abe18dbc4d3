"""Per-block log loss and gradient of a two-output multilayer perceptron with sigmoid units."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from secondcart.ml.kernels.arrays import to_matrix

# MLlib's objective averages the per-group mean loss over groups of this many consecutive rows.
GROUP_ROWS = 128

# Small enough for a layer's activations to fit in the CPU cache.
_ROWS_PER_CHUNK = 320


def pack_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize rows as (features, 1, label) into blocks of equal-sized ``groups``."""
    remainder = []
    for batch in filter(len, batches):
        columns = [
            to_matrix(batch["vector"]),
            np.ones(len(batch)),
            batch["label"].to_numpy(),
        ]
        rows = np.vstack([*remainder, np.column_stack(columns)])
        num_groups = len(rows) // GROUP_ROWS
        full_groups, remainder = np.split(rows, [num_groups * GROUP_ROWS])
        if num_groups:
            yield pa.record_batch(
                {"groups": [num_groups], "cells": [full_groups.tobytes()]}
            )
    if len(remainder):
        yield pa.record_batch({"groups": [1], "cells": [remainder.tobytes()]})


def _split_weights_by_layer(
    weights: np.ndarray, layers: Sequence[int]
) -> list[np.ndarray]:
    """Return per-layer views of MLlib's flat weights: one row per input, then a bias row."""
    offsets = np.cumsum([(n_in + 1) * n_out for n_in, n_out in pairwise(layers)])
    return [
        flat.reshape(-1, n_out)
        for flat, n_out in zip(np.split(weights, offsets), layers[1:])
    ]


def _sigmoid_in_place(neg_logits: np.ndarray) -> np.ndarray:
    """Compute sigmoid activations in place from negated logits."""
    with np.errstate(over="ignore"):
        np.exp(neg_logits, out=neg_logits)
    neg_logits += 1
    return np.divide(1, neg_logits, out=neg_logits)


def loss_and_gradient(
    groups: int, cells: bytes, layers: Sequence[int], weights: np.ndarray
) -> np.ndarray:
    """Return the group count and the summed per-group mean loss and gradient as one flat array."""
    rows = np.frombuffer(cells).reshape(-1, layers[0] + 2)
    *hidden, output = _split_weights_by_layer(weights, layers)
    neg_hidden = [-layer for layer in hidden]
    output_diff = output[:, 1] - output[:, 0]
    gradient = np.zeros(len(weights))
    margins = np.empty(len(rows))
    *hidden_grads, output_grad = _split_weights_by_layer(gradient, layers)

    for start in range(0, len(rows), _ROWS_PER_CHUNK):
        chunk = slice(start, start + _ROWS_PER_CHUNK)
        inputs = rows[chunk, :-1]
        activations = [rows[chunk, :-2]]
        for depth, layer in enumerate(neg_hidden):
            neg_logits = (
                activations[-1] @ layer[:-1] + layer[-1] if depth else inputs @ layer
            )
            activations.append(_sigmoid_in_place(neg_logits))
        margins[chunk] = activations[-1] @ output_diff[:-1] + output_diff[-1]
        error = _sigmoid_in_place(-margins[chunk]) - rows[chunk, -1]
        output_grad[:-1, 1] += error @ activations[-1]
        output_grad[-1, 1] += error.sum()

        # Backpropagate, applying `error` and `output_diff` to the smaller side of each product.
        upstream_grad = None
        for depth in reversed(range(len(hidden))):
            deltas = 1 - activations[depth + 1]
            deltas *= activations[depth + 1]
            scale = output_diff[:-1] if upstream_grad is None else 1.0
            if upstream_grad is not None:
                deltas *= upstream_grad
            if depth:
                hidden_grads[depth] += (
                    np.vstack([activations[depth].T * error, error]) @ deltas * scale
                )
                upstream_grad = deltas @ (hidden[depth][:-1] * scale).T
            else:
                hidden_grads[0] += (inputs.T * error) @ deltas * scale

    output_grad[:, 0] = -output_grad[:, 1]
    loss = np.logaddexp(0, margins * (1 - 2 * rows[:, -1])).sum()
    return np.append(groups, np.append(loss, gradient) * (groups / len(rows)))
