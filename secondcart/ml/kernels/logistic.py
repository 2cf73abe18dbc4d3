"""Logistic regression kernels for computing a block's log loss, gradient and Hessian."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from secondcart.ml.kernels.arrays import sigmoid, to_matrix


def pack_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack one block per batch and label, with ``width`` columns: the features and an intercept."""
    for batch in filter(len, batches):
        matrix = np.column_stack([to_matrix(batch["vector"]), np.ones(len(batch))])
        blocks = [
            matrix[batch["label"].to_numpy() == label].tobytes() for label in (0, 1)
        ]
        yield pa.record_batch(
            {"label": [0, 1], "width": [matrix.shape[1]] * 2, "cells": blocks}
        )


def loss_and_derivatives(
    label: int,
    width: int,
    cells: bytes,
    label_weights: Sequence[float],
    point: np.ndarray | None,
) -> np.ndarray:
    """Return the summed loss, gradient and Hessian at ``point`` (zero if None) as a flat array."""
    matrix = np.frombuffer(cells).reshape(-1, width)
    margins = np.zeros(len(matrix)) if point is None else matrix @ point
    probs = sigmoid(margins)
    loss = np.logaddexp(0, -margins if label else margins).sum()
    hessian = (matrix.T * (probs * sigmoid(-margins))) @ matrix
    return label_weights[label] * np.hstack(
        [loss, (probs - label) @ matrix, hessian.ravel()]
    )
