"""Array helpers, including conversions between equal-length Arrow lists and NumPy matrices."""

import numpy as np
import pyarrow as pa


def to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int = -1) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list and NaN for null elements."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), width)
    )


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Index the flattened ``values``, skipping the slow bounds check. ``indices`` must be valid."""
    return values.take(indices, mode="wrap")


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))
