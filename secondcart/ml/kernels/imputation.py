"""Imputation kernels that apply fitted regressions to a batch and compute statistics for fitting.

A regression is a target column index and one weight per column, followed by the intercept. Values
are centred on an ``origin`` near the data, which keeps cross-product sums numerically stable.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from secondcart.ml.kernels.arrays import to_lists, to_matrix

Regression = tuple[int, Sequence[float]]


class _CentredBatch:
    """A batch centred on ``origin``, with 0 for missing values and a trailing intercept column."""

    def __init__(self, list_array: pa.Array, origin: Sequence[float]):
        self.given = to_matrix(list_array, len(origin))
        self.missing = ~np.isfinite(self.given)
        centred = np.where(self.missing, 0.0, self.given - origin)
        self.filled = np.column_stack([centred, np.ones(len(centred))])
        self._gaps = [np.flatnonzero(column) for column in self.missing.T]

    def replay(self, regressions: Iterable[Regression]) -> np.ndarray:
        for target, weights in regressions:
            if len(missing_rows := self._gaps[target]):
                # Sum row by row, since rounding in a matrix product can depend on a row's position.
                self.filled[missing_rows, target] = (
                    self.filled[missing_rows] * weights
                ).sum(axis=1)
        return self.filled


def fill(
    list_array: pa.Array, origin: Sequence[float], regressions: Sequence[Regression]
) -> pa.Array:
    """Impute missing values with ``regressions``, leaving observed values unchanged."""
    centred = _CentredBatch(list_array, origin)
    return to_lists(
        np.where(
            centred.missing, centred.replay(regressions)[:, :-1] + origin, centred.given
        )
    )


def products_by_pattern(
    batches: Iterable[pa.RecordBatch],
    origin: Sequence[float],
    regressions: Sequence[Regression],
    watched: Sequence[int],
) -> Iterator[pa.RecordBatch]:
    """Sum the imputed columns' cross-products per batch and missingness pattern in ``watched``."""
    for batch in batches:
        centred = _CentredBatch(batch.column(0), origin)
        digits = np.ascontiguousarray(centred.missing[:, watched] + np.uint8(ord("0")))
        encoded = pa.array(digits.view(f"S{len(watched)}").ravel()).dictionary_encode()
        pattern_ids = encoded.indices.to_numpy()
        sorted_rows = centred.replay(regressions)[
            np.argsort(pattern_ids, kind="stable")
        ]
        groups = np.split(sorted_rows, np.bincount(pattern_ids).cumsum())[:-1]
        if products := [(group.T @ group).ravel() for group in groups]:
            patterns = encoded.dictionary.cast(pa.string())
            yield pa.record_batch(
                {"pattern": patterns, "products": to_lists(np.array(products))}
            )


def largest_changes(
    batches: Iterable[pa.RecordBatch],
    origin: Sequence[float],
    sweeps: Sequence[Sequence[Regression]],
) -> Iterator[pa.RecordBatch]:
    """Yield the maximum row change (L1) and maximum absolute observed value per batch and sweep."""
    for batch in batches:
        centred = _CentredBatch(batch.column(0), origin)
        changes = []
        has_missing = centred.missing.any(axis=1)
        for regressions in sweeps:
            previous = centred.filled[has_missing]
            deltas = np.abs(centred.replay(regressions)[has_missing] - previous)
            changes.append(deltas.sum(axis=1).max(initial=0.0))
        max_abs_value = np.abs(centred.given).max(initial=0.0, where=~centred.missing)
        yield pa.record_batch(
            {
                "sweep": range(len(sweeps)),
                "change": changes,
                "size": [max_abs_value] * len(sweeps),
            }
        )
