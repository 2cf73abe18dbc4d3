"""Random forest kernels for bootstrap sample histograms, split selection and prediction.

Nodes are numbered from 0 within each level, and node ``n`` has children ``2n`` and ``2n + 1`` in
the next. A node that is not split routes all its rows to the left child.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from secondcart.ml.kernels.arrays import gather
from secondcart.ml.kernels.sums import iter_records

BINS = 32

# A task buffers about this many rows, at one byte per feature, while it processes each tree in turn.
_RUN_ROWS = 500_000

_NUM_RANDOM_VALUES = 1 << 16
_ROW_DRAWS, _FEATURE_DRAWS = 1, 2

# A node's positive rate ("share") and its best split, with the decrease in Gini impurity times the
# node's row count ("gain") and each child's positive rate ("shares").
SPLIT_DTYPE = np.dtype(
    [
        ("share", "f8"),
        ("feature", "i4"),
        ("first_right", "u1"),
        ("gain", "f8"),
        ("shares", "f8", 2),
    ]
)


class TreeLevel(NamedTuple):
    """Splits by tree and node: a row goes right if its ``feature`` bin is >= ``first_right``."""

    feature: np.ndarray
    first_right: np.ndarray


class ForestState(NamedTuple):
    """A forest's settings and fitted ``levels``. Nodes sample ``offered`` of ``width`` features."""

    trees: int
    width: int
    offered: int
    min_leaf: int
    bootstrap: bool
    seed: int
    levels: Sequence[TreeLevel] = ()

    def random(self, *stream_keys: int) -> np.random.Generator:
        """Return a seeded random generator that is reproducible across tasks and passes."""
        return np.random.default_rng([self.seed % 2**64, *stream_keys])

    def offers(self, tree: int) -> np.ndarray:
        """Sample the candidate features for the tree's next level, one column per node."""
        depth = len(self.levels)
        draws = self.random(_FEATURE_DRAWS, tree, depth).random((self.width, 2**depth))
        return draws.argsort(axis=0)[: self.offered]


def _poisson_lookup_table() -> np.ndarray:
    """Return Poisson(1) quantiles that map a uniform draw to a row's bootstrap sample count."""
    pmf = np.exp(-1) / np.append(1, np.arange(1, 12).cumprod())
    quantile_levels = (np.arange(_NUM_RANDOM_VALUES) + 0.5) / _NUM_RANDOM_VALUES
    return np.searchsorted(pmf.cumsum(), quantile_levels).astype(np.int32)


def _reached(
    cells: np.ndarray, row_offsets: np.ndarray, levels: Sequence[TreeLevel], tree: int
) -> np.ndarray:
    """Return each row's node after ``levels``. ``row_offsets`` locates its bins in ``cells``."""
    nodes = np.zeros(len(row_offsets), np.intp)
    for feature, threshold in levels:
        indices = gather(feature[tree].astype(np.intp), nodes)
        indices += row_offsets
        goes_right = gather(cells, indices) >= gather(threshold[tree], nodes)
        nodes += nodes
        nodes += goes_right
    return nodes


def _group_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[list[tuple]]:
    block_group, buffered_rows = [], 0
    for record in iter_records(batches):
        rows = np.frombuffer(record["bins"], np.uint8).reshape(width, -1).T.copy()
        block_group.append((record["block"], record["label"], rows))
        buffered_rows += len(rows)
        if buffered_rows >= _RUN_ROWS:
            yield block_group
            block_group, buffered_rows = [], 0
    if buffered_rows:
        yield block_group


def count_by_bin(
    batches: Iterable[pa.RecordBatch], growth: ForestState
) -> Iterator[pa.RecordBatch]:
    """Count sampled rows by label, candidate feature, node and bin, per tree and block group."""
    weight_lookup = (
        _poisson_lookup_table()
        if growth.bootstrap
        else np.ones(_NUM_RANDOM_VALUES, np.int32)
    )
    min_sampled_draw = int(weight_lookup.searchsorted(1))
    for block_group in _group_batches(batches, growth.width):
        for tree in range(growth.trees):
            candidates = growth.offers(tree)
            counts = np.zeros(
                (2, len(candidates), candidates.shape[1] * BINS), np.int32
            )
            for block_id, label, rows in block_group:
                bit_generator = growth.random(_ROW_DRAWS, tree, block_id).bit_generator
                draws = bit_generator.random_raw(len(rows) // 4 + 1).view(np.uint16)[
                    : len(rows)
                ]
                sample_indices = np.flatnonzero(draws >= min_sampled_draw)
                weights = gather(weight_lookup, gather(draws, sample_indices))
                row_offsets = sample_indices * growth.width
                nodes = _reached(rows, row_offsets, growth.levels, tree)
                node_offsets = nodes * BINS
                for features, histogram in zip(candidates, counts[label]):
                    indices = gather(features, nodes)
                    indices += row_offsets
                    np.add.at(
                        histogram,
                        np.add(node_offsets, gather(rows, indices), out=indices),
                        weights,
                    )
            yield pa.record_batch({"tree": [tree], "counts": [counts.tobytes()]})


def find_best_splits(
    batches: Iterable[pa.RecordBatch], tree: int, growth: ForestState
) -> np.ndarray:
    """Merge a tree's histograms and return each node's best split as a ``SPLIT_DTYPE`` record.

    The gain is 0 for nodes with no valid split.
    """
    candidates = growth.offers(tree)
    partial_counts = (
        np.frombuffer(record["counts"], np.int32) for record in iter_records(batches)
    )
    left_counts = (
        sum(partial_counts, np.zeros(1))
        .reshape(2, *candidates.shape, BINS)
        .cumsum(axis=3)
    )
    negatives, positives = np.stack(
        [left_counts, left_counts[..., -1:] - left_counts], axis=1
    )
    row_counts = negatives + positives
    positive_rates = positives / np.maximum(row_counts, 1)
    gains = (
        2
        * (positive_rates[0] - positive_rates[1]) ** 2
        * row_counts.prod(axis=0)
        / np.maximum(row_counts.sum(axis=0), 1)
    )
    gains[row_counts.min(axis=0) < growth.min_leaf] = 0

    nodes = np.arange(candidates.shape[1])
    best_candidate, last_left_bin = np.divmod(
        gains.swapaxes(0, 1).reshape(len(nodes), -1).argmax(axis=1), BINS
    )
    last_left_bin[gains[best_candidate, nodes, last_left_bin] == 0] = BINS - 1
    splits = np.empty(len(nodes), SPLIT_DTYPE)
    splits["feature"], splits["first_right"] = (
        candidates[best_candidate, nodes],
        last_left_bin + 1,
    )
    splits["gain"] = gains[best_candidate, nodes, last_left_bin]
    splits["share"], splits["shares"] = (
        positive_rates[0, 0, :, -1],
        positive_rates[:, best_candidate, nodes, last_left_bin].T,
    )
    return splits


def predict_probabilities(
    block: np.ndarray, levels: Sequence[TreeLevel], shares: np.ndarray
) -> np.ndarray:
    """Return each row's leaf probability from ``shares``, averaged over all trees."""
    rows = block.T.copy()
    row_offsets = np.arange(len(rows)) * len(block)
    tree_probs = (
        leaf_probs.take(_reached(rows, row_offsets, levels, tree))
        for tree, leaf_probs in enumerate(shares)
    )
    return sum(tree_probs) / len(shares)
