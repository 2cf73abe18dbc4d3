"""Boosting kernels for binning features and building histograms of weights or loss derivatives."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from secondcart.ml.kernels.arrays import gather, sigmoid, to_matrix
from secondcart.ml.kernels.sums import iter_records

NO_BIN = 256

# Derivatives are rounded to multiples of this so that results do not depend on summation order.
_QUANTIZATION_STEP = 2.0**-24

# Flush a block at this many rows: enough to amortize its histograms while still fitting in cache.
_BLOCK_ROWS = 30_000

# Down to this depth, comparing all rows at every split is faster than looking up each row's split.
_VECTORIZED_LEVELS = 6

# Limits for trees to share a histogram pass: open nodes per tree, and total node combinations.
_SHARING_NODES, _COMBINATIONS = 16, 8_192


class Tree(NamedTuple):
    """A decision tree with ``depth`` levels of splits, stored as parallel arrays indexed by node.

    A row moves to child ``left``, or to ``left + 1`` if its bin for ``feature`` is at least
    ``first_right``. A leaf points to itself and adds its ``value`` to the log odds.
    """

    depth: int
    feature: np.ndarray
    first_right: np.ndarray
    left: np.ndarray
    value: np.ndarray


class HistogramRequest(NamedTuple):
    """The leaves and candidate features of a partially built tree to compute histograms for."""

    tree: Tree
    nodes: list[int]
    features: np.ndarray


def to_bins(vectors: pa.Array, cuts: Sequence[Sequence[float]]) -> np.ndarray:
    """Return a uint8 bin index per feature and row: the number of cuts at or below the value."""
    columns = to_matrix(vectors, len(cuts)).T
    bins = [
        np.searchsorted(edges, column, side="right")
        for edges, column in zip(cuts, columns)
    ]
    return np.array(bins, dtype=np.uint8)


def pack_bins(
    batches: Iterable[pa.RecordBatch], cuts: Sequence[Sequence[float]]
) -> Iterator[pa.RecordBatch]:
    """Bin rows with :func:`to_bins` and pack them into single-label blocks of bounded size."""

    def iter_chunks() -> Iterator[tuple[int, np.ndarray]]:
        for batch in filter(len, batches):
            bins, labels = to_bins(batch["vector"], cuts), batch["label"].to_numpy()
            yield from ((label, bins[:, labels == label]) for label in (0, 1))

    return _pack_blocks(iter_chunks(), len(cuts))


def deal_blocks(
    batches: Iterable[pa.RecordBatch], cuts: Sequence[Sequence[float]], tasks: int
) -> Iterator[pa.RecordBatch]:
    """Split each block from :func:`pack_bins` evenly into one chunk per ``task``."""
    for record in iter_records(pack_bins(batches, cuts)):
        chunks = np.array_split(_unpack_bins(record["bins"], len(cuts)), tasks, axis=1)
        labels = [record["label"]] * tasks
        bins = [chunk.tobytes() for chunk in chunks]
        yield pa.record_batch(
            {"task": np.arange(tasks, dtype="i4"), "label": labels, "bins": bins}
        )


def join_pieces(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate a partition's chunks from :func:`deal_blocks` back into full blocks."""
    chunks = (
        (record["label"], _unpack_bins(record["bins"], width))
        for record in iter_records(batches)
    )
    return _pack_blocks(chunks, width)


def _pack_blocks(
    chunks: Iterable[tuple[int, np.ndarray]], width: int
) -> Iterator[pa.RecordBatch]:
    buffers = [np.empty((width, 0), np.uint8)] * 2
    for label, chunk in chunks:
        buffers[label] = np.hstack([buffers[label], chunk])
        if buffers[label].shape[1] >= _BLOCK_ROWS:
            yield pa.record_batch(
                {"label": [label], "bins": [buffers[label].tobytes()]}
            )
            buffers[label] = chunk[:, :0]
    yield pa.record_batch(
        {"label": [0, 1], "bins": [block.tobytes() for block in buffers]}
    )


def weights_by_bin(label: int, bins: bytes, log_weights: np.ndarray) -> np.ndarray:
    """Sum a block's sample weights by label, feature and bin.

    ``log_weights`` has the same shape as the result. A row's weight is the exponential of the sum
    of its entries in ``log_weights``.
    """
    totals = np.zeros_like(log_weights)
    _, num_features, num_bins = log_weights.shape
    block = _unpack_bins(bins, num_features)
    weights = np.exp(sum(map(np.take, log_weights[label], block)))
    totals[label] = [
        np.bincount(feature_bins, weights, num_bins) for feature_bins in block
    ]
    return totals


def predict_leaves(block: np.ndarray, tree: Tree) -> np.ndarray:
    """Return the leaf index for each row in a block."""
    num_rows = block.shape[1]
    top_levels = (
        array[: 2 ** (_VECTORIZED_LEVELS + 1)].tolist() for array in tree[1:4]
    )
    nodes = np.empty(num_rows, np.intp)
    nodes[:] = _traverse_levels(block, list(zip(*top_levels)), 0, _VECTORIZED_LEVELS)
    for _ in range(tree.depth - _VECTORIZED_LEVELS):
        row_bins = block.take((tree.feature * num_rows)[nodes] + np.arange(num_rows))
        nodes = tree.left[nodes] + (row_bins >= tree.first_right[nodes])
    return nodes


def _traverse_levels(
    block: np.ndarray, splits: Sequence[tuple], node: int, levels: int
) -> np.ndarray | int:
    """Return each row's node index ``levels`` below ``node``, using wrapping uint8 arithmetic."""
    feature, threshold, left = splits[node]
    if left == node or not levels:
        return node
    left_nodes = _traverse_levels(block, splits, left, levels - 1)
    right_offset = _traverse_levels(block, splits, left + 1, levels - 1) - left_nodes
    nodes = (block[feature] >= threshold).view(np.uint8)
    if isinstance(right_offset, np.ndarray):
        nodes *= right_offset
    nodes += left_nodes
    return nodes


def predict_log_odds(
    block: np.ndarray, trees: Sequence[Tree], base_margins: bytes | None = None
) -> np.ndarray:
    """Return each row's log odds from ``trees``, added to ``base_margins`` if provided."""
    initial = np.frombuffer(base_margins) if base_margins else np.zeros(block.shape[1])
    return sum(
        (gather(tree.value, predict_leaves(block, tree)) for tree in trees), initial
    )


def add_trees(
    batches: Iterable[pa.RecordBatch], trees: Sequence[Tree], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block with the predictions of ``trees`` added to its ``margins`` (log odds)."""
    for record in iter_records(batches):
        label, bins = record["label"], record["bins"]
        margins = predict_log_odds(
            _unpack_bins(bins, width), trees, record.get("margins")
        )
        yield pa.record_batch(
            {"label": [label], "bins": [bins], "margins": [margins.tobytes()]}
        )


def derivatives_by_bin(
    label: int,
    bins: bytes,
    margins: bytes | None = None,
    *,
    shape: tuple[int, int],
    label_weights: Sequence[float],
    trees: Sequence[Tree],
    probes: Sequence[HistogramRequest],
) -> np.ndarray:
    """Return a block's summed log loss gradients and Hessians after ``trees``, as two columns.

    The result has one row per node of the first request's tree, followed by each request's
    histograms flattened by feature, node and bin. ``shape`` is ``(num_features, num_bins)``.
    """
    num_features, num_bins = shape
    block = _unpack_bins(bins, num_features)
    probs = sigmoid(predict_log_odds(block, trees, margins))
    derivatives = np.array([probs - label, probs * (1 - probs)]) * label_weights[label]
    gradients, hessians = np.rint(derivatives / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
    # Pack both into one complex number to accumulate them in a single operation.
    derivatives = gradients + 1j * hessians

    leaves = [predict_leaves(block, request.tree) for request in probes]
    sums = [np.zeros(len(probes[0].tree.left), complex)]
    np.add.at(sums[0], leaves[0], derivatives)
    slots = [
        gather(_assign_node_slots(request), tree_leaves)
        for request, tree_leaves in zip(probes, leaves)
    ]

    num_unshared = len(probes) - _count_shareable_requests(probes)
    for (_, nodes, features), tree_slots in zip(probes[:num_unshared], slots):
        sums.append(
            _histograms(
                block, features, tree_slots, derivatives, len(nodes) + 1, num_bins
            )[:, :-1]
        )
    if probes[num_unshared:]:
        sums += _compute_shared_histograms(
            block, probes[num_unshared:], slots[num_unshared:], derivatives, num_bins
        )
    return np.concatenate(sums, axis=None).view(float).reshape(-1, 2)


def _assign_node_slots(request: HistogramRequest) -> np.ndarray:
    """Map each requested node to its histogram slot, and all other nodes to one trailing slot."""
    slots = np.full(len(request.tree.left), len(request.nodes))
    slots[request.nodes] = np.arange(len(request.nodes))
    return slots


def _count_shareable_requests(probes: Sequence[HistogramRequest]) -> int:
    """Count the trailing requests (those for the newest trees) that can share a histogram pass."""
    combinations = 1
    for count, request in enumerate(reversed(probes)):
        combinations *= len(request.nodes) + 1
        if len(request.nodes) > _SHARING_NODES or combinations > _COMBINATIONS:
            return count
    return len(probes)


def _compute_shared_histograms(
    block: np.ndarray,
    probes: Sequence[HistogramRequest],
    slots: Sequence[np.ndarray],
    values: np.ndarray,
    size: int,
) -> Iterator[np.ndarray]:
    """Yield each request's histograms, computed in one shared pass over the rows and features.

    Rows are aggregated by their combination of slots into joint histograms, which are then
    marginalized for each tree.
    """
    slot_counts = [len(request.nodes) + 1 for request in probes]
    joint_slots = np.zeros_like(slots[0])
    for num_slots, tree_slots in zip(slot_counts, slots):
        joint_slots *= num_slots
        joint_slots += tree_slots
    is_used = np.bincount(joint_slots, minlength=1) > 0
    used_slots = np.flatnonzero(is_used)
    group_ids = gather(is_used.cumsum() - 1, joint_slots)
    requested_features = np.unique(
        np.concatenate([request.features for request in probes])
    )
    joint_histograms = _histograms(
        block, requested_features, group_ids, values, len(used_slots), size
    ).view(float)
    for (_, nodes, features), tree_slots in zip(
        probes, np.unravel_index(used_slots, slot_counts)
    ):
        membership = (np.arange(len(nodes))[:, None] == tree_slots).astype(float)
        yield (membership @ joint_histograms)[
            requested_features.searchsorted(features)
        ].view(complex)


def _histograms(
    block: np.ndarray,
    features: np.ndarray,
    slots: np.ndarray,
    values: np.ndarray,
    count: int,
    size: int,
) -> np.ndarray:
    """Sum ``values`` by feature, slot and bin, with ``count`` slots of ``size`` bins each."""
    sums = np.zeros((len(features), count, size), values.dtype)
    offsets = slots * size
    indices = np.empty_like(slots)
    for feature, histogram in zip(features, sums):
        np.add.at(
            histogram.reshape(-1), np.add(offsets, block[feature], out=indices), values
        )
    return sums


def _unpack_bins(bins: bytes, width: int) -> np.ndarray:
    return np.frombuffer(bins, dtype=np.uint8).reshape(width, -1)
