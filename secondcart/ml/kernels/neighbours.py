"""Distance kernels between the rows of one tile and a cell's pivots or points."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from secondcart.ml.kernels.arrays import to_lists, to_matrix

_MAX_DISTANCES_PER_CHUNK = 1 << 19
_MAX_PAIRS_PER_CHUNK = 1 << 15
_MAX_QUERIES_PER_CHUNK = 2_048
_POINTS_PER_BLOCK = 128
_K_MEANS_ITERATIONS = 8
_NUM_PROBES = 1024
# The fraction of true neighbours that an approximate search aims to find.
_TARGET_RECALL = 0.97
# Conservative tolerance for floating-point error in distances computed by matrix multiplication.
_ROUNDING_TOLERANCE = 1e-12

_SUBCELL_TYPE = pa.struct({"cell": pa.int64(), "bound": pa.float64()})

_ChunkedDistances = Iterator[tuple[slice, np.ndarray]]


def _chunk_slices(rows: int, columns: int) -> Iterator[slice]:
    chunk_size = max(1, _MAX_DISTANCES_PER_CHUNK // columns)
    return (slice(start, start + chunk_size) for start in range(0, rows, chunk_size))


def _squared_distances(rows: np.ndarray, others: np.ndarray) -> _ChunkedDistances:
    right = np.column_stack([others, np.ones(len(others)), (others**2).sum(axis=1)])
    right[:, :-2] *= -2
    for chunk in _chunk_slices(len(rows), len(others)):
        left = rows[chunk]
        yield chunk, np.column_stack(
            [left, (left**2).sum(axis=1), np.ones(len(left))]
        ) @ right.T


def _manhattan_distances(rows: np.ndarray, others: np.ndarray) -> _ChunkedDistances:
    other_coords = np.ascontiguousarray(others.T)
    for chunk in _chunk_slices(len(rows), len(others) * 8):
        yield chunk, sum(
            np.abs(x[:, None] - y) for x, y in zip(rows[chunk].T, other_coords)
        )


# Maps each norm to a function that yields distances raised to that power, in chunks of rows.
_DISTANCE_FUNCTIONS = {1: _manhattan_distances, 2: _squared_distances}


def _nearest(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [dists.argmin(axis=1) for _, dists in _squared_distances(rows, pivots)]
    )


def _replace_columns(table: pa.Table, **columns: np.ndarray) -> pa.Table:
    return pa.table(
        {name: columns.get(name, table[name]) for name in table.column_names}
    )


def _k_means(vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = np.unique(vectors[:num_clusters], axis=0)
    for _ in range(_K_MEANS_ITERATIONS):
        _, labels, sizes = np.unique(
            _nearest(vectors, centroids), return_inverse=True, return_counts=True
        )
        centroids = np.column_stack(
            [np.bincount(labels, coords) / sizes for coords in vectors.T]
        )
    return centroids


def _boundary_distances(
    vectors: np.ndarray, pivots: np.ndarray, norm: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each vector's distance to its nearest pivot and to each subcell boundary, by chunk.

    The boundary is the hyperplane bisecting the subcell's pivot and the vector's nearest pivot.
    The subcell lies entirely beyond it, so this gives a lower bound on the distance to the subcell.
    """
    dual_norm = 2 if norm == 2 else np.inf
    pivot_dists = np.array(
        [np.linalg.norm(pivots - pivot, dual_norm, axis=1) for pivot in pivots]
    )
    pivot_dists[pivot_dists == 0] = np.inf
    for chunk, sq_dists in _squared_distances(vectors, pivots):
        min_sq_dists = sq_dists.min(axis=1, keepdims=True)
        tolerance = _ROUNDING_TOLERANCE * (
            np.abs(sq_dists) + (vectors[chunk] ** 2).sum(axis=1, keepdims=True)
        )
        bounds = (sq_dists - min_sq_dists - tolerance) / (
            2 * pivot_dists[sq_dists.argmin(axis=1)]
        )
        yield chunk, np.sqrt(np.abs(min_sq_dists[:, 0])), np.maximum(bounds, 0.0)


def _calibrate_search_radius(
    vectors: np.ndarray, num_probes: int, pivots: np.ndarray, k: int, norm: int
) -> float:
    """Return the search radius at which the first ``num_probes`` vectors meet ``_TARGET_RECALL``.

    The radius is expressed as a ratio to a vector's distance from its nearest pivot.
    """
    num_neighbours = min(k, len(vectors) - 1)
    if len(pivots) == 1 or not num_neighbours:
        return 0.0
    nearest = []
    for chunk, distances in _DISTANCE_FUNCTIONS[norm](vectors[:num_probes], vectors):
        np.fill_diagonal(distances[:, chunk.start :], np.inf)
        nearest.append(
            np.argpartition(distances, num_neighbours - 1)[:, :num_neighbours].copy()
        )
    subcells = _nearest(vectors[np.concatenate(nearest).ravel()], pivots).reshape(
        -1, num_neighbours
    )
    ratios = [
        np.take_along_axis(bounds, subcells[chunk], axis=1)
        / np.maximum(pivot_dist, 1e-150)[:, None]
        for chunk, pivot_dist, bounds in _boundary_distances(
            vectors[:num_probes], pivots, norm
        )
    ]
    return float(np.quantile(np.concatenate(ratios), _TARGET_RECALL))


def _vectors_in_sample_order(sample: pa.Table) -> np.ndarray:
    """Return the sample's vectors sorted by ``draw`` and ``id``, copying each only once."""
    order = pc.sort_indices(sample, [("draw", "ascending"), ("id", "ascending")])
    positions, start = np.argsort(order.to_numpy()), 0
    vectors = np.empty((len(sample), len(sample["vector"][0])))
    for chunk in filter(len, sample["vector"].chunks):
        vectors[positions[start : start + len(chunk)]] = to_matrix(chunk)
        start += len(chunk)
    return vectors


def choose_pivots(
    sample: pa.Table,
    samples_per_pivot: int,
    fanout: int,
    k: int,
    sample_fraction: float,
    norm: int,
) -> pa.Table:
    """Compute a cell's subcell centroids from a sample with ``samples_per_pivot`` points for each.

    Half of the sample fits the centroids, and the other half calibrates ``reach_share``, the
    relative radius for approximate search. The estimate is conservative because neighbours are
    farther apart in a sample than in the full cell. Centroids with too few points to answer a
    query are dropped.
    """
    vectors = _vectors_in_sample_order(sample)
    half = len(vectors) // 2
    pivots = _k_means(
        vectors[half:], np.clip(round(len(vectors) / samples_per_pivot), 1, fanout)
    )
    cluster_sizes = np.bincount(_nearest(vectors, pivots), minlength=len(pivots))
    pivots = pivots[cluster_sizes >= min(k + 1, cluster_sizes.max())]

    sample_k = math.ceil(k * min(sample_fraction, 1.0))
    radius_ratio = _calibrate_search_radius(
        vectors, min(half, _NUM_PROBES), pivots, sample_k, norm
    )
    parent_cell = sample["cell"][0].as_py()
    return pa.table(
        {
            "cell": np.full(len(pivots), parent_cell),
            "id": parent_cell * fanout + np.arange(len(pivots)),
            "vector": to_lists(pivots),
            "reach_share": np.full(len(pivots), radius_ratio),
        }
    )


def place(pivots: pa.Table, rows: pa.Table) -> pa.Table:
    """Assign each row to the subcell with the nearest pivot."""
    if not len(rows):
        return rows
    pivots = pivots.sort_by("id")
    nearest = _nearest(to_matrix(rows["vector"]), to_matrix(pivots["vector"]))
    return _replace_columns(rows, cell=pivots["id"].to_numpy()[nearest])


def route(pivots: pa.Table, queries: pa.Table, norm: int, within: str) -> pa.Table:
    """Add a ``parts`` column listing the subcells that may hold a point in range of each query.

    ``within`` names the column that sets the range: ``radius`` or ``reach``. A subcell's ``bound``
    is a lower bound on the distance from the query to any point in it. ``reach`` is first capped
    at the search radius calibrated on the cell's sample.
    """
    return pa.concat_tables(route_in_runs(pivots, queries, norm, within))


def route_in_runs(
    pivots: pa.Table, queries: pa.Table, norm: int, within: str
) -> Iterator[pa.Table]:
    """Yield the rows of :func:`route` in batches with a bounded number of subcell entries."""
    if not len(queries):
        yield queries.append_column("parts", pa.array([], pa.list_(_SUBCELL_TYPE)))
        return
    pivots = pivots.sort_by("id")
    centroids = to_matrix(pivots["vector"])
    vectors = to_matrix(queries["vector"])
    for chunk, pivot_dist, boundary_dists in _boundary_distances(
        vectors, centroids, norm
    ):
        batch = queries[chunk]
        reach = np.minimum(
            batch["reach"].to_numpy(), pivots["reach_share"][0].as_py() * pivot_dist
        )
        batch = _replace_columns(batch, reach=reach)
        bounds = np.maximum(
            boundary_dists, batch["bound"].to_numpy()[:, None], out=boundary_dists
        )
        in_range = bounds <= batch[within].to_numpy()[:, None]
        fields = [
            np.broadcast_to(pivots["id"].to_numpy(), bounds.shape)[in_range],
            bounds[in_range],
        ]
        subcells = pa.StructArray.from_arrays(fields, fields=list(_SUBCELL_TYPE))
        offsets = np.append(0, in_range.sum(axis=1).cumsum()).astype(np.int32)
        yield batch.append_column("parts", pa.ListArray.from_arrays(offsets, subcells))


def _split_into_blocks(
    vectors: np.ndarray, indices: np.ndarray, max_size: int
) -> Iterator[np.ndarray]:
    """Bisect ``indices`` along the highest-variance axis into blocks of at most ``max_size``."""
    if len(indices) <= max_size:
        yield indices
        return
    coords = vectors[indices, vectors[indices].var(axis=0).argmax()]
    for half in np.array_split(indices[np.argsort(coords)], 2):
        yield from _split_into_blocks(vectors, half, max_size)


def _distances_to_boxes(
    rows: np.ndarray, mins: np.ndarray, maxes: np.ndarray, norm: int
) -> np.ndarray:
    """Return the distance from each bounding box to every row, raised to the power ``norm``."""
    distances = np.zeros((len(mins), len(rows)))
    for coords, low, high in zip(np.ascontiguousarray(rows.T), mins.T, maxes.T):
        deltas = coords.clip(low[:, None], high[:, None])
        deltas -= coords
        distances += (np.abs if norm == 1 else np.square)(deltas, out=deltas)
    return distances


def _find_candidate_pairs(
    queries: np.ndarray, points: np.ndarray, radius: np.ndarray, k: int, norm: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (query, point) index pairs that include each query's ``k`` nearest in its radius."""
    blocks = list(
        _split_into_blocks(
            points, np.arange(len(points)), max(_POINTS_PER_BLOCK, 2 * k)
        )
    )
    boxes = [
        np.array([agg(points[block], axis=0) for block in blocks])
        for agg in (np.min, np.max)
    ]
    for start in range(0, len(queries), _MAX_QUERIES_PER_CHUNK):
        chunk = slice(start, start + _MAX_QUERIES_PER_CHUNK)
        box_dists = _distances_to_boxes(queries[chunk], *boxes, norm)
        for query_idx, point_idx in _find_pairs_within_radius(
            queries[chunk], points, blocks, box_dists, radius[chunk], k, norm
        ):
            for offset in range(0, len(query_idx), _MAX_PAIRS_PER_CHUNK):
                pair_chunk = slice(offset, offset + _MAX_PAIRS_PER_CHUNK)
                yield query_idx[pair_chunk] + start, point_idx[pair_chunk]


def _find_pairs_within_radius(
    queries: np.ndarray,
    points: np.ndarray,
    blocks: list[np.ndarray],
    box_dists: np.ndarray,
    radius: np.ndarray,
    k: int,
    norm: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs within each query's radius, tightening it as closer points are found.

    An infinite radius is initialised from the query's nearest block. The distance computation is
    fast but subject to rounding error, so the limits include a small tolerance.
    """
    limit = radius**norm
    nearest_block = box_dists.argmin(axis=0)
    sq_norms = (queries**2).sum(axis=1)
    for block_idx, block in enumerate(blocks):
        rows = np.flatnonzero(np.isinf(limit) & (nearest_block == block_idx))
        block_k = min(k, len(block))
        for chunk, dists in (
            _DISTANCE_FUNCTIONS[norm](queries[rows], points[block]) if len(rows) else ()
        ):
            limit[rows[chunk]] = np.partition(dists, block_k - 1)[:, block_k - 1]
    limit += _ROUNDING_TOLERANCE * (np.abs(limit) + sq_norms)

    top_k_dists = np.full((len(queries), k), np.inf)
    pairs = []
    num_buffered = 0
    for block, box_dist in zip(blocks, box_dists):
        rows = np.flatnonzero(box_dist <= limit)
        for chunk, dists in _DISTANCE_FUNCTIONS[norm](queries[rows], points[block]):
            is_hit = (dists <= limit[rows[chunk], None]).any(axis=1)
            hits, dists = rows[chunk][is_hit], dists[is_hit]
            top_k_dists[hits] = np.partition(
                np.hstack([top_k_dists[hits], dists]), k - 1
            )[:, :k]
            kth_dist = top_k_dists[hits, -1]
            limit[hits] = np.minimum(
                limit[hits],
                kth_dist + _ROUNDING_TOLERANCE * (np.abs(kth_dist) + sq_norms[hits]),
            )
            query_idx, point_idx = np.divmod(
                np.flatnonzero(dists <= limit[hits, None]), len(block)
            )
            pairs.append(
                (hits[query_idx], block[point_idx], dists[query_idx, point_idx])
            )
            num_buffered += len(query_idx)
        if pairs and (num_buffered > _MAX_DISTANCES_PER_CHUNK or block is blocks[-1]):
            query_idx, point_idx, dists = map(np.concatenate, zip(*pairs))
            in_range = dists <= limit[query_idx]
            pairs = []
            num_buffered = 0
            yield query_idx[in_range], point_idx[in_range]


def _select_top_k(
    query_idx: np.ndarray, point_idx: np.ndarray, distances: np.ndarray, k: int
) -> tuple:
    order = np.lexsort((point_idx, distances, query_idx))
    order = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return query_idx[order], point_idx[order], distances[order]


def closest(
    points: pa.Table, queries: pa.Table, k: int, norm: int, skip_self: bool
) -> pa.Table:
    """Return the tile's ``k`` nearest points within each query's ``radius``, ties by smaller id."""
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(points) and len(queries):
        points = points.sort_by("id")
        point_vecs = to_matrix(points["vector"])
        query_vecs = to_matrix(queries["vector"])
        self_idx = pc.index_in(queries["id"], points["id"]).fill_null(-1).to_numpy()
        radius = queries["radius"].to_numpy()
        for query_idx, point_idx in _find_candidate_pairs(
            query_vecs, point_vecs, radius, k + skip_self, norm
        ):
            if skip_self:
                not_self = point_idx != self_idx[query_idx]
                query_idx = query_idx[not_self]
                point_idx = point_idx[not_self]
            distances = np.linalg.norm(
                query_vecs[query_idx] - point_vecs[point_idx], norm, axis=1
            )
            matches.append(_select_top_k(query_idx, point_idx, distances, k))

    query_idx, point_idx, distances = _select_top_k(
        *map(np.concatenate, zip(*matches)), k
    )
    return pa.table(
        {
            "id": queries["id"].take(query_idx),
            "neighbour_id": points["id"].take(point_idx),
            "neighbour_label": points["label"].take(point_idx),
            "distance": distances,
            "cell": queries["cell"].take(query_idx),
        }
    )
