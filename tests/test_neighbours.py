"""Tests for nearest neighbour search and oversampling against a brute-force reference."""

import tracemalloc
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from secondcart import limits
from secondcart.ml import neighbours
from secondcart.ml.kernels import neighbours as kernels
from secondcart.ml.kernels.arrays import to_lists
from secondcart.ml.neighbours import nearest_neighbours
from secondcart.ml.oversampling import Adasyn, Smote
from secondcart.workspace import materialize
from tests.support import assert_same_rows, to_pandas, create_df

DEFAULT_CONF = {}
SINGLE_LEVEL_CONF = {limits.CELL_POINTS: 100}
MULTI_LEVEL_TILED_CONF = {
    limits.CELL_POINTS: 60,
    limits.CELL_FANOUT: 6,
    limits.TILE_ROWS: 64,
}


def as_table(spark, vectors, labels=None):
    labels = np.zeros(len(vectors), int) if labels is None else labels
    rows = [
        (f"{i:05d}", labels[i], list(map(float, row))) for i, row in enumerate(vectors)
    ]
    df = create_df(spark, rows, "id string, label int, vector array<double>")
    return materialize(df.repartition(3), "vectors")


def brute_force_knn(vectors, num_queries, k, norm=2):
    """Return k-NN indices and distances for the first ``num_queries`` rows, excluding self."""
    distances = np.linalg.norm(vectors[:num_queries, None] - vectors, norm, axis=2)
    np.fill_diagonal(distances, np.inf)
    nearest = np.argsort(distances, axis=1, kind="stable")[:, :k]
    return nearest, np.take_along_axis(distances, nearest, axis=1)


def search(points, num_queries, k, **options):
    queries = points.where(points.id < f"{num_queries:05d}")
    result = nearest_neighbours(queries, points, k, skip_self=True, **options)
    result = to_pandas(result, ["id", "neighbour_rank"])
    return (
        result.neighbour_id.astype(int).unstack().to_numpy(),
        result.distance.unstack().to_numpy(),
    )


@pytest.fixture(scope="module")
def awkward_vectors():
    """Edge-case vectors: one third duplicates, a grid with tied distances and a far outlier."""
    rng = np.random.default_rng(2)
    parts = [rng.normal(size=(700, 5)), np.ones((500, 5)), rng.integers(0, 3, (299, 5))]
    return np.vstack([np.full((1, 5), 1e6), rng.permutation(np.vstack(parts))])


@pytest.mark.parametrize(
    ("layout", "metric", "norm"),
    [
        (DEFAULT_CONF, "euclidean", 2),
        (SINGLE_LEVEL_CONF, "euclidean", 2),
        (SINGLE_LEVEL_CONF, "manhattan", 1),
        (MULTI_LEVEL_TILED_CONF, "euclidean", 2),
    ],
)
def test_exact_search_matches_brute_force(
    spark, configure, awkward_vectors, layout, metric, norm
):
    configure(layout)
    ids, distances = search(as_table(spark, awkward_vectors), 300, 5, metric=metric)
    expected_ids, expected_distances = brute_force_knn(awkward_vectors, 300, 5, norm)
    np.testing.assert_array_equal(ids, expected_ids)
    np.testing.assert_allclose(distances, expected_distances)


@pytest.mark.parametrize(
    ("layout", "metric", "norm"),
    [
        (DEFAULT_CONF, "euclidean", 2),
        (SINGLE_LEVEL_CONF, "euclidean", 2),
        (SINGLE_LEVEL_CONF, "manhattan", 1),
        (MULTI_LEVEL_TILED_CONF, "euclidean", 2),
    ],
)
def test_approximate_search_reaches_90_percent_recall(
    spark, configure, layout, metric, norm
):
    configure(layout)
    vectors = np.random.default_rng(3).normal(size=(2000, 12))
    ids, distances = search(
        as_table(spark, vectors), 200, 5, exact=False, metric=metric
    )
    true_distances = np.linalg.norm(vectors[:200, None] - vectors[ids], norm, axis=2)
    np.testing.assert_allclose(distances, true_distances)
    assert (
        0.9
        <= (
            distances <= brute_force_knn(vectors, 200, 5, norm)[1][:, -1:] + 1e-9
        ).mean()
        < 1
    )


def test_search_prunes_distant_blocks_within_cell(monkeypatch):
    pair_counts = []
    distance_fn = kernels._DISTANCE_FUNCTIONS[2]

    def distance_spy(left, right):
        pair_counts.append(len(left) * len(right))
        return distance_fn(left, right)

    monkeypatch.setitem(kernels._DISTANCE_FUNCTIONS, 2, distance_spy)
    vectors = np.random.default_rng(0).normal(size=(4_000, 4))
    zeros = np.zeros(4_000, int)
    columns = {
        "id": range(4_000),
        "vector": to_lists(vectors),
        "label": zeros,
        "cell": zeros,
    }
    points = pa.table(columns)
    queries = points[:200].append_column("radius", [np.full(200, np.inf)])
    neighbour_ids = kernels.closest(points, queries, 5, 2, skip_self=True)[
        "neighbour_id"
    ]
    np.testing.assert_array_equal(
        neighbour_ids, brute_force_knn(vectors, 200, 5)[0].ravel()
    )
    assert sum(pair_counts) < 0.2 * 200 * 4_000


def test_candidate_pairs_are_pruned_to_k_per_query():
    queries, points = np.random.default_rng(0).normal(size=(2, 3_000, 20))
    candidate_pairs = kernels._find_candidate_pairs(
        queries, points, np.full(3_000, np.inf), 15, 2
    )
    assert sum(len(query_indices) for query_indices, _ in candidate_pairs) == 15 * 3_000


def test_large_query_set_ranks_fewer_candidates_for_same_result(
    spark, configure, monkeypatch
):
    candidate_counts = []
    original_top_per_group = neighbours.top_per_group

    def top_per_group_spy(df, keys, order, k, output):
        if output == "neighbour_rank":
            candidate_counts.append(df.count())
        return original_top_per_group(df, keys, order, k, output)

    monkeypatch.setattr(neighbours, "top_per_group", top_per_group_spy)
    points = as_table(spark, np.random.default_rng(3).normal(size=(2000, 12)))
    configure(SINGLE_LEVEL_CONF)
    expected = search(points, 2000, 5, exact=False)
    configure({limits.TILE_ROWS: 1_999})
    np.testing.assert_array_equal(search(points, 2000, 5, exact=False), expected)
    assert candidate_counts[1] < 0.6 * candidate_counts[0]


def test_routing_does_not_copy_vectors_per_cell():
    vectors = np.random.default_rng(0).normal(size=(200, 27))
    zeros = np.zeros(200)
    points = pa.table(
        {"cell": [0] * 200, "id": range(200), "vector": to_lists(vectors)}
    )
    queries = points.append_column("bound", [zeros])
    for name in ("radius", "reach"):
        queries = queries.append_column(name, [zeros + np.inf])
    routed = kernels.route(
        points.append_column("reach_share", [zeros]), queries, 2, "radius"
    )
    assert routed.nbytes < 20 * 200 * 200
    assert [part["cell"] for part in routed["parts"][199].as_py()] == list(range(200))


def test_oversized_cell_is_tiled_over_queries_and_points(spark, configure):
    configure({limits.TILE_ROWS: 64})
    vectors = np.random.default_rng(1).normal(size=(400, 3))
    ids, _ = search(as_table(spark, vectors), 150, 5)
    np.testing.assert_array_equal(ids, brute_force_knn(vectors, 150, 5)[0])


def test_search_handles_small_and_empty_inputs(spark):
    points = as_table(spark, [[0.0], [1.0], [3.0]])
    assert search(points, 3, 5)[0].tolist() == [[1, 2], [0, 2], [1, 0]]
    assert nearest_neighbours(points, points.limit(0), 5).count() == 0
    assert nearest_neighbours(points.limit(0), points, 5).count() == 0


def get_synthetic_counts(sampled):
    return to_pandas(sampled.groupBy("id").max("copy_no"), "id").iloc[:, 0].tolist()


def test_adasyn_oversamples_near_majority_class(spark):
    values = [0, 1, 2.5, 10, 4.5, 9, 11.5, 13, 20, 21, 22, 23, 24, 25]
    df = as_table(spark, np.array(values)[:, None], [1] * 4 + [0] * 10)
    assert (
        get_synthetic_counts(Adasyn(neighbours=2).transform(df))
        == [0, 0, 2, 4] + [0] * 10
    )


@pytest.fixture(scope="module")
def imbalanced(spark):
    """400 rows, of which the first 30 belong to the minority class (label 0)."""
    vectors = np.random.default_rng(4).normal(size=(400, 3))
    vectors[:30] += 1.5
    return vectors, as_table(spark, vectors, [0] * 30 + [1] * 370)


def test_adasyn_sample_counts_match_brute_force(imbalanced):
    vectors, df = imbalanced
    majority_counts = (brute_force_knn(vectors, 30, 5)[0] >= 30).sum(axis=1).tolist()
    expected = [
        round(Fraction(340 * count, sum(majority_counts))) for count in majority_counts
    ]
    assert get_synthetic_counts(Adasyn(exact=True).transform(df))[:30] == expected


def test_smote_balances_classes_exactly_by_interpolating_neighbours(
    imbalanced, configure
):
    vectors, df = imbalanced
    sampled = Smote().transform(df)
    pdf = to_pandas(sampled)
    assert pdf.label.value_counts().tolist() == [370, 370]
    assert pdf.groupby("id").copy_no.max().tolist()[:30] == [12] * 10 + [11] * 20

    synthetic = pdf[pdf.copy_no > 0]
    source = synthetic.id.astype(int)
    neighbour = synthetic.partner_id.astype(int)
    weight = synthetic.blend.to_numpy()
    ranks = np.argwhere(
        brute_force_knn(vectors[:30], 30, 5)[0][source] == neighbour.to_numpy()[:, None]
    )
    assert len(ranks) == 340 and np.bincount(ranks[:, 1]).min() > 45
    assert 0 <= weight.min() and weight.max() < 1 and abs(weight.mean() - 0.5) < 0.05
    interpolated = vectors[source] + weight[:, None] * (
        vectors[neighbour] - vectors[source]
    )
    np.testing.assert_allclose(np.stack(synthetic.vector), interpolated)

    configure({limits.COPIES_PER_TASK: 5})
    assert_same_rows(
        Smote().transform(df.repartition(5)).drop("vector"), sampled.drop("vector")
    )


@pytest.mark.parametrize(
    "labels", [[1, 0, 0, 0, 0, 0], [0, 0, 0, 1, 1, 1], [0] * 6, [1, 1, 0, 0, 0, 0]]
)
def test_adasyn_adds_no_rows_for_balanced_degenerate_or_separated_classes(
    spark, labels
):
    df = as_table(spark, [[0], [1], [50], [51], [52], [53]], labels)
    assert Adasyn(neighbours=1).transform(df).count() == 6


def test_nearest_pivot_search_does_not_copy_all_rows():
    vectors = np.random.default_rng(0).normal(size=(100_000, 27))
    tracemalloc.start()
    try:
        nearest = kernels._nearest(vectors, vectors[:200])
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert nearest[:200].tolist() == list(range(200)) and peak < vectors.nbytes


def test_routing_limits_cell_assignments_per_batch():
    vectors = np.random.default_rng(0).normal(size=(4_000, 3))
    zeros = np.zeros(4_000)
    bounds = {
        "bound": zeros,
        "radius": zeros + np.inf,
        "reach": zeros,
        "reach_share": zeros,
    }
    points = pa.table({"id": range(4_000), "vector": to_lists(vectors), **bounds})
    batches = list(kernels.route_in_runs(points[:500], points, 2, "radius"))
    assignment_counts = [
        len(batch["parts"].combine_chunks().flatten()) for batch in batches
    ]
    assert sum(assignment_counts) == 4_000 * 500 and max(assignment_counts) <= 2**19
    assert pa.concat_tables(batches)["id"].to_pylist() == list(range(4_000))
