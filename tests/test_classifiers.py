"""Tests for classifiers and evaluation metrics on synthetic data with a known signal."""

import math
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from secondcart import limits
from secondcart.ml.classifiers import (
    AdaBoost,
    BoostedTrees,
    GaussianNaiveBayes,
    Logistic,
    NeighbourVote,
    NeuralNetwork,
    RandomForest,
    boosting,
)
from secondcart.ml.examples import count_labels, prepare_training_rows
from secondcart.ml.metrics import (
    cumulative_gains,
    rank_models,
    recall_thresholds,
    score_metrics,
    with_label_metrics,
)
from secondcart.ml.passes import Passes
from secondcart.ml.preparation import Scorer
from secondcart.ml.presets import CLASSIFIERS, search_space
from secondcart.workspace import materialize
from tests.brute_force import average_precision, log_loss, pairwise_auc
from tests.support import to_pandas, create_df


def make_labeled_df(spark, vectors, labels):
    rows = [
        (i, label, list(vector))
        for i, (vector, label) in enumerate(zip(vectors, labels))
    ]
    df = create_df(spark, rows, "id int, label int, vector array<double>")
    materialized_df = materialize(df.repartition(2), "examples")
    return materialized_df.select(
        "id", "label", array_to_vector("vector").alias("features")
    )


def scores(model, df):
    return to_pandas(Scorer().transform(model.transform(df)), "id").score.to_numpy()


def make_synthetic_data(seed, num_rows):
    """Generate four features (two informative, one noise, one constant) and ~20% positive labels."""
    rng = np.random.default_rng(seed)
    vectors = np.column_stack([rng.normal(size=(num_rows, 3)), np.ones(num_rows)])
    margin = (
        2.5 * vectors[:, 0] - 1.5 * vectors[:, 1] - 2.8 + rng.logistic(size=num_rows)
    )
    return vectors, (margin > 0).astype(int)


TRAIN = make_synthetic_data(7, 600)
HELD_OUT = make_synthetic_data(8, 300)


@pytest.fixture(scope="module")
def train(spark):
    return make_labeled_df(spark, *TRAIN)


@pytest.fixture(scope="module")
def held_out(spark):
    return make_labeled_df(spark, *HELD_OUT)


@pytest.mark.parametrize(
    "classifier",
    [
        BoostedTrees(6, max_depth=3, min_leaf=5, min_gain=0.2, positive_weight=3),
        BoostedTrees(6, max_depth=3, feature_share=1.0, class_weight="balanced"),
        RandomForest(20, max_depth=5),
        NeuralNetwork((4,), max_iterations=15),
    ],
    ids=lambda classifier: type(classifier).__name__,
)
def test_classifier_learns_synthetic_signal(train, held_out, classifier):
    assert pairwise_auc(HELD_OUT[1], scores(classifier.fit(train), held_out)) > 0.85


def test_classifier_presets_use_full_training_budget():
    space = search_space("boosted_trees")
    boosted = [
        CLASSIFIERS["boosted_trees"],
        CLASSIFIERS["balanced_boosted_trees"].classifier,
    ]
    boosted += [space.build(**params) for params in space.draw(5, seed=42)]
    assert {
        estimator.trees for estimator in (*boosted, CLASSIFIERS["random_forest"])
    } == {100}
    assert CLASSIFIERS["neural_network"].max_iterations == 200
    assert CLASSIFIERS["adaboost"].stumps == 50
    assert CLASSIFIERS["logistic"].tolerance <= 1e-6


def test_min_leaf_uses_weight_instead_of_row_count(spark):
    imbalanced_df = make_labeled_df(
        spark, [[0.0]] * 200 + [[1.0]] * 3, [0] * 200 + [1] * 3
    )
    unweighted, weighted = (
        BoostedTrees(1, min_leaf=3, positive_weight=weight).fit(imbalanced_df)
        for weight in (1, 10)
    )
    assert [len(model.trees()[0].left) for model in (unweighted, weighted)] == [1, 3]


def rows_by_node(tree, cuts, vectors):
    """Return a mask of the rows reaching each node, using raw feature values rather than bins."""
    masks = {0: np.ones(len(vectors), bool)}
    for node, left in enumerate(tree.left):
        if left != node:
            feature = tree.feature[node]
            right_mask = (
                vectors[:, feature] >= cuts[feature][tree.first_right[node] - 1]
            )
            masks[left], masks[left + 1] = (
                masks[node] & ~right_mask,
                masks[node] & right_mask,
            )
    return masks


@pytest.mark.parametrize("cells_per_pass", [1 << 20, 300])
def test_boosted_leaf_values_match_sequential_newton_steps(
    train, monkeypatch, cells_per_pass
):
    monkeypatch.setattr(boosting, "_TREES_PER_TABLE", 2)
    monkeypatch.setattr(boosting, "_CELLS_PER_PASS", cells_per_pass)
    model = BoostedTrees(5, learning_rate=0.3, max_depth=3, positive_weight=2).fit(
        train
    )
    (vectors, labels), margins = TRAIN, np.zeros(600)
    for tree in model.trees():
        probs = 1 / (1 + np.exp(-margins))
        gradient = (1 + labels) * (probs - labels)
        hessian = (1 + labels) * probs * (1 - probs)
        for node, mask in rows_by_node(
            tree, model.getOrDefault("cuts"), vectors
        ).items():
            if tree.left[node] == node:
                margins[mask] -= 0.3 * gradient[mask].sum() / (hessian[mask].sum() + 1)
    np.testing.assert_allclose(
        scores(model, train), 1 / (1 + np.exp(-margins)), atol=1e-6
    )
    assert [tree.depth for tree in model.trees()] == [3] * 5


def test_boosted_tree_selects_best_splits_meeting_min_gain(train):
    model = BoostedTrees(
        1, max_depth=20, min_leaf=2, min_gain=1.5, feature_share=1.0
    ).fit(train)
    (vectors, labels), (tree,), cuts = TRAIN, model.trees(), model.getOrDefault("cuts")

    def compute_gain(mask, left_mask):
        child_masks = (mask & left_mask, mask & ~left_mask)
        gains = [
            (0.5 - labels[m]).sum() ** 2 / (m.sum() / 2 + 2)
            for m in (*child_masks, mask)
        ]
        return (
            gains[0] + gains[1] - gains[2] if min(map(sum, child_masks)) / 4 >= 2 else 0
        )

    masks = rows_by_node(tree, cuts, vectors)
    for node, mask in masks.items():
        best_gain = max(
            compute_gain(mask, values < cut)
            for values, edges in zip(vectors.T, cuts)
            for cut in edges
        )
        if tree.left[node] == node:
            assert best_gain < 1.5
        else:
            assert (
                1.5
                <= compute_gain(mask, masks[tree.left[node]])
                == pytest.approx(best_gain)
            )
    assert tree.depth > 1


def test_boosting_adds_one_pass_per_tree_and_is_deterministic(
    train, held_out, monkeypatch
):
    total_spy = mock.create_autospec(Passes.total, side_effect=Passes.total)
    monkeypatch.setattr(Passes, "total", total_spy)
    vectors_df = train.select("label", vector_to_array("features").alias("vector"))
    train_dfs = [
        prepare_training_rows(vectors_df.repartition(n), count_labels(train))
        for n in (1, 5)
    ]
    models = [BoostedTrees(4, max_depth=3).fit(df) for df in train_dfs]
    assert total_spy.call_count == 2 * (4 + 3 - 1)
    np.testing.assert_array_equal(*(scores(model, held_out) for model in models))


def test_tree_aggregation_merges_partial_sums(spark):
    passes = Passes(spark.range(1, 6, numPartitions=7), tasks=7, fan_in=2)
    assert passes.total(
        lambda id, scale: np.array([1.0, id * scale]), scale=2
    ).tolist() == [5, 30]


def test_logistic_regression_handles_separable_and_collinear_data(spark):
    df = make_labeled_df(
        spark, [[x, 2 * x, 0.0] for x in (-300.0, -1.0, 1.0, 2.0)], [0, 0, 1, 1]
    )
    np.testing.assert_allclose(
        scores(Logistic("none").fit(df), df), [0, 0, 1, 1], atol=1e-6
    )


def test_seeded_random_forest_is_independent_of_partitioning(train, held_out):
    vectors_df = train.select("label", vector_to_array("features").alias("vector"))
    train_dfs = [
        prepare_training_rows(vectors_df.repartition(n), count_labels(train))
        for n in (1, 5)
    ]
    first_scores, second_scores = (
        scores(RandomForest(5).fit(df), held_out) for df in train_dfs
    )
    np.testing.assert_array_equal(first_scores, second_scores)
    assert train_dfs[0].rdd.getNumPartitions() > 1


@pytest.mark.parametrize(
    ("penalty", "class_weight", "l1", "l2"),
    [
        ("none", "none", 0, 0),
        ("l2", "none", 0, 1),
        ("l1", "balanced", 1, 0),
        ("elasticnet", "balanced", 0.5, 0.5),
    ],
)
def test_logistic_regression_minimizes_objective(train, penalty, class_weight, l1, l2):
    vectors, labels = TRAIN
    weights = (
        len(labels) / (2 * np.bincount(labels))[labels]
        if class_weight == "balanced"
        else 1
    )
    estimator = Logistic(penalty, class_weight)
    model = estimator.fit(train)
    beta = model.coefficients.toArray()
    margins = vectors @ beta + model.intercept

    residuals = weights * (1 / (1 + np.exp(-margins)) - labels)
    gradient = vectors.T @ residuals + l2 * beta + l1 * np.sign(beta)
    assert abs(residuals.sum()) < 0.01
    assert (np.abs(gradient) <= 0.01 + l1 * (beta == 0)).all()

    loss = (weights * (np.logaddexp(0, margins) - labels * margins)).sum()
    expected = loss + l1 * np.abs(beta).sum() + l2 * beta @ beta / 2
    assert estimator.objective(model, train) == pytest.approx(expected)


def test_naive_bayes_matches_posterior_including_outliers(spark, train):
    vectors, labels = TRAIN
    test_vectors = np.vstack([HELD_OUT[0], [1e6, 0, 0, 1]])
    log_joint = []
    for label in (0, 1):
        class_vectors = vectors[labels == label]
        variance = class_vectors.var(axis=0) + 1e-9 * vectors.var(axis=0).max()
        deviance = (
            np.log(variance)
            + (test_vectors - class_vectors.mean(axis=0)) ** 2 / variance
        ).sum(axis=1)
        log_joint.append(np.log(len(class_vectors)) - deviance / 2)
    actual = scores(
        GaussianNaiveBayes().fit(train),
        make_labeled_df(spark, test_vectors, [0] * len(test_vectors)),
    )
    np.testing.assert_allclose(
        actual, np.exp(log_joint[1] - np.logaddexp(*log_joint)), atol=1e-9
    )


@pytest.mark.parametrize("rate", [1.0, 0.5])
def test_adaboost_stump_weights_follow_weighted_errors(train, held_out, rate):
    model = AdaBoost(stumps=12, learning_rate=rate).fit(train)
    (vectors, labels), weights, votes = TRAIN, np.ones(600), []
    for feature, threshold, polarity, alpha in model.getOrDefault("stumps"):
        misclassified = ((vectors[:, feature] >= threshold) == polarity) != labels
        error = weights[misclassified].sum() / weights.sum()
        assert alpha == pytest.approx(rate * math.log((1 - error) / error))
        weights[misclassified] *= math.exp(alpha)
        votes.append((alpha, (HELD_OUT[0][:, feature] >= threshold) == polarity))

    actual = scores(model, held_out)
    expected = sum(alpha * is_positive for alpha, is_positive in votes) / sum(
        alpha for alpha, _ in votes
    )
    np.testing.assert_allclose(actual, expected)
    assert len(votes) == 12 and pairwise_auc(HELD_OUT[1], actual) > 0.85


def test_adaboost_stops_early_on_perfect_or_uninformative_stump(spark):
    separable_df = make_labeled_df(spark, [[0.0], [1.0], [2.0], [3.0]], [1, 1, 1, 0])
    assert scores(AdaBoost().fit(separable_df), separable_df).tolist() == [1, 1, 1, 0]
    constant_df = make_labeled_df(spark, [[1.0]] * 4, [0, 1, 0, 1])
    assert scores(AdaBoost().fit(constant_df), constant_df).tolist() == [0.5] * 4


@pytest.mark.parametrize(
    ("weights", "metric", "norm"),
    [("uniform", "euclidean", 2), ("distance", "manhattan", 1)],
)
def test_knn_matches_brute_force(train, held_out, weights, metric, norm):
    distances = np.linalg.norm(HELD_OUT[0][:, None] - TRAIN[0], norm, axis=2)
    nearest = np.argsort(distances, axis=1)[:, :7]
    vote_weights = np.take_along_axis(distances, nearest, axis=1) ** (
        -1.0 if weights == "distance" else 0.0
    )
    actual = scores(NeighbourVote(7, weights, metric, exact=True).fit(train), held_out)
    np.testing.assert_allclose(
        actual, np.average(TRAIN[1][nearest], axis=1, weights=vote_weights)
    )


def test_knn_gives_all_weight_to_zero_distance_neighbour(train):
    model = NeighbourVote(weights="distance").fit(train)
    np.testing.assert_array_equal(scores(model, train), TRAIN[1])


@pytest.mark.parametrize(
    ("build", "settings"),
    [
        (Logistic, {"penalty": "l3"}),
        (Logistic, {"class_weight": None}),
        (BoostedTrees, {"max_depth": 31}),
        (BoostedTrees, {"learning_rate": 0}),
        (RandomForest, {"trees": 1.5}),
        (NeighbourVote, {"metric": "cosine"}),
        (NeuralNetwork, {"hidden_layers": (0,)}),
        (AdaBoost, {"bins": 256}),
    ],
)
def test_validation_error_names_invalid_hyperparameter(build, settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        build(**settings)


def test_metrics_for_known_confusion_matrix(spark):
    matrices = [(406, 7558, 289, 12264), (0, 0, 0, 5)]
    counts_df = create_df(spark, matrices, "tp int, fp int, fn int, tn int")
    actual = to_pandas(with_label_metrics(counts_df)).to_numpy()[:, 4:]
    expected = [[0.617537, 0.050979, 0.584173, 0.093775, 0.601440], [1, 0, 0, 0, 0.5]]
    np.testing.assert_allclose(actual, expected, atol=1e-6)


@pytest.mark.parametrize("slice_rows", [50_000, 10])
def test_roc_auc_matches_pairwise_auc(spark, configure, slice_rows):
    configure({limits.SLICE_ROWS: slice_rows})
    tied_scores = (1 / (1 + np.exp(-TRAIN[0][:, 0]))).round(2)
    rows = [
        *(("many", label, score) for label, score in zip(TRAIN[1], tied_scores)),
        *(("few", *pair) for pair in zip([0, 0, 1, 1, 0], [0.1, 0.5, 0.5, 0.8, None])),
        ("one label", 1, 0.9),
    ]
    scored_df = create_df(spark, rows, "model string, label int, score double")
    metrics = to_pandas(
        rank_models(score_metrics(scored_df, ["model"], "label"), "roc_auc"), "model"
    )
    assert metrics.roc_auc["many"] == pytest.approx(pairwise_auc(TRAIN[1], tied_scores))
    assert metrics.loc["few", ["roc_auc", "tp", "fp", "fn", "tn"]].tolist() == [
        0.875,
        1,
        0,
        1,
        2,
    ]
    assert (
        math.isnan(metrics.roc_auc["one label"])
        and metrics.model_rank["one label"] == 3
    )


@pytest.mark.parametrize("slice_rows", [50_000, 10])
def test_average_precision_and_log_loss_match_brute_force(spark, configure, slice_rows):
    configure({limits.SLICE_ROWS: slice_rows})
    labels = TRAIN[1]
    tied_scores = (1 / (1 + np.exp(2 - 2 * TRAIN[0][:, 0]))).round(2)
    model_scores = {
        "tied": tied_scores,
        "constant": np.full(600, 0.4),
        "certain": (tied_scores < 0.5) * 1.0,
    }
    rows = [
        (name, *pair)
        for name, values in model_scores.items()
        for pair in zip(labels, values)
    ]
    rows.append(("negative", 0, 0.99))
    scored_df = create_df(spark, rows, "model string, label int, score double")
    metrics = to_pandas(
        rank_models(score_metrics(scored_df, ["model"], "label"), "log_loss"), "model"
    )
    for name, values in model_scores.items():
        assert metrics.average_precision[name] == pytest.approx(
            average_precision(labels, values)
        )
        assert metrics.log_loss[name] == pytest.approx(log_loss(labels, values))
    assert math.isnan(metrics.average_precision["negative"])
    assert metrics.model_rank[["tied", "constant", "negative", "certain"]].tolist() == [
        1,
        2,
        3,
        4,
    ]


def test_recall_thresholds_group_tied_scores(spark):
    rows = zip([1, 0, 1, 1, 1, 0], [0.9, 0.95, 0.6, 0.6, 0.2, 0.1])
    scored_df = create_df(spark, rows, "label int, score double")
    actual = recall_thresholds(scored_df, "label", [25, 26, 75, 100])
    assert actual == {
        25: (0.9, 1, 4),
        26: (0.6, 3, 4),
        75: (0.6, 3, 4),
        100: (0.2, 4, 4),
    }


def test_cumulative_gains_follow_score_ranking(spark):
    rows = zip(range(7), [1, 0, 1, 0, 0, 0, 1], [0.9, 0.8, 0.8, 0.8, 0.3, 0.2, 0.1])
    scored_df = create_df(spark, rows, "id int, label int, score double")
    expected = [
        [3, 2, 0.8, 2 / 3, 14 / 9],
        [2, 0, 0.3, 2 / 3, 14 / 15],
        [2, 1, 0.1, 1, 1],
    ]
    np.testing.assert_allclose(
        to_pandas(cumulative_gains(scored_df, "id", "label", 3), "band"), expected
    )


def test_rank_models_breaks_ties_by_name(spark):
    metrics_df = create_df(
        spark, zip("bca", [0.7, 0.9, 0.7]), "model string, f1 double"
    )
    ranked = (
        rank_models(metrics_df, "f1").select(F.concat("model", "model_rank")).collect()
    )
    assert [row[0] for row in ranked] == ["c1", "a2", "b3"]
