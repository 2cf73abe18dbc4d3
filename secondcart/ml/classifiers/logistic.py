"""Logistic regression using the proximal Newton method (Lee, Sun and Saunders, 2014).

With a few dozen features, one pass over the data can aggregate the full Hessian. The solver then
converges in about ten passes under any penalty, whereas a quasi-Newton method can need hundreds.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secondcart.ml.classifiers.common import (
    CLASS_WEIGHTS,
    probability_vector,
    validate_setting,
    validate_positive_ints,
    validate_choice,
    build_sum_sql,
)
from secondcart.ml.examples import TrainingExamples
from secondcart.ml.kernels.logistic import loss_and_derivatives
from secondcart.ml.passes import Passes
from secondcart.ml.stages import Stage, declare_param

# L1 fraction of each penalty; the remainder is L2 (half the squared coefficients).
_L1_RATIOS = {"none": 0.0, "l1": 1.0, "l2": 0.0, "elasticnet": 0.5}

# Keeps a step finite when features are constant or collinear. It does not change the optimum.
_DAMPING = 1e-10
_MAX_SIGN_SEARCHES = 100


class LogisticModel(Model, Stage):
    """Scores a row as the sigmoid of a weighted sum of its features."""

    terms = declare_param("terms", "each feature's coefficient, and then the intercept")

    @property
    def coefficients(self) -> DenseVector:
        """The change in log odds per unit of each feature."""
        return DenseVector(self.getOrDefault(self.terms)[:-1])

    @property
    def intercept(self) -> float:
        """The log odds when all features are zero."""
        return self.getOrDefault(self.terms)[-1]

    def with_log_odds(self, dataset: DataFrame, output_col: str) -> DataFrame:
        """Add the positive-class log odds as ``output_col``."""
        *coefs, intercept = self.getOrDefault(self.terms)
        products = [f"_x[{i}] * {coef!r}D" for i, coef in enumerate(coefs)]
        unpacked = dataset.withColumn("_x", vector_to_array("features"))
        return unpacked.withColumn(
            output_col, F.expr(build_sum_sql(products)) + intercept
        ).drop("_x")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        probability = probability_vector(1 / (1 + F.exp(-F.col("_odds"))))
        scored = self.with_log_odds(dataset, "_odds")
        return scored.withColumn("probability", probability).drop("_odds")


@dataclass(frozen=True)
class Logistic:
    """Logistic regression with an intercept and no internal feature standardisation.

    Minimises the weighted sum of log losses plus ``strength`` times the penalty on the
    coefficients. The intercept is not penalised. Training stops when a step's predicted decrease
    in mean loss falls below ``tolerance`` squared.
    """

    penalty: str = "l2"
    class_weight: str = "none"
    strength: float = 1.0
    max_iterations: int = 1_000
    tolerance: float = 1e-6

    def __post_init__(self):
        validate_choice(self, "penalty", _L1_RATIOS)
        validate_choice(self, "class_weight", CLASS_WEIGHTS)
        validate_setting(self, "strength", self.strength >= 0, "at least 0")
        validate_setting(self, "tolerance", self.tolerance > 0, "above 0")
        validate_positive_ints(self, "max_iterations")

    def fit(self, dataset: DataFrame) -> LogisticModel:
        return self.fit_examples(TrainingExamples.of(dataset))

    def fit_examples(self, examples: TrainingExamples) -> LogisticModel:
        """Like :meth:`fit`, but the examples' cached blocks can be reused across fits."""
        weights = examples.label_weights(self.class_weight)
        min_decrease = self.tolerance**2 * np.dot(weights, examples.counts)
        with examples.passes() as passes:
            return LogisticModel(
                terms=self._minimise(passes, weights, min_decrease).tolist()
            )

    def objective(self, model: LogisticModel, dataset: DataFrame) -> float:
        """Evaluate the objective that :meth:`fit` minimises at the model's coefficients."""
        weights = TrainingExamples.of(dataset).label_weights(self.class_weight)
        weight = F.when(F.col("label") == 1, weights[1]).otherwise(weights[0])
        loss_expr = F.sum(weight * _softplus(F.col("_odds") * (1 - 2 * F.col("label"))))
        loss = model.with_log_odds(dataset, "_odds").agg(loss_expr).first()[0]
        return loss + self._penalty_at(np.array(model.getOrDefault(model.terms)))

    def _penalties(self, num_terms: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the L1 and L2 regularisation weights for each term."""
        strength = np.append(
            np.full(num_terms - 1, self.strength * (self.penalty != "none")), 0.0
        )
        return strength * _L1_RATIOS[self.penalty], strength * (
            1 - _L1_RATIOS[self.penalty]
        )

    def _penalty_at(self, coefs: np.ndarray) -> float:
        l1, l2 = self._penalties(len(coefs))
        return float(l1 @ np.abs(coefs) + l2 @ coefs**2 / 2)

    def _minimise(
        self, passes: Passes, weights: Sequence[float], min_decrease: float
    ) -> np.ndarray:
        def evaluate(coefs: np.ndarray | None) -> tuple[float, np.ndarray, np.ndarray]:
            sums = passes.total(
                loss_and_derivatives, label_weights=weights, point=coefs
            )
            num_terms = math.isqrt(len(sums))
            return (
                sums[0],
                sums[1 : num_terms + 1],
                sums[num_terms + 1 :].reshape(num_terms, num_terms),
            )

        loss, gradient, hessian = evaluate(None)
        coefs, step_size = np.zeros(len(gradient)), 1.0
        l1, l2 = self._penalties(len(coefs))
        for _ in range(self.max_iterations):
            reg_gradient = gradient + l2 * coefs
            reg_hessian = hessian + np.diag(
                l2 + _DAMPING * (hessian.diagonal() + _DAMPING)
            )
            solution = _minimise_l1_quadratic(
                reg_hessian, reg_hessian @ coefs - reg_gradient, l1, coefs
            )
            trial = (
                solution if step_size == 1 else coefs + step_size * (solution - coefs)
            )
            if (
                reg_gradient @ (coefs - trial) + l1 @ (np.abs(coefs) - np.abs(trial))
                <= min_decrease
            ):
                break
            trial_result = evaluate(trial)
            if trial_result[0] + self._penalty_at(trial) < loss + self._penalty_at(
                coefs
            ):
                coefs, step_size, (loss, gradient, hessian) = trial, 1.0, trial_result
            else:
                step_size /= 4
        return coefs


def _softplus(value: Column) -> Column:
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))


def _minimise_l1_quadratic(
    hessian: np.ndarray, linear_term: np.ndarray, l1: np.ndarray, x0: np.ndarray
) -> np.ndarray:
    """Return the ``x`` that minimises ``x @ hessian @ x / 2 - linear_term @ x + l1 @ abs(x)``.

    A coordinate descent sweep proposes signs; fixing them reduces the problem to a linear system.
    """
    x, signs = x0.copy(), None
    for _ in range(_MAX_SIGN_SEARCHES):
        for i, row in enumerate(hessian):
            partial_residual = linear_term[i] - row @ x + row[i] * x[i]
            x[i] = (
                np.sign(partial_residual)
                * max(abs(partial_residual) - l1[i], 0.0)
                / row[i]
            )
        if np.array_equal(np.sign(x * l1), signs):
            break
        x = _minimise_with_fixed_signs(hessian, linear_term, l1, x)
        signs = np.sign(x * l1)
    return x + 0.0


def _minimise_with_fixed_signs(
    hessian: np.ndarray, linear_term: np.ndarray, l1: np.ndarray, x: np.ndarray
) -> np.ndarray:
    """Minimise from ``x``, dropping penalised coordinates that reach zero from the active set."""
    while True:
        active = (x != 0) | (l1 == 0)
        solution = np.zeros(len(x))
        rhs = linear_term - l1 * np.sign(x)
        solution[active] = np.linalg.solve(hessian[np.ix_(active, active)], rhs[active])
        sign_changes = np.flatnonzero((l1 > 0) & (solution * x < 0))
        if not len(sign_changes):
            return solution
        step_sizes = x[sign_changes] / (x - solution)[sign_changes]
        x = x + step_sizes.min() * (solution - x)
        x[sign_changes[step_sizes.argmin()]] = 0.0
