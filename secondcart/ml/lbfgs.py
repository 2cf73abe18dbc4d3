"""L-BFGS with a strong Wolfe line search (Nocedal and Wright 2006), using MLlib's constants."""

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_CORRECTIONS, _RECENT_LOSSES, _TRIALS = 10, 20, 10
_DECREASE = 1e-4
_CURVATURE = 0.9
_TOLERANCE = 1e-6


class _LineSearchTrial(NamedTuple):
    length: float
    loss: float
    slope: float
    gradient: np.ndarray


def minimise(objective: Objective, point: np.ndarray, max_iter: int) -> np.ndarray:
    """Minimise ``objective`` from ``point`` for ``max_iter`` steps or until the loss plateaus."""
    loss, gradient = objective(point)
    corrections = deque(maxlen=_CORRECTIONS)
    recent_losses = deque([np.inf], _RECENT_LOSSES)
    loss_tolerance = _TOLERANCE * abs(loss)
    iteration = 0
    search_failed = False
    while iteration < max_iter and np.linalg.norm(gradient) > max(
        _TOLERANCE * abs(loss), 1e-8
    ):
        direction = _search_direction(gradient, corrections)
        initial = _LineSearchTrial(0.0, loss, gradient @ direction, gradient)
        step_size = 1.0 if iteration else 1 / np.linalg.norm(direction)
        accepted = (
            _line_search(objective, point, direction, initial, step_size)
            if initial.slope < 0
            else None
        )
        if accepted is None:
            if search_failed:
                break
            search_failed = True
            corrections.clear()
            continue
        step = accepted.length * direction
        corrections.append((step, accepted.gradient - gradient))
        point = point + step
        loss = accepted.loss
        gradient = accepted.gradient
        iteration, search_failed = iteration + 1, False
        recent_losses.append(loss)
        if max(recent_losses) - loss <= loss_tolerance:
            break
    return point


def _search_direction(gradient: np.ndarray, corrections: Sequence[tuple]) -> np.ndarray:
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(corrections):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    if corrections:
        step, grad_diff = corrections[-1]
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(corrections, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def _line_search(
    objective: Objective,
    point: np.ndarray,
    direction: np.ndarray,
    initial: _LineSearchTrial,
    step_size: float,
) -> _LineSearchTrial | None:
    """Find a step along ``direction`` meeting the strong Wolfe conditions, or return ``None``."""

    def evaluate(step_size: float) -> _LineSearchTrial:
        loss, gradient = objective(point + step_size * direction)
        return _LineSearchTrial(step_size, loss, gradient @ direction, gradient)

    def violates_armijo(trial: _LineSearchTrial) -> bool:
        return not trial.loss <= initial.loss + _DECREASE * trial.length * initial.slope

    def satisfies_curvature(trial: _LineSearchTrial) -> bool:
        return abs(trial.slope) <= _CURVATURE * abs(initial.slope)

    def zoom(
        best: _LineSearchTrial, other: _LineSearchTrial
    ) -> _LineSearchTrial | None:
        for _ in range(_TRIALS):
            trial = evaluate(
                _cubic_minimum(*sorted((best, other), key=lambda end: end.length))
            )
            if violates_armijo(trial) or trial.loss >= best.loss:
                other = trial
            elif satisfies_curvature(trial):
                return trial
            else:
                has_overshot = trial.slope * (other.length - best.length) >= 0
                best, other = trial, best if has_overshot else other
        return None

    best = initial
    for attempt in range(_TRIALS):
        trial = evaluate(step_size)
        if not np.isfinite(trial.loss):
            step_size /= 2
        elif violates_armijo(trial) or (attempt and trial.loss >= best.loss):
            return zoom(best, trial)
        elif satisfies_curvature(trial):
            return trial
        elif trial.slope >= 0:
            return zoom(trial, best)
        else:
            best, step_size = trial, 1.5 * step_size
    return None


def _cubic_minimum(left: _LineSearchTrial, right: _LineSearchTrial) -> float:
    """Return the cubic interpolant's minimiser, clipped to the middle 80% of the interval."""
    width = right.length - left.length
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
    d2 = np.sqrt(max(d1**2 - left.slope * right.slope, 0.0))
    fraction = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return right.length - width * np.clip(fraction, 0.1, 0.9)
