"""Solvers that compute model weights from moments. Their cost depends on the model size, not the row count.

The solvers are matrix-free: they multiply by the correlation matrix without materialising it, so they scale to
high-cardinality categorical features.
"""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from cabmeter.models.linear import (
    NO_PENALTY,
    FitSummary,
    LinearModel,
    ModelSpec,
    Penalty,
)
from cabmeter.models.moments import Moments

log = logging.getLogger(__name__)

MAX_ITERATIONS = 20_000

# Directions in which the standardised features have less variance than this are treated as collinear.
_COLLINEAR = 1e-10
# Stop iterating when no standardised weight changes by more than this fraction of the target's standard deviation.
_TOLERANCE = 1e-10
# Least squares stops when the relative residual of the normal equations falls to this value.
_RESIDUAL = 1e-13
_POWER_STEPS = 60

_MatVec = Callable[[np.ndarray], np.ndarray]


class _Solution(NamedTuple):
    weights: np.ndarray
    iterations: int
    converged: bool
    is_unique: bool


def solve(
    spec: ModelSpec, moments: Moments, penalties: Sequence[Penalty] = (NO_PENALTY,)
) -> list[LinearModel]:
    """Fit one model per penalty, minimising the same objective as Spark ML's ``LinearRegression``.

    Labels absent from the training data are omitted from the models, and constant features get zero weight.
    Non-convergence is recorded in the fit summary and logged as a warning.
    """
    stddevs = moments.deviations()
    scales = stddevs[:-1]
    target_scale = float(stddevs[-1])
    nonconstant = np.flatnonzero(scales)

    def covariance_matvec(indices: np.ndarray | int, values: np.ndarray) -> np.ndarray:
        vectors = np.zeros((len(stddevs), values.shape[-1]))
        vectors[indices] = values
        return (
            moments.covariance_times(vectors)[nonconstant] / scales[nonconstant, None]
        )

    def correlation_matvec(weights: np.ndarray) -> np.ndarray:
        return covariance_matvec(nonconstant, weights / scales[nonconstant, None])

    target_cov = covariance_matvec(-1, np.ones(1))
    penalised = [
        penalty
        for penalty in penalties
        if penalty.reg_param and target_scale and nonconstant.size
    ]
    solutions = dict(
        zip(
            penalised,
            _solve_elastic_net(correlation_matvec, target_cov, target_scale, penalised),
        )
    )
    term_indices = {
        term: index
        for index, term in enumerate(moments.terms)
        if term.feature in spec.numbers or moments.mean[index] > 0
    }

    def key_by_term(values: np.ndarray) -> dict:
        return dict(zip(term_indices, values[list(term_indices.values())].tolist()))

    models = []
    for penalty in penalties:
        solution = solutions.get(penalty) or _solve_least_squares(
            correlation_matvec, target_cov * bool(target_scale)
        )
        if not solution.converged:
            log.warning(
                "The fit with %s hasn't converged after %d iterations",
                penalty,
                solution.iterations,
            )
        weights = np.zeros(len(scales))
        weights[nonconstant] = solution.weights / scales[nonconstant]
        target_mean = float(moments.mean[-1])
        is_unique = solution.is_unique and len(nonconstant) == len(term_indices)
        fit = FitSummary(
            moments.count,
            target_mean,
            target_scale,
            solution.iterations,
            solution.converged,
            is_unique,
        )
        intercept = target_mean - float(weights @ moments.mean[:-1])
        models.append(
            LinearModel(
                spec, penalty, intercept, key_by_term(weights), key_by_term(scales), fit
            )
        )
    return models


def _random_direction(like: np.ndarray) -> np.ndarray:
    return np.random.default_rng(0).normal(size=like.shape)


def _solve_least_squares(
    correlation_matvec: _MatVec, target_cov: np.ndarray
) -> _Solution:
    """Return the minimum-norm solution, which treats an unseen label like an average one.

    The solution is unique if a random probe vector can be recovered from its product with the correlation matrix.
    """
    weights, iterations, converged = _conjugate_gradients(
        correlation_matvec, target_cov
    )
    probe = _random_direction(target_cov)
    recovered, _, _ = _conjugate_gradients(
        correlation_matvec, correlation_matvec(probe)
    )
    return _Solution(
        weights[:, 0],
        iterations,
        converged,
        np.allclose(recovered, probe, rtol=0, atol=1e-4),
    )


def _conjugate_gradients(
    matvec: _MatVec, wanted: np.ndarray
) -> tuple[np.ndarray, int, bool]:
    """Solve ``matvec(x) = wanted`` with the conjugate gradient method.

    Starting from zero keeps every step orthogonal to the null space, which yields the minimum-norm solution.
    """
    solution = np.zeros_like(wanted)
    residual = wanted
    direction = wanted
    for iterations in range(MAX_ITERATIONS):
        rss = np.vdot(residual, residual)
        product = matvec(direction)
        curvature = np.vdot(direction, product)
        if rss <= _RESIDUAL**2 * np.vdot(
            wanted, wanted
        ) or curvature <= _COLLINEAR * np.vdot(direction, direction):
            return solution, iterations, True
        solution = solution + rss / curvature * direction
        residual = residual - rss / curvature * product
        direction = residual + np.vdot(residual, residual) / rss * direction
    return solution, MAX_ITERATIONS, False


def _estimate_max_eigenvalue(matvec: _MatVec, direction: np.ndarray) -> float:
    """Estimate the largest eigenvalue by power iteration, adding a margin because it converges from below."""
    for _ in range(_POWER_STEPS):
        direction = matvec(direction / np.linalg.norm(direction))
    return 1.05 * float(np.linalg.norm(direction))


def _solve_elastic_net(
    correlation_matvec: _MatVec,
    target_cov: np.ndarray,
    target_scale: float,
    penalties: Sequence[Penalty],
) -> list[_Solution]:
    """Run accelerated proximal gradient descent with adaptive restarts (O'Donoghue and Candes, 2015).

    The solver is vectorised with one column per penalty, so a whole grid takes about as long as a single fit.
    """
    if not penalties:
        return []
    lasso = np.array([penalty.lasso for penalty in penalties])
    ridge = np.array([penalty.ridge for penalty in penalties]) / target_scale
    step = 1 / (
        _estimate_max_eigenvalue(correlation_matvec, _random_direction(target_cov))
        + ridge
    )
    weights = lookahead = np.zeros((len(target_cov), len(penalties)))
    momentum_steps = np.zeros(len(penalties))
    for iterations in range(1, MAX_ITERATIONS + 1):
        gradient_update = lookahead - step * (
            correlation_matvec(lookahead) + ridge * lookahead - target_cov
        )
        thresholded = np.sign(gradient_update) * np.maximum(
            np.abs(gradient_update) - step * lasso, 0
        )
        correction = thresholded - lookahead
        delta = thresholded - weights
        momentum_steps = np.where(
            (correction * delta).sum(axis=0) < 0, 0, momentum_steps + 1
        )
        weights, lookahead = thresholded, thresholded + delta * (
            momentum_steps / (momentum_steps + 3)
        )
        converged = np.abs(correction).max(axis=0) <= _TOLERANCE * target_scale
        if converged.all():
            break
    return [
        _Solution(
            weights[:, column],
            iterations,
            bool(converged[column]),
            is_unique=bool(ridge[column] > 0),
        )
        for column in range(len(penalties))
    ]
