"""Brute-force reference implementations of linear models, fitted on a dense matrix of all rows."""

import numpy as np
import pandas as pd

from cabmeter.models.linear import ModelSpec, Penalty, Term


def _format_label(value) -> str:
    """Format a categorical value as a string. pandas casts integer IDs to float if the column contains a null."""
    return value if isinstance(value, str) else str(int(value))


def build_design_matrix(
    df: pd.DataFrame, spec: ModelSpec, train_df: pd.DataFrame | None = None
) -> dict[Term, np.ndarray]:
    """Build one column per term: numeric features plus a one-hot encoding of the categories seen in training."""
    reference_df = df if train_df is None else train_df
    columns = {Term(name): df[name] for name in spec.numbers}
    for name in spec.categories:
        columns |= {
            Term(name, _format_label(value)): df[name] == value
            for value in reference_df[name].dropna().unique()
        }
    return {term: values.to_numpy(float) for term, values in columns.items()}


def _add_intercept(columns: dict[Term, np.ndarray]) -> np.ndarray:
    matrix = np.column_stack(list(columns.values()))
    return np.column_stack([np.ones(len(matrix)), matrix])


def predict_least_squares(
    train_df: pd.DataFrame, spec: ModelSpec, test_df: pd.DataFrame | None = None
) -> np.ndarray:
    """Fit a least-squares model and return its predictions for ``test_df``, or for the training data if omitted."""
    matrix = _add_intercept(build_design_matrix(train_df, spec))
    weights = np.linalg.lstsq(
        matrix, train_df[spec.target].to_numpy(float), rcond=1e-9
    )[0]
    return (
        matrix
        if test_df is None
        else _add_intercept(build_design_matrix(test_df, spec, train_df))
    ) @ weights


def elastic_net(
    train_df: pd.DataFrame, spec: ModelSpec, penalty: Penalty
) -> dict[Term, float]:
    """Fit elastic-net weights: find their signs by coordinate descent, then solve a linear system on the active set."""
    columns = build_design_matrix(train_df, spec)
    target = train_df[spec.target].to_numpy(float)
    matrix = np.column_stack(list(columns.values()))
    standardised = (matrix - matrix.mean(axis=0)) / matrix.std(axis=0)
    l1 = penalty.reg_param * penalty.alpha
    l2 = penalty.reg_param * (1 - penalty.alpha) / target.std()
    hessian = standardised.T @ standardised / len(target) + l2 * np.eye(len(columns))
    target_cov = standardised.T @ target / len(target)
    weights = np.zeros(len(columns))
    for _ in range(2000):
        for j, row in enumerate(hessian):
            residual_cov = target_cov[j] - row @ weights + row[j] * weights[j]
            weights[j] = np.sign(residual_cov) * max(abs(residual_cov) - l1, 0) / row[j]
    active = weights != 0
    weights[active] = np.linalg.solve(
        hessian[np.ix_(active, active)],
        target_cov[active] - l1 * np.sign(weights[active]),
    )
    return dict(zip(columns, weights / matrix.std(axis=0)))


def objective(
    train_df: pd.DataFrame,
    spec: ModelSpec,
    penalty: Penalty,
    weights: dict[Term, float],
    intercept: float | None = None,
) -> float:
    """Return half the mean squared error plus the penalty, using the optimal intercept if none is given."""
    columns = build_design_matrix(train_df, spec)
    target = train_df[spec.target].to_numpy(float)
    residual = target - sum(weights[term] * values for term, values in columns.items())
    residual -= residual.mean() if intercept is None else intercept
    magnitudes = np.array(
        [abs(weights[term]) * values.std() for term, values in columns.items()]
    )
    penalty_term = penalty.alpha * magnitudes.sum() + (1 - penalty.alpha) * (
        magnitudes @ magnitudes
    ) / (2 * target.std())
    return np.mean(residual**2) / 2 + penalty.reg_param * penalty_term


def rmse(actual, predicted) -> float:
    """Return the root mean squared error."""
    return float(np.sqrt(np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2)))


def r2(actual, predicted) -> float:
    """Return the coefficient of determination (R-squared)."""
    return 1 - rmse(actual, predicted) ** 2 / np.var(np.asarray(actual))
