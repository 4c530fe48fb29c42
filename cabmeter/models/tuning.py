"""Hyperparameter tuning for the elastic-net penalty."""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession

from cabmeter.models.linear import ModelSpec, Penalty
from cabmeter.models.training import build_trainer
from cabmeter.sources.tables import create_local_dataframe

# Hyperparameter grid for the fare model, and the number of cross-validation folds.
ALPHAS = (0.1, 0.2, 0.3, 0.4, 0.5)
REG_PARAMS = (0.01, 0.02, 0.03, 0.04, 0.05)
NUM_FOLDS = 5

PENALTY_GRID = tuple(
    Penalty(alpha, reg_param) for alpha in ALPHAS for reg_param in REG_PARAMS
)


@dataclass(frozen=True)
class CrossValidationResult:
    """Mean validation RMSE per penalty and for a baseline that predicts the mean.

    Scores are None if there are fewer than two non-empty folds.
    """

    rmse: dict[Penalty, float | None]
    baseline_rmse: float | None
    rows: int

    @property
    def best(self) -> Penalty:
        """The penalty with the lowest RMSE. Ties are broken by lowest ``alpha``, then lowest ``reg_param``."""
        return min(self.rmse, key=lambda penalty: (self.rmse[penalty] or 0, penalty))

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = (
            (
                penalty.alpha,
                penalty.reg_param,
                rmse,
                self.baseline_rmse,
                self.rows,
                penalty == self.best,
            )
            for penalty, rmse in self.rmse.items()
        )
        metrics_schema = (
            "cv_rmse double, baseline_rmse double, sample_rows bigint, is_best boolean"
        )
        return create_local_dataframe(
            spark, rows, f"alpha double, reg_param double, {metrics_schema}"
        )


def cross_validate(
    df: DataFrame, spec: ModelSpec, fold: Column, grid: Sequence[Penalty] = PENALTY_GRID
) -> CrossValidationResult:
    """Evaluate each penalty on each fold, with labels, scales and weights learned from the other folds."""
    trainer = build_trainer(df, spec, fold)
    scores, row_count = [], 0
    for validation_fold in trainer.parts:
        models = trainer.fit_each(
            grid, [part for part in trainer.parts if part != validation_fold]
        )
        errors = [
            trainer.errors(model, [validation_fold])
            for model in (models[0].baseline(), *models)
        ]
        scores.append([metrics.rmse for metrics in errors])
        row_count += errors[0].rows
    if len(scores) < 2:
        return CrossValidationResult(dict.fromkeys(grid), None, row_count)
    baseline_rmse, *mean_rmses = map(fmean, zip(*scores))
    return CrossValidationResult(dict(zip(grid, mean_rmses)), baseline_rmse, row_count)


def compute_regularization_path(
    df: DataFrame, spec: ModelSpec, grid: Sequence[Penalty] = PENALTY_GRID
) -> DataFrame:
    """Fit every penalty on the full dataset and report its objective, RMSE and number of nonzero weights."""
    trainer = build_trainer(df, spec)
    rows = []
    for model in trainer.fit_each(grid, trainer.parts):
        errors = trainer.errors(model, trainer.parts)
        objective = model.objective(errors.mse) if errors.rows else None
        num_nonzero = sum(weight != 0 for weight in model.weights.values())
        penalty = model.penalty
        rows.append(
            (
                penalty.alpha,
                penalty.reg_param,
                objective,
                errors.rmse,
                len(model.weights),
                num_nonzero,
            )
        )
    metrics_schema = "objective double, rmse double, features int, nonzero_weights int"
    return create_local_dataframe(
        df.sparkSession, rows, f"alpha double, reg_param double, {metrics_schema}"
    )
