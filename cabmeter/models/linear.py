"""Linear model types, prediction and error metrics."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, sqrt, var_pop

from cabmeter.operators.encoding import join_by_label
from cabmeter.sources.tables import create_local_dataframe


@dataclass(frozen=True)
class ModelSpec:
    """A model's target and feature columns. Only categorical features may be null in the training data."""

    target: str
    numbers: tuple[str, ...]
    categories: tuple[str, ...] = ()


class Term(NamedTuple):
    """A model term: a numeric feature (with an empty label) or one level of a categorical feature."""

    feature: str
    label: str = ""


@dataclass(frozen=True, order=True)
class Penalty:
    """An elastic-net penalty on standardised weights, with L1 ratio ``alpha`` and strength ``reg_param``."""

    alpha: float = 0.0
    reg_param: float = 0.0

    def __post_init__(self) -> None:
        if not (0 <= self.alpha <= 1 and 0 <= self.reg_param < math.inf):
            raise ValueError(
                f"alpha must lie in [0, 1] and reg_param must not be negative: {self}"
            )

    @property
    def lasso(self) -> float:
        """The L1 penalty strength."""
        return self.reg_param * self.alpha

    @property
    def ridge(self) -> float:
        """The L2 penalty strength."""
        return self.reg_param * (1 - self.alpha)


NO_PENALTY = Penalty()


@dataclass(frozen=True)
class ErrorMetrics:
    """A model's mean squared error on a dataset, and the target variance. Both are None if the dataset is empty."""

    rows: int = 0
    mse: float | None = None
    target_variance: float | None = None

    @property
    def rmse(self) -> float | None:
        return None if self.mse is None else math.sqrt(self.mse)

    @property
    def r2(self) -> float | None:
        return 1 - self.mse / self.target_variance if self.target_variance else None

    def as_dict(self) -> dict[str, float | None]:
        return {"rows": self.rows, "mse": self.mse, "rmse": self.rmse, "r2": self.r2}


@dataclass(frozen=True)
class FitSummary:
    """A model's training summary. ``is_unique`` is false if other weights would fit equally well."""

    train_rows: int
    target_mean: float
    target_scale: float
    iterations: int
    converged: bool
    is_unique: bool


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model: an intercept and one weight per term, on the original feature scale.

    The terms fully define the feature encoding, so the model applies directly to unencoded rows. ``scales`` holds
    each term's population standard deviation in the training data.
    """

    spec: ModelSpec
    penalty: Penalty
    intercept: float
    weights: Mapping[Term, float]
    scales: Mapping[Term, float]
    fit: FitSummary

    def weight(self, feature: str) -> float:
        """Return the weight of a numeric feature."""
        return self.weights[Term(feature)]

    def numeric_part(self) -> Column:
        """Return the intercept plus the weighted numeric features (the full prediction if none are categorical)."""
        intercept = lit(self.intercept if self.fit.train_rows else None).cast("double")
        return sum(
            (col(name) * self.weight(name) for name in self.spec.numbers), intercept
        )

    def transform(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column to a batch or streaming DataFrame.

        Null or unseen categories contribute zero. The prediction is null if any numeric feature is null or
        the model was fitted on an empty dataset.
        """
        input_cols = df.columns
        prediction = self.numeric_part()
        for name in self.spec.categories:
            weights = [
                (term.label, weight)
                for term, weight in self.weights.items()
                if term.feature == name
            ]
            lookup_df = create_local_dataframe(
                df.sparkSession, weights, f"label string, {name}_weight double"
            )
            df = join_by_label(df, name, lookup_df, len(weights))
            prediction += coalesce(f"{name}_weight", lit(0.0))
        return df.select(*input_cols, prediction.alias(output_col))

    def baseline(self) -> Self:
        """Return a baseline model that always predicts the mean training target."""
        return replace(
            self,
            intercept=self.fit.target_mean,
            weights=dict.fromkeys(self.weights, 0.0),
        )

    def objective(self, train_mse: float) -> float:
        """Return the training objective: half the mean squared error plus the penalty."""
        scaled_weights = [
            abs(weight) * self.scales[term] for term, weight in self.weights.items()
        ]
        l2_term = sum(weight**2 for weight in scaled_weights) / (
            2 * (self.fit.target_scale or 1)
        )
        return (
            train_mse / 2
            + self.penalty.lasso * sum(scaled_weights)
            + self.penalty.ridge * l2_term
        )


def error_aggregates(target_col: str, prediction_col: str) -> dict[str, Column]:
    """Return aggregate expressions for ``mse``, ``rmse`` and ``mae``, keyed by metric name."""
    residual = col(target_col) - col(prediction_col)
    mse = avg(residual * residual)
    metrics = {"mse": mse, "rmse": sqrt(mse), "mae": avg(F.abs(residual))}
    return {name: metric.alias(name) for name, metric in metrics.items()}


def compute_error_metrics(
    df: DataFrame, target_col: str, prediction_col: str = "prediction"
) -> ErrorMetrics:
    """Compute error metrics from a DataFrame with target and prediction columns."""
    return ErrorMetrics(
        *df.agg(
            count("*"),
            error_aggregates(target_col, prediction_col)["mse"],
            var_pop(target_col),
        ).first()
    )
