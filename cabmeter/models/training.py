"""Model training and evaluation on any combination of a dataset's parts, such as folds, splits or months."""

from collections.abc import Collection, Hashable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from cabmeter.models.linear import (
    NO_PENALTY,
    ErrorMetrics,
    LinearModel,
    ModelSpec,
    Penalty,
)
from cabmeter.models.moments import Moments, compute_moments, numeric_terms
from cabmeter.models.solvers import solve

Parts = Collection[Hashable]


class Trainer:
    """Fits and evaluates models on selected parts of a dataset, using moments computed in a single scan."""

    def __init__(self, spec: ModelSpec, moments: Mapping[Hashable, Moments]):
        self.spec = spec
        self.parts = sorted(moments)
        self._moments = moments

    def _moments_of(self, parts: Parts) -> Moments:
        selected_moments = (self._moments[part] for part in self.parts if part in parts)
        return sum(selected_moments, Moments.empty(numeric_terms(self.spec)))

    def fit_each(self, penalties: Sequence[Penalty], parts: Parts) -> list[LinearModel]:
        """Fit one model per penalty. Weights, labels and scales are learned only from the given parts."""
        return solve(self.spec, self._moments_of(parts), penalties)

    def fit(self, parts: Parts, penalty: Penalty = NO_PENALTY) -> LinearModel:
        """Fit a model with a single penalty."""
        return self.fit_each([penalty], parts)[0]

    def errors(self, model: LinearModel, parts: Parts) -> ErrorMetrics:
        """Compute a model's error metrics on the union of the given parts."""
        return self._moments_of(parts).errors(model)


def build_trainer(
    df: DataFrame, spec: ModelSpec, part: Column | None = None
) -> Trainer:
    """Build a trainer in one scan. ``part`` is the grouping key and must be non-null and low-cardinality."""
    return Trainer(
        spec,
        compute_moments(df.withColumn("part", lit(0) if part is None else part), spec),
    )


def fit_model(
    df: DataFrame, spec: ModelSpec, penalty: Penalty = NO_PENALTY
) -> LinearModel:
    """Fit one model on the full dataset."""
    trainer = build_trainer(df, spec)
    return trainer.fit(trainer.parts, penalty)
