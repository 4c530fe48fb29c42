"""Spark aggregations that compute the sufficient statistics for linear models.

A least-squares or elastic-net fit depends on its rows only through their count, means and cross products.
One aggregation computes these for every part of the data (fold, split or month), and the results can be merged.
The rows are scanned once regardless of how many models are fitted or evaluated, and the data collected to the
driver scales with the number of distinct label pairs, not the number of rows.
"""

from collections.abc import Hashable, Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from cabmeter.models.linear import ErrorMetrics, LinearModel, ModelSpec, Term
from cabmeter.models.pair_counts import NO_PAIRS, PairCounts

# A variance below this fraction of the squared mean is floating-point noise on a constant column.
_NOISE_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Moments:
    """Row count, means and cross products, with columns ordered as category labels, numeric features, target.

    ``scatter`` holds the centred cross products of every column with the numeric features and the target. Those
    between labels are derived from the sparse co-occurrence counts in ``pairs``, avoiding a dense label matrix.
    """

    terms: tuple[Term, ...]
    count: int
    mean: np.ndarray
    scatter: np.ndarray
    pairs: PairCounts = NO_PAIRS

    @classmethod
    def empty(cls, terms: Sequence[Term]) -> Self:
        size = len(terms) + 1
        return cls(tuple(terms), 0, np.zeros(size), np.zeros((size, size)))

    @classmethod
    def from_sums(
        cls,
        terms: Sequence[Term],
        count: int,
        sums: np.ndarray,
        products: np.ndarray,
        pairs: PairCounts = NO_PAIRS,
    ) -> Self:
        scatter = products - np.outer(sums, sums[-products.shape[1] :]) / count
        return cls(tuple(terms), count, sums / count, scatter, pairs)

    @property
    def labels(self) -> int:
        """The number of terms that are category labels."""
        return self.scatter.shape[0] - self.scatter.shape[1]

    def __add__(self, other: Self) -> Self:
        """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        if not (self.count and other.count):
            return self if self.count else other
        count = self.count + other.count
        delta = other.mean - self.mean
        correction = np.outer(delta, delta[self.labels :]) * (
            self.count * other.count / count
        )
        mean = self.mean + delta * (other.count / count)
        return Moments(
            self.terms,
            count,
            mean,
            self.scatter + other.scatter + correction,
            self.pairs + other.pairs,
        )

    def deviations(self) -> np.ndarray:
        """Return the population standard deviations, exactly 0 for a constant column."""
        freqs = self.mean[: self.labels]
        variances = np.append(
            freqs * (1 - freqs),
            np.diag(self.scatter[self.labels :]) / max(self.count, 1),
        )
        return np.sqrt(
            np.where(variances > _NOISE_TOLERANCE * self.mean**2, variances, 0)
        )

    def covariance_times(self, vectors: np.ndarray) -> np.ndarray:
        """Multiply the full covariance matrix by ``vectors`` without materialising the matrix."""
        freqs = self.mean[: self.labels]
        label_vectors = vectors[: self.labels]
        n = max(self.count, 1)
        label_products = (
            self.pairs.times(label_vectors)
            + self.scatter[: self.labels] @ vectors[self.labels :]
        ) / n
        label_products += freqs[:, None] * (label_vectors - freqs @ label_vectors)
        return np.concatenate([label_products, self.scatter.T @ vectors / n])

    def errors(self, model: LinearModel) -> ErrorMetrics:
        """Compute a model's error metrics from these moments. Terms missing from the model get zero weight."""
        if not self.count:
            return ErrorMetrics()
        residual_weights = np.array(
            [*(-model.weights.get(term, 0.0) for term in self.terms), 1.0]
        )
        variance = max(
            residual_weights @ self.covariance_times(residual_weights[:, None])[:, 0],
            0.0,
        )
        bias = residual_weights @ self.mean - model.intercept
        return ErrorMetrics(
            self.count, float(variance + bias**2), float(self.deviations()[-1] ** 2)
        )


def numeric_terms(spec: ModelSpec) -> list[Term]:
    """Return the terms for a model's numeric features."""
    return [Term(name) for name in spec.numbers]


def _value_expressions(spec: ModelSpec) -> list[str]:
    return [f"double(`{name}`)" for name in (*spec.numbers, spec.target)]


def _array_of(expressions: Iterable[str]) -> Column:
    return expr(f"array({', '.join(expressions)})")


def _build_symmetric_matrix(upper_triangle: Sequence[float], size: int) -> np.ndarray:
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def moments_from_covariances(spec: ModelSpec) -> list[Column]:
    """Build batch or streaming aggregates for a model with no categorical features. See ``from_covariances``."""
    values = _value_expressions(spec)
    covariances = (
        f"covar_pop({first}, {second})"
        for first, second in combinations_with_replacement(values, 2)
    )
    return [
        F.count("*").alias("rows"),
        _array_of(f"avg({value})" for value in values).alias("means"),
        _array_of(covariances).alias("covariances"),
    ]


def from_covariances(spec: ModelSpec, row: Row) -> Moments:
    """Convert a row aggregated with ``moments_from_covariances`` to ``Moments``."""
    if not row.rows:
        return Moments.empty(numeric_terms(spec))
    scatter = _build_symmetric_matrix(row.covariances, len(row.means)) * row.rows
    return Moments(tuple(numeric_terms(spec)), row.rows, np.array(row.means), scatter)


def _summand_expressions(spec: ModelSpec) -> list[str]:
    values = _value_expressions(spec)
    return [
        *values,
        *(
            f"{first} * {second}"
            for first, second in combinations_with_replacement(values, 2)
        ),
    ]


def sum_aggregates(spec: ModelSpec, copies: str = "1") -> list[Column]:
    """Build aggregates that sum the numeric columns and their cross products.

    ``copies`` may name a column of row weights. See ``from_sums``.
    """
    sums = _array_of(
        f"sum({summand} * {copies})" for summand in _summand_expressions(spec)
    )
    return [F.sum(expr(copies)).alias("rows"), sums.alias("sums")]


def from_sums(spec: ModelSpec, row: Row) -> Moments:
    """Convert a row aggregated with ``sum_aggregates`` to ``Moments``."""
    size = len(spec.numbers) + 1
    sums = np.array(row.sums[:size])
    products = _build_symmetric_matrix(row.sums[size:], size)
    return Moments.from_sums(numeric_terms(spec), row.rows, sums, products)


def compute_moments(df: DataFrame, spec: ModelSpec) -> dict[Hashable, Moments]:
    """Compute the moments for each value of the ``part`` column in one scan. All results share the same terms."""
    if not spec.categories:
        part_stats = df.groupBy("part").agg(*moments_from_covariances(spec)).collect()
        return {row.part: from_covariances(spec, row) for row in part_stats}
    pair_stats = _aggregate_label_pairs(df, spec).toArrow()
    terms: list[Term] = []
    for name in sorted(spec.categories):
        labels = pair_stats[name].drop_null().unique().sort()
        indices = pc.add(pc.index_in(pair_stats[name], labels), len(terms)).fill_null(
            -1
        )
        pair_stats = pair_stats.set_column(
            pair_stats.column_names.index(name), name, indices
        )
        terms += (Term(name, label) for label in labels.to_pylist())
    sorted_stats = pair_stats.sort_by(
        [(name, "ascending") for name in ("pairing", *spec.categories)]
    )
    return {
        part.as_py(): _assemble_moments(
            spec, terms, sorted_stats.filter(pc.equal(sorted_stats["part"], part))
        )
        for part in pair_stats["part"].unique()
    }


def _category_pairs(spec: ModelSpec) -> list[tuple[str, ...]]:
    """Return all pairs of categorical columns, those with the last column first. A single column gives a 1-tuple."""
    return list(combinations(reversed(spec.categories), 2)) or [spec.categories]


def _pair_index_for_sums(spec: ModelSpec, category: str) -> int:
    """Return the index of the column pair that holds a category's numeric sums. Other pairs only need counts."""
    return next(
        index for index, names in enumerate(_category_pairs(spec)) if category in names
    )


def _aggregate_label_pairs(df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Count rows per part, column pair and label pair, adding numeric ``sums`` and ``products`` where needed.

    Partial aggregation runs before the shuffle, so skewed location keys add no extra cost.
    """
    types = dict(df.dtypes)
    category_pairs = _category_pairs(spec)
    num_numeric = len(spec.numbers) + 1
    stack_args = ", ".join(
        f"{index}, "
        + ", ".join(
            name if name in names else f"CAST(NULL AS {types[name]})"
            for name in spec.categories
        )
        for index, names in enumerate(category_pairs)
    )
    keys = f"stack({len(category_pairs)}, {stack_args}) AS (pairing, {', '.join(spec.categories)})"
    needs_sums = f"pairing IN ({', '.join(str(_pair_index_for_sums(spec, name)) for name in spec.categories)})"

    def sum_if(condition: str, summands: list[str]) -> Column:
        return when(
            expr(condition),
            _array_of(f"sum(if({condition}, {summand}, NULL))" for summand in summands),
        )

    grouped = df.selectExpr("part", keys, *spec.numbers, spec.target).groupBy(
        "part", "pairing", *spec.categories
    )
    return grouped.agg(
        F.count("*").alias("rows"),
        sum_if(needs_sums, _summand_expressions(spec)[:num_numeric]).alias("sums"),
        sum_if("pairing = 0", _summand_expressions(spec)[num_numeric:]).alias(
            "products"
        ),
    ).withColumns({name: col(name).cast("string") for name in spec.categories})


def _assemble_moments(
    spec: ModelSpec, labels: Sequence[Term], pair_stats: pa.Table
) -> Moments:
    """Build one part's moments from its label-pair aggregates, where labels are encoded as indices and null as -1."""
    num_numeric = len(spec.numbers) + 1
    by_pair = [
        pair_stats.filter(pc.equal(pair_stats["pairing"], index))
        for index in range(len(_category_pairs(spec)))
    ]

    def to_matrix(table: pa.Table, name: str) -> np.ndarray:
        return pc.list_flatten(table[name]).to_numpy().reshape(len(table), -1)

    sums = np.zeros(len(labels) + num_numeric)
    products = np.zeros((len(labels) + num_numeric, num_numeric))
    for name in spec.categories:
        stats = by_pair[_pair_index_for_sums(spec, name)]
        indices = stats[name].to_numpy()
        np.add.at(sums, indices[indices >= 0], stats["rows"].to_numpy()[indices >= 0])
        np.add.at(
            products, indices[indices >= 0], to_matrix(stats, "sums")[indices >= 0]
        )
    # Every row belongs to exactly one group per column pair, so summing over one pair gives the totals.
    sums[-num_numeric:] = to_matrix(by_pair[0], "sums").sum(axis=0)
    products[-num_numeric:] = _build_symmetric_matrix(
        to_matrix(by_pair[0], "products").sum(axis=0), num_numeric
    )

    pairs = NO_PAIRS
    for stats, names in zip(by_pair, combinations(reversed(spec.categories), 2)):
        entries = np.array([stats[name].to_numpy() for name in (*names, "rows")])
        pairs += PairCounts(entries[:, (entries >= 0).all(axis=0)])
    count = pc.sum(by_pair[0]["rows"]).as_py()
    return Moments.from_sums(
        [*labels, *numeric_terms(spec)], count, sums, products, pairs
    )
