"""Document quality scoring with hierarchical empirical Bayes.

Hosts vary around the corpus mean quality, paths around their host mean, and documents around their path mean. The
three variance components are estimated from the classifier scores of all documents. They control the shrinkage: a
sparse path shrinks toward its host, and a sparse host toward the corpus. Each document gets a leave-one-out prior
from the *other* documents of its site, which is then updated with the document's own likelihood ratio.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    exp,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    try_parse_url,
    when,
)

from cabmeter.functions.numbers import clamp
from cabmeter.llm.quality.classifier import SLICE_BYTES, TextClassifier
from cabmeter.llm.support.selection import with_row_key, exclude_documents
from cabmeter.llm.support.workers import map_texts
from cabmeter.operators.joins import broadcast_if_small
from cabmeter.sources.scratch import materialize

THRESHOLD = 0.5

# Clamp the site prior so that strong evidence from the text can always override it.
_PRIOR_LIMITS = (0.1, 0.99)
_MIN_VARIANCE = 1e-9


def extract_host_and_path(source: Column, section: Column) -> tuple[Column, Column]:
    """Return the host and path columns for a document.

    For a URL source, these are the host without ``www.`` and the top-level directory. Any other source is used as
    the host, with ``section`` (such as the language edition) as the path.
    """
    host = regexp_replace(lower(try_parse_url(source, lit("HOST"))), r"^www\.", "")
    top_level_dir = regexp_extract(try_parse_url(source, lit("PATH")), "^/([^/]*)/", 1)
    return coalesce(host, source), when(host.isNull(), section).otherwise(top_level_dir)


@dataclass(frozen=True)
class VarianceComponents:
    """The mean quality and its variance between hosts, between the paths of a host, and within a path."""

    mean: float
    hosts: float
    paths: float
    documents: float


def score_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Column,
    path: Column,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return one row per document with the probability that it is good at each level of the model.

    ``text_quality`` is the classifier score alone. ``host_quality`` is the host's posterior mean. ``path_quality`` is
    the path's leave-one-out posterior mean. ``quality`` combines that with the text score, and ``kept`` flags whether
    it meets the threshold. A null host or path is treated as an empty string. A blank text has quality 0, is never
    kept and does not contribute to its site's statistics.
    """
    site_cols = [
        coalesce(col.cast("string"), lit("")).alias(name)
        for name, col in (("host", host), ("path", path))
    ]
    score_schema = "evidence double, blank boolean"
    texts = docs.select("doc_id", *site_cols, "text")
    scored = materialize(
        map_texts(texts, classifier.weigh, score_schema, SLICE_BYTES), "evidence"
    )
    scored = scored.withColumn(
        "text_quality", _compute_posterior(lit(classifier.good_share))
    )

    score = F.col("text_quality")
    non_blank = (~F.col("blank")).cast("int")
    aggs = [
        F.sum(non_blank).cast("double").alias("n"),
        F.sum(score).alias("total"),
        F.sum(score * score).alias("squares"),
    ]
    path_stats = materialize(scored.groupBy("host", "path").agg(*aggs), "paths")
    priors = materialize(
        _add_path_priors(
            path_stats, estimate_variance_components(path_stats.filter("n > 0"))
        ),
        "path-priors",
    )

    strength = F.col("strength")
    path_quality = (strength * F.col("prior") + F.col("total") - score) / (
        strength + F.col("n") - non_blank
    )
    quality = _compute_posterior(clamp(path_quality, *_PRIOR_LIMITS))
    return scored.join(broadcast_if_small(priors), ["host", "path"]).select(
        "doc_id",
        "host",
        "path",
        "text_quality",
        "host_quality",
        path_quality.alias("path_quality"),
        quality.alias("quality"),
        (~F.col("blank") & (F.round(quality, 9) >= threshold)).alias("kept"),
    )


def keep_good_documents(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Column,
    path: Column,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Filter to the documents that ``score_quality`` marks as kept, preserving all columns."""
    return exclude_documents(
        docs,
        score_quality(with_row_key(docs), classifier, host, path, threshold).filter(
            "NOT kept"
        ),
    )


def _compute_posterior(prior: Column) -> Column:
    """Update a prior probability with the row's log-likelihood ratio using Bayes' rule."""
    return when(F.col("blank"), 0.0).otherwise(
        prior / (prior + (1 - prior) * exp(-F.col("evidence")))
    )


def estimate_variance_components(path_stats: DataFrame) -> VarianceComponents:
    """Estimate the variance components from per-path counts and sums by nested ANOVA (method of moments)."""
    n, total = F.col("n"), F.col("total")
    host_stats = path_stats.groupBy("host").agg(
        *(F.sum(name).alias(name) for name in ("n", "total", "squares")),
        count("*").alias("paths"),
        F.sum(total * total / n).alias("by_path"),
        F.sum(n * n).alias("path_pairs"),
    )
    sums = host_stats.agg(
        *(F.sum(name).alias(name) for name in host_stats.columns[1:]),
        count("*").alias("hosts"),
        F.sum(total * total / n).alias("by_host"),
        F.sum(n * n).alias("host_pairs"),
        F.sum(F.col("path_pairs") / n).alias("path_size"),
    ).first()
    if not sums.hosts:
        return VarianceComponents(0.5, _MIN_VARIANCE, _MIN_VARIANCE, _MIN_VARIANCE)

    def estimate_variance(sum_of_squares: float, divisor: float) -> float:
        return max(sum_of_squares / divisor if divisor > 0.5 else 0, _MIN_VARIANCE)

    mean = sums.total / sums.n
    if sums.n == sums.paths:
        # With one document per path, path and document variance are confounded, so attribute it all to documents.
        correction_term, num_groups = (
            (sums.by_host, sums.hosts)
            if sums.n > sums.hosts
            else (sums.total * mean, 1)
        )
        doc_var = estimate_variance(sums.squares - correction_term, sums.n - num_groups)
    else:
        doc_var = estimate_variance(sums.squares - sums.by_path, sums.n - sums.paths)
    path_var = estimate_variance(
        sums.by_path - sums.by_host - (sums.paths - sums.hosts) * doc_var,
        sums.n - sums.path_size,
    )
    explained = (sums.hosts - 1) * doc_var + (
        sums.path_size - sums.path_pairs / sums.n
    ) * path_var
    host_var = estimate_variance(
        sums.by_host - sums.total * mean - explained, sums.n - sums.host_pairs / sums.n
    )
    return VarianceComponents(mean, host_var, path_var, doc_var)


def _add_path_priors(path_stats: DataFrame, variances: VarianceComponents) -> DataFrame:
    """Add the host posterior, each path's ``prior`` from its host's other paths, and its pseudo-count ``strength``."""
    scaled_var = F.col("n") * variances.paths + variances.documents
    precision = F.col("n") / scaled_var
    weighted_residual = (F.col("total") - F.col("n") * variances.mean) / scaled_var
    host_stats = path_stats.groupBy("host").agg(
        F.sum(precision).alias("precision"), F.sum(weighted_residual).alias("pull")
    )
    host_posterior_var = 1 / (
        1 / variances.hosts + greatest(F.col("precision") - precision, lit(0.0))
    )
    return path_stats.join(host_stats, "host").select(
        "host",
        "path",
        "n",
        "total",
        (
            variances.mean + F.col("pull") / (1 / variances.hosts + F.col("precision"))
        ).alias("host_quality"),
        (
            variances.mean + (F.col("pull") - weighted_residual) * host_posterior_var
        ).alias("prior"),
        greatest(
            variances.documents / (variances.paths + host_posterior_var), lit(1.0)
        ).alias("strength"),
    )
