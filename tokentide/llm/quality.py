"""Document quality scoring with hierarchical empirical Bayes.

A document's prior is the mean quality of the other texts under its path. The path mean is shrunk towards
the host mean, and the host mean towards the corpus mean, with smaller groups shrunk more. Shrinkage strength
is estimated from the variance between hosts and between paths. The text's likelihood ratio then updates the prior.
Sites are aggregated with sums and never collected, so a single site can hold any share of the corpus.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    map_values,
    when,
)

from tokentide.llm.classifier import QualityClassifier
from tokentide.llm.common import document_key, null_to_empty
from tokentide.operators.skew import lookup_join, materialize

SITE_KEY = ["host", "path"]

# Keeps probabilities away from 0 and 1, and serves as the lower bound for variances.
LOGIT_EPSILON = 1e-12


class HierarchicalPrior(NamedTuple):
    """The corpus mean quality and the host- and path-level shrinkage strengths, as pseudo-counts of texts."""

    mean: float
    host_shrinkage: float
    path_shrinkage: float


def score_quality(
    docs: DataFrame,
    classifier: QualityClassifier,
    host: Column | str,
    path: Column | str,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each document's posterior probability of being fault-free as `quality`, with a `kept` flag.

    `host` and `path` identify a document's origin, such as a URL's host and directory. The other output
    columns are `doc_id`, `text_hash`, the classifier's per-fault (`faults`) and fault-free (`text_quality`)
    probabilities, and the leave-one-out estimates `host_quality` and `path_quality`.

    Texts are scored in full; null and blank texts get quality 0. Null hosts and paths become empty strings.
    Duplicate texts and rows count once per path and get the same result. `threshold` is inclusive.
    Empty input returns no rows; other input columns are ignored.
    """
    scored = docs.select(
        document_key(),
        null_to_empty(host).alias("host"),
        null_to_empty(path).alias("path"),
        null_to_empty("text").rlike(r"\S").alias("has_text"),
        classifier.probabilities("text").alias("faults"),
    )
    no_fault_prob = aggregate(
        map_values("faults"), lit(1.0), lambda acc, fault_prob: acc * (1 - fault_prob)
    )
    scored = materialize(
        scored.withColumn("own", when(col("has_text"), no_fault_prob).otherwise(0.0)),
        "evidence",
    )
    distinct_texts = (
        scored.filter("has_text").select(*SITE_KEY, "key.text_hash", "own").distinct()
    )
    path_stats = materialize(aggregate_by_path(distinct_texts), "paths")
    host_stats = materialize(aggregate_by_host(path_stats), "hosts")
    prior = estimate_hierarchical_prior(host_stats)

    site_stats = lookup_join(
        path_stats, host_stats.select("host", "host_n", "host_total"), ["host"]
    )
    host_quality = _posterior_mean(
        "host_total", "host_n", lit(prior.mean), prior.host_shrinkage
    )
    path_quality = _posterior_mean("total", "n", host_quality, prior.path_shrinkage)
    log_odds = (
        _logit(path_quality) + _logit(col("own")) - _logit(lit(classifier.sound_share))
    )
    quality = when(col("has_text"), 1 / (1 + exp(-log_odds))).otherwise(0.0)
    return lookup_join(scored, site_stats, SITE_KEY, "left").select(
        "key.*",
        *SITE_KEY,
        "faults",
        col("own").alias("text_quality"),
        host_quality.alias("host_quality"),
        path_quality.alias("path_quality"),
        quality.alias("quality"),
        (quality >= threshold).alias("kept"),
    )


def _logit(probability: Column) -> Column:
    return log((probability + LOGIT_EPSILON) / (1 - probability + LOGIT_EPSILON))


def _posterior_mean(
    sum_col: str, count_col: str, prior: Column, shrinkage: float
) -> Column:
    """Return the leave-one-out posterior mean quality of a site's texts."""
    other_count = coalesce(count_col, lit(0)) - col("has_text").cast("int")
    other_sum = least(greatest(col(sum_col) - col("own"), lit(0.0)), other_count)
    return (other_sum + shrinkage * prior) / (other_count + shrinkage)


def aggregate_by_path(texts: DataFrame) -> DataFrame:
    """Compute the count, sum and sum of squares of the text quality scores (`own`) per host and path."""
    score = col("own")
    return texts.groupBy(*SITE_KEY).agg(
        count("*").alias("n"),
        F.sum(score).alias("total"),
        F.sum(score**2).alias("squares"),
    )


def aggregate_by_host(path_stats: DataFrame) -> DataFrame:
    """Roll up path statistics into the per-host statistics used by `estimate_hierarchical_prior`."""
    return path_stats.groupBy("host").agg(
        count("*").alias("n_paths"),
        F.sum("n").alias("host_n"),
        F.sum("total").alias("host_total"),
        F.sum("squares").alias("text_squares"),
        F.sum(col("total") ** 2 / col("n")).alias("path_squares"),
        F.sum(col("n") ** 2).alias("size_squares"),
    )


def estimate_hierarchical_prior(host_stats: DataFrame) -> HierarchicalPrior:
    """Estimate the prior from text, path and host variance components using nested ANOVA (Henderson, 1953).

    Each level's shrinkage is the text variance divided by that level's variance, with a minimum of 1.
    """
    totals = host_stats.selectExpr(
        "count(*) AS hosts",
        "sum(n_paths) AS paths",
        "sum(host_n) AS texts",
        "sum(host_total) AS total",
        "sum(text_squares - path_squares) AS within_paths",
        "sum(path_squares - pow(host_total, 2) / host_n) AS within_hosts",
        "sum(pow(host_total, 2) / host_n) - pow(sum(host_total), 2) / sum(host_n) AS between_hosts",
        "sum(size_squares / host_n) AS path_size_in_hosts",
        "sum(size_squares) / sum(host_n) AS path_size",
        "sum(pow(host_n, 2)) / sum(host_n) AS host_size",
    ).first()
    if not totals.hosts:
        return HierarchicalPrior(0.5, 1.0, 1.0)

    def estimate_variance(sum_squares: float, weight: float) -> float:
        return (
            max(sum_squares / weight, LOGIT_EPSILON) if weight > 0.5 else LOGIT_EPSILON
        )

    text_var = estimate_variance(totals.within_paths, totals.texts - totals.paths)
    path_var = estimate_variance(
        totals.within_hosts - (totals.paths - totals.hosts) * text_var,
        totals.texts - totals.path_size_in_hosts,
    )
    lower_level_contribution = (totals.hosts - 1) * text_var + (
        totals.path_size_in_hosts - totals.path_size
    ) * path_var
    host_var = estimate_variance(
        totals.between_hosts - lower_level_contribution, totals.texts - totals.host_size
    )
    return HierarchicalPrior(
        (totals.total + 1) / (totals.texts + 2),
        max(text_var / host_var, 1.0),
        max(text_var / path_var, 1.0),
    )
