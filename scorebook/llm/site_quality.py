"""Document quality scores that combine a text classifier with site-level priors, using hierarchical empirical Bayes.

A logistic classifier maps each document's text metrics and its word and character trigram fluency features to a
probability. These probabilities are modelled as varying around their path's mean, paths around their host's mean,
and hosts around the corpus mean. The three variance components are estimated from grouped sums over all documents,
and determine how far a sparse path is shrunk toward its host, and a sparse host toward the corpus. The path's
leave-one-out posterior then replaces the corpus-wide prior in the document's odds. If sites do not differ, the
between-site variances are zero and the score depends only on the text.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    exp,
    least,
    length,
    lit,
    log,
    log1p,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    try_parse_url,
    when,
    xxhash64,
)

from scorebook.functions.nested import let
from scorebook.llm import corpus, fluency, quality_rules
from scorebook.llm.batches import slice_batches
from scorebook.llm.logistic import LinearClassifier, fit_logistic
from scorebook.operators.frames import repartition_if_underparallelized
from scorebook.operators.keyed import join_salted
from scorebook.sources.tables import materialize_to_scratch, staged

_BASE_RATE = 0.8
_LOGIT_EPSILON = 1e-4
_N_FEATURES = 2 * len(quality_rules.RATIO_METRICS) + 1 + fluency.N_FEATURES
_CORRUPTION_INTERVAL = 4


class QualityClassifier(NamedTuple):
    """A word and character trigram fluency model of high-quality documents, and a linear model over all features."""

    familiar: fluency.Fluency
    linear: LinearClassifier


class Priors(NamedTuple):
    """The corpus mean probability, and the variances between hosts, between a host's paths, and within a path."""

    mean: float
    hosts: float
    paths: float
    documents: float


def parse_url_site(url: Column) -> Mapping[str, Column]:
    """Extract a URL's ``host`` (lowercased, without ``www.``) and first directory (``path``). Null if unparseable."""
    host = regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")
    return {
        "host": host,
        "path": regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1),
    }


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_train_rows: int = 20_000,
) -> QualityClassifier:
    """Train on at most ``max_train_rows`` labelled documents outside the held-out fold, ignoring null labels.

    Labels rarely cover gibberish that looks like prose, so corrupted copies of about a quarter of the positive
    examples are added as negatives. If rows share a ``doc_id``, the greatest text in code point order is used.
    """
    texts_df = corpus.texts(docs)
    labels_df = corpus.training_labels(labels, label_col).join(
        texts_df, "doc_id", "left_semi"
    )
    labelled_df = texts_df.join(
        broadcast(corpus.bounded_sample(labels_df, max_train_rows)), "doc_id"
    )
    with staged(
        labelled_df.groupBy("doc_id", "label").agg(F.max("text").alias("text")),
        "quality-sample",
    ) as sample_df:
        is_positive = col("label") > 0.5
        fluency_model = fluency.Fluency.learn(sample_df.filter(is_positive))

        def featurize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                to_corrupt = batch.filter(batch["is_garbled"])
                for rows, texts, label_scale in (
                    (batch, batch["text"], 1),
                    (to_corrupt, fluency.corrupt_texts(to_corrupt["text"]), 0),
                ):
                    features = pa.array(
                        list(_build_feature_matrix(rows, texts, fluency_model)),
                        pa.list_(pa.float64()),
                    )
                    targets = label_scale * rows["label"].to_numpy()
                    yield pa.record_batch(
                        {
                            "doc_id": rows["doc_id"],
                            "label": targets,
                            "features": features,
                        }
                    )

        is_corruptible = regexp_count("text", lit("[a-z]{4}")) * 20 > length("text")
        should_corrupt = (
            is_positive
            & (xxhash64("text") % _CORRUPTION_INTERVAL == 0)
            & is_corruptible
        )
        metrics_df = repartition_if_underparallelized(sample_df).select(
            "*", _text_metric_features(), should_corrupt.alias("is_garbled")
        )
        train_df = metrics_df.mapInArrow(
            featurize_batches, "doc_id long, label double, features array<double>"
        )
        return QualityClassifier(
            fluency_model,
            fit_logistic(train_df, np.zeros(_N_FEATURES), _BASE_RATE, penalty=0.1),
        )


def score_quality(
    docs: DataFrame, classifier: QualityClassifier, host: Column, path: Column
) -> DataFrame:
    """Score each row from its text and from the site identified by the ``host`` and ``path`` expressions.

    The output schema matches :func:`pool_over_sites`. A null or empty text provides no evidence of quality and
    gets the minimum ``text_score``.
    """
    texts_df = repartition_if_underparallelized(
        corpus.texts(
            docs, host.cast("string").alias("host"), path.cast("string").alias("path")
        )
    )
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        classifier.familiar.counts
    )
    linear_model = classifier.linear

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            scores = linear_model.probability(
                _build_feature_matrix(
                    batch, batch["text"], fluency.Fluency(broadcast_counts.value)
                )
            )
            scores *= np.asarray(batch["has_words"])
            yield batch.select(["doc_id", "host", "path"]).append_column(
                "text_score", pa.array(scores)
            )

    metrics_df = texts_df.select(
        "*",
        _text_metric_features(),
        col("text").rlike(corpus.WORD_PATTERN).alias("has_words"),
    )
    text_scores_df = metrics_df.mapInArrow(
        score_batches, "doc_id long, host string, path string, text_score double"
    )
    return pool_over_sites(materialize_to_scratch(text_scores_df, "text-scores"))


def pool_over_sites(text_scores_df: DataFrame) -> DataFrame:
    """Add ``score``, ``kept`` and posteriors to a materialized table of ``doc_id``, ``host``, ``path`` and ``text_score``.

    ``host_posterior`` and ``path_posterior`` are leave-one-out estimates, so a row's text is not counted twice.
    A null host or path forms its own group, and duplicate rows are counted separately.
    """
    score = col("text_score")
    aggregates = [
        count("*").cast("double").alias("n"),
        _sum(score).alias("total"),
        _sum(score * score).alias("squares"),
    ]
    path_stats_df = materialize_to_scratch(
        text_scores_df.groupBy("host", "path").agg(*aggregates), "path-sums"
    )
    priors = estimate_priors(path_stats_df)

    def precision(n: Column) -> Column:
        return n / (n * priors.paths + priors.documents)

    def weighted_sum(n: Column, total: Column) -> Column:
        return total / (n * priors.paths + priors.documents)

    n, total = col("n"), col("total")
    host_stats_df = path_stats_df.groupBy("host").agg(
        _sum(precision(n)).alias("precision"),
        _sum(weighted_sum(n, total)).alias("pull"),
    )
    site_stats_df = materialize_to_scratch(
        join_salted(path_stats_df, host_stats_df, ["host"]), "site-sums"
    )
    loo_precision = precision(n - 1)
    loo_weighted_sum = weighted_sum(n - 1, when(n > 1, total - score).otherwise(0.0))
    host_precision = col("precision") - precision(n) + loo_precision
    host_weighted_sum = col("pull") - weighted_sum(n, total) + loo_weighted_sum
    host_posterior = (priors.hosts * host_weighted_sum + priors.mean) / (
        priors.hosts * host_precision + 1
    )
    path_posterior = host_posterior + priors.paths * (
        loo_weighted_sum - loo_precision * host_posterior
    )
    pooled_score = _sigmoid(
        _logit(score) + _logit(path_posterior) - _logit(lit(priors.mean))
    )
    return join_salted(text_scores_df, site_stats_df, ["host", "path"]).select(
        "doc_id",
        pooled_score.alias("score"),
        (pooled_score >= 0.5).alias("kept"),
        "text_score",
        "host",
        "path",
        host_posterior.alias("host_posterior"),
        path_posterior.alias("path_posterior"),
    )


def estimate_priors(path_stats_df: DataFrame) -> Priors:
    """Compute moment estimates for an unbalanced nested design from each path's ``n``, ``total`` and ``squares``."""
    n, total = col("n"), col("total")
    path_terms = {
        "n": n,
        "total": total,
        "squares": col("squares"),
        "paths": lit(1),
        "n2": n * n,
    }
    path_terms["path_fit"] = total * total / n
    host_stats_df = path_stats_df.groupBy("host").agg(
        *[_sum(term).alias(name) for name, term in path_terms.items()]
    )
    host_terms = {name: col(name) for name in path_terms}
    host_terms |= {
        "hosts": lit(1),
        "host_fit": total * total / n,
        "host_n2": n * n,
        "nested_n": col("n2") / n,
    }
    sums = host_stats_df.agg(
        *[_sum(term).alias(name) for name, term in host_terms.items()]
    ).first()
    if not sums.n:
        return Priors(_BASE_RATE, 0.0, 0.0, 1.0)

    def estimate_variance(excess_sum_squares: float, coefficient: float) -> float:
        return max(excess_sum_squares, 0.0) / coefficient if coefficient > 1e-6 else 0.0

    mean = sums.total / sums.n
    # Add one pseudo-observation with the maximum possible variance to avoid overconfidence on tiny corpora.
    within_path = (max(sums.squares - sums.path_fit, 0.0) + 0.25) / (
        sums.n - sums.paths + 1
    )
    between_paths = estimate_variance(
        sums.path_fit - sums.host_fit - (sums.paths - sums.hosts) * within_path,
        sums.n - sums.nested_n,
    )
    explained = (sums.hosts - 1) * within_path + (
        sums.nested_n - sums.n2 / sums.n
    ) * between_paths
    between_hosts = estimate_variance(
        sums.host_fit - mean * sums.total - explained, sums.n - sums.host_n2 / sums.n
    )
    return Priors(mean, between_hosts, between_paths, within_path)


def _build_feature_matrix(
    batch: pa.RecordBatch, texts: pa.Array, fluency_model: fluency.Fluency
) -> np.ndarray:
    metrics = (
        batch["measures"]
        .flatten()
        .to_numpy()
        .reshape(len(batch), _N_FEATURES - fluency.N_FEATURES)
    )
    return np.hstack([metrics, fluency_model.features(texts)])


def _text_metric_features() -> Column:
    """Build a feature array of each ratio metric, both log-scaled and clipped, plus the log word count."""

    def scale_metrics(metrics: Column) -> Column:
        ratios = [metrics[name] for name in quality_rules.RATIO_METRICS]
        clipped = [least(5 * ratio, lit(1.0)) for ratio in ratios]
        return array(*map(log1p, ratios), *clipped, log1p(metrics["n_words"]) / 10)

    return let(
        quality_rules.evaluate_rules(col("text"), rules=()), scale_metrics
    ).alias("measures")


def _sum(term: Column) -> Column:
    """Sum using decimal arithmetic so that the result does not depend on row order."""
    return F.sum(term.cast("decimal(38,12)")).cast("double")


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _logit(probability: Column) -> Column:
    return log((probability + _LOGIT_EPSILON) / (1 - probability + _LOGIT_EPSILON))
