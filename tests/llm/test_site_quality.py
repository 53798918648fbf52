"""Test held-out accuracy of quality scores, and that site-level pooling weights each site by its evidence."""

import math
import random
import re
from collections import Counter
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from scorebook.llm import queries, site_quality
from scorebook.llm.fluency import Fluency
from scorebook.llm.logistic import fit_logistic
from scorebook.operators.frames import create_small_df
from tests.llm.support import make_documents_df, make_numbered_rows, generate_prose
from tests.support.compare import read_table_rows

EVIDENCE_SCHEMA = "doc_id BIGINT, host STRING, path STRING, text_score DOUBLE"


def make_evidence_df(spark, records):
    rows = [
        {"doc_id": i, "host": host, "path": path, "text_score": score}
        for i, (host, path, score) in enumerate(records)
    ]
    return create_small_df(spark, rows, EVIDENCE_SCHEMA)


def generate_hierarchical_scores(n_hosts):
    rng = np.random.default_rng(4)
    for host, host_mean in enumerate(rng.normal(0.5, 0.1, n_hosts)):
        for path, path_mean in enumerate(
            rng.normal(host_mean, 0.06, rng.integers(1, 5))
        ):
            yield from (
                (str(host), str(path), score)
                for score in rng.normal(path_mean, 0.05, rng.integers(1, 9)).clip(0, 1)
            )


def estimate_priors_from_scores(scores_df):
    score = col("text_score")
    aggregates = [
        F.count("*").alias("n"),
        F.sum(score).alias("total"),
        F.sum(score * score).alias("squares"),
    ]
    return site_quality.estimate_priors(
        scores_df.groupBy("host", "path").agg(*aggregates)
    )


def test_held_out_accuracy(spark, sample_dir):
    scores = {
        row.doc_id: row for row in queries.document_quality(spark, sample_dir).collect()
    }
    assert len(scores) == len(read_table_rows(sample_dir, "documents"))
    labels = [
        row
        for row in read_table_rows(sample_dir, "labels")
        if scores[row["doc_id"]].held_out
    ]
    assert (
        np.mean([scores[row["doc_id"]].predicted == row["quality"] for row in labels])
        > 0.97
    )


def test_rejects_gibberish_with_prose_like_structure(spark, sample_dir):
    rng = random.Random(1)
    high_quality_ids = {
        row["doc_id"] for row in read_table_rows(sample_dir, "labels") if row["quality"]
    }

    def random_consonants(match):
        return "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=len(match[0])))

    original_rows = [
        row
        for row in read_table_rows(sample_dir, "documents")
        if row["doc_id"] in high_quality_ids
    ]
    gibberish_rows = [
        row | {"text": re.sub(r"\w{5,}", random_consonants, row["text"])}
        for row in original_rows
    ]
    docs_df, labels_df = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    classifier = site_quality.train_quality_classifier(docs_df, labels_df)
    scores_df = site_quality.score_quality(
        make_documents_df(spark, gibberish_rows), classifier, col("source"), col("lang")
    )
    assert np.mean([row.kept for row in scores_df.collect()]) < 0.02


def test_fluency_features_match_reference_trigram_and_word_counts(spark):
    train_texts = [generate_prose(1, 40)] * 3 + [generate_prose(2, 40)]
    eval_texts = [
        generate_prose(1, 40).upper(),
        generate_prose(2, 20),
        generate_prose(3, 20),
        "a",
        "",
        "42",
    ]
    model = Fluency.learn(make_documents_df(spark, make_numbered_rows(train_texts)))
    expected = []
    for pattern in (rb"(?s)(?=([a-z\x80-\xff]..))", rb"[a-z\x80-\xff]+"):
        terms = {
            text: re.findall(pattern, text.encode().lower() + b"  ")
            for text in train_texts + eval_texts
        }
        counts = Counter(term for text in train_texts for term in terms[text])
        mean_count = counts.total() / model.counts.shape[1]
        for feature_fn in (
            lambda count: math.log((mean_count + 1) / (count + 1)) / 4,
            lambda count: count <= 2,
        ):
            expected.append(
                [
                    fmean([feature_fn(counts[term]) for term in terms[text]] or [0])
                    for text in eval_texts
                ]
            )
    assert model.features(pa.array(eval_texts)) == pytest.approx(
        np.transpose(expected), abs=1e-5
    )


def test_logistic_regression_matches_reference_gradient_descent(spark):
    rng = random.Random(2)
    prior = [0.0, 1.5, math.log(0.8 / 0.2)]
    rows = [
        {
            "doc_id": i,
            "features": [rng.gauss(i % 2, 1), rng.random()],
            "label": i % 2 * 0.9,
        }
        for i in range(30)
    ]
    weights = prior
    for _ in range(3000):
        gradients = [
            2 * (weight - prior_weight) for weight, prior_weight in zip(weights, prior)
        ]
        for row in rows:
            inputs = [*row["features"], 1]
            error = (
                1
                / (1 + math.exp(-sum(weight * x for weight, x in zip(weights, inputs))))
                - row["label"]
            )
            gradients = [gradient + error * x for gradient, x in zip(gradients, inputs)]
        weights = [
            weight - gradient / 50 for weight, gradient in zip(weights, gradients)
        ]
    train_df = create_small_df(
        spark, rows, "doc_id BIGINT, features ARRAY<DOUBLE>, label DOUBLE"
    )
    model = fit_logistic(train_df, np.array(prior[:2]), base_rate=0.8, penalty=2)
    assert [*model.weights, model.intercept] == pytest.approx(weights, abs=1e-5)


def test_scores_all_edge_case_and_very_long_texts(spark, awkward_dir):
    scores = queries.document_quality(spark, awkward_dir).collect()
    assert len(scores) == len(read_table_rows(awkward_dir, "documents")) and all(
        0 <= row.score <= 1 for row in scores
    )


def test_unclosed_html_element_does_not_drop_page_text(spark):
    pages = [
        "<head><title>t</title></head><nav><a>menu</a></nav>kept<script>1<2",
        "<head><meta><body><nav><p>kept",
    ]
    texts = (
        spark.range(1)
        .select(*[queries.extract_page_text(lit(page)) for page in pages])
        .first()
    )
    assert [text.split() for text in texts] == [["kept"], ["kept"]]


def test_every_page_has_score_and_matching_host(spark, sample_dir):
    scores = queries.page_quality(spark, sample_dir).collect()
    urls = {
        row["page_id"]: row["url"].lower()
        for row in read_table_rows(sample_dir, "pages")
    }
    assert len(scores) == len(urls) and all(
        0 <= row.score <= 1 and row.host in urls[row.page_id] for row in scores
    )
    assert 0.5 < np.mean([row.kept for row in scores]) < 1


def test_estimate_priors_recovers_true_variances(spark):
    assert estimate_priors_from_scores(
        make_evidence_df(spark, generate_hierarchical_scores(900))
    ) == pytest.approx((0.5, 0.1**2, 0.06**2, 0.05**2), rel=0.15)


def test_posteriors_match_leave_one_out_gaussian_conditioning(spark):
    records = list(generate_hierarchical_scores(12))
    scores_df = make_evidence_df(spark, records)
    priors, (hosts, paths, values) = estimate_priors_from_scores(scores_df), map(
        np.array, zip(*records)
    )
    same_host = hosts[:, None] == hosts
    site_covariance = priors.hosts * same_host + priors.paths * (
        same_host & (paths[:, None] == paths)
    )
    for row in site_quality.pool_over_sites(scores_df).collect():
        others_mask = np.arange(len(values)) != row.doc_id
        covariance = site_covariance[
            np.ix_(others_mask, others_mask)
        ] + priors.documents * np.eye(others_mask.sum())
        weighted_residuals = np.linalg.solve(
            covariance, values[others_mask] - priors.mean
        )
        assert row.path_posterior == pytest.approx(
            priors.mean + site_covariance[row.doc_id, others_mask] @ weighted_residuals
        )
        host_effect = (
            priors.hosts * same_host[row.doc_id, others_mask] @ weighted_residuals
        )
        assert row.host_posterior == pytest.approx(priors.mean + host_effect)


def test_borderline_score_shifts_toward_site_mean_with_more_evidence(spark):
    borderline = [(host, None, 0.6) for host in ("spam", "little spam", "new", None)]
    site_history = [("spam", None, score) for score in (0.05, 0.3) * 30] + [
        ("little spam", None, 0.15)
    ]
    site_history += [(None, None, score) for score in (0.7, 1.0) * 60]
    pooled_df = site_quality.pool_over_sites(
        make_evidence_df(spark, borderline + site_history)
    )
    spam, little_spam, new, good = (
        row.score for row in pooled_df.orderBy("doc_id").take(4)
    )
    assert spam < little_spam < 0.5 < new < good and new == pytest.approx(0.6, abs=1e-3)


def test_parse_url_site_extracts_host_and_path(spark):
    urls = [
        "https://WWW.Example.org:80/news/2020/a?x=/y",
        "http://m.example.org/a.html",
        "not a url",
        None,
    ]
    site = site_quality.parse_url_site(col("url"))
    result_df = create_small_df(
        spark, [{"url": url} for url in urls], "url STRING"
    ).select(site["host"], site["path"])
    assert result_df.collect() == [
        ("example.org", "news"),
        ("m.example.org", ""),
        (None, None),
        (None, None),
    ]
