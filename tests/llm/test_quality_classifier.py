"""Tests for the quadratic discriminant classifier's formula and training. All texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from loantape.llm.mixing import MixConfig, mix_documents
from loantape.llm.quality_classifier import (
    Moments,
    QualityModel,
    score_documents,
    with_scores,
)
from loantape.llm.text_statistics import statistics
from tests.builders import make_df
from tests.llm.samples import EDGE_CASE_DOCS, documents, make_prose, make_spam


def compute_moments(features):
    return Moments(len(features), features.sum(axis=0), features.T @ features)


def compute_features(*texts):
    return np.array([statistics((text or "").encode()) for text in texts])


def test_text_statistics_match_hand_computed_values():
    # Nine words totaling 21 bytes, on two lines. Ratios are smoothed by adding 10 words or 50 bytes
    # to the denominator.
    actual = statistics("Go, go go é 42.\n\ngo go é $!#".encode())
    assert actual._asdict() == pytest.approx(
        {
            "words": np.log(10),
            "word_length": np.log(1 + 71 / 19),
            "capitals": np.sqrt(1 / 71),
            "digits": np.sqrt(2 / 71),
            "symbols": np.sqrt(3 / 71),
            "pauses": np.sqrt(2 / 71),
            "repeated_words": np.sqrt(4 / 19),
            "doubled_words": np.sqrt(2 / 19),
            "repeated_phrases": np.sqrt(1 / 19),
            "unfinished_lines": np.sqrt(1 / 12),
        }
    )


def test_probabilities_follow_bayes_rule_with_covariance_shrinkage():
    rng = np.random.default_rng(1)
    negatives, positives, points = (
        rng.normal(n / 99, n / 40, (n, 4)) for n in (30, 70, 50)
    )
    pooled_cov = 0.3 * np.cov(negatives.T, bias=True) + 0.7 * np.cov(
        positives.T, bias=True
    )

    def unnormalized_posterior(sample):
        blended_cov = 0.6 * np.cov(sample.T, bias=True) + 0.4 * pooled_cov
        covariance = 0.8 * blended_cov + 0.2 * np.trace(blended_cov) / 4 * np.eye(4)
        centered = points - sample.mean(axis=0)
        sq_distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        return (
            (len(sample) + 1)
            * np.exp(-sq_distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    model = QualityModel.from_moments(
        {False: compute_moments(negatives), True: compute_moments(positives)}, 0.4, 0.2
    )
    expected = unnormalized_posterior(positives) / (
        unnormalized_posterior(positives) + unnormalized_posterior(negatives)
    )
    assert model.chances(points) == pytest.approx(expected, abs=1e-5)


def test_fits_one_row_per_class_and_falls_back_to_prior_when_class_is_missing():
    positives = compute_features(make_prose(1))
    negatives = compute_features(make_spam(2))
    unseen = compute_features(make_prose(3), make_spam(4))
    model = QualityModel.from_moments(
        {True: compute_moments(positives), False: compute_moments(negatives)}
    )
    assert model.chances(unseen).round().tolist() == [1, 0]
    assert QualityModel.from_moments({True: compute_moments(positives)}).chances(
        unseen
    ) == pytest.approx(2 / 3)
    assert QualityModel.from_moments({}).chances(unseen).tolist() == [0.5, 0.5]


def test_scores_every_row_and_trains_only_on_valid_labels(spark):
    prose_texts = [make_prose(n) for n in range(20)]
    spam_texts = [make_spam(n) for n in range(20, 30)]
    rows = [*EDGE_CASE_DOCS, *enumerate(prose_texts + spam_texts, start=100)]
    labels = [(100 + n, int(n < 20)) for n in range(30)]
    ignored_labels = [(100, 1), (1, None), (2, 7), (3, 0), (3, 1), (None, 0), (999, 0)]
    labels_df = make_df(spark, "doc_id bigint, quality int", labels + ignored_labels)
    scores = score_documents(documents(spark, rows), labels_df).collect()
    class_moments = {
        True: compute_moments(compute_features(*prose_texts)),
        False: compute_moments(compute_features(*spam_texts)),
    }
    expected = QualityModel.from_moments(class_moments).chances(
        compute_features(*(text for _, text in rows))
    )
    for doc_id in {doc_id for doc_id, _ in rows}:
        expected_scores = sorted(
            score for row, score in zip(rows, expected) if row[0] == doc_id
        )
        assert sorted(r.score for r in scores if r.doc_id == doc_id) == pytest.approx(
            expected_scores
        )
    assert all(0 <= row.score <= 1 for row in scores)


def test_score_weighted_mix_selects_high_quality_documents_first(spark):
    rows = [(n, make_spam(n) if n % 2 else make_prose(n), "web") for n in range(100)]
    labels_df = make_df(
        spark, "doc_id bigint, quality int", [(n, 1 - n % 2) for n in range(30)]
    )
    scored_df = with_scores(documents(spark, rows), labels_df)
    assert scored_df.count() == len(rows) and scored_df.columns.count("score") == 1
    mixed = mix_documents(
        scored_df, MixConfig(F.lit(1), F.col("score"), scale=0.4)
    ).collect()
    assert [row.doc_id % 2 for row in mixed] == [0] * 40
