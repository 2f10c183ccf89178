import math
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from reelmart.llm import corpus, queries
from reelmart.llm.labels import resolve_binary_labels
from reelmart.llm.quality_classifier import (
    drop_low_quality,
    fit_discriminant,
    measure_documents,
    score_quality,
)
from reelmart.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from reelmart.session import overridden
from tests.llm.corpora import EDGE_CASE_ROWS, documents, junk, prose, read_corpus_rows
from tests.support import assert_same_rows, create_df, collect_rows

TEXTS = [
    (
        doc_id,
        (
            junk(doc_id // 3, 40 + doc_id % 90)
            if doc_id % 3 == 0
            else prose(doc_id, 40 + doc_id % 90)
        ),
    )
    for doc_id in range(100, 400)
]
LABELS = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(100, 300)]


def _fit_classifier(spark, labels, **shrinkage):
    features_df = measure_documents(documents(spark, TEXTS))
    return fit_discriminant(
        features_df, create_df(spark, "doc_id long, label int", labels), **shrinkage
    )


def test_text_statistics_match_hand_computed_values():
    *_, actual, empty_stats = compute_text_statistics(
        pa.array(["ends in go", "Go go, GO go go!\n#Éléphant 42", ""])
    )
    ratios = [4 / 23, 2 / 23, 1 / 23, 1 / 23, 1 / 23, 6 / 7, 0, 4 / 7, 3 / 7, 1 / 4]
    expected = [
        math.log(8),
        math.log(21 / 8),
        math.log(4.5),
        *(math.asin(math.sqrt(ratio)) for ratio in ratios),
    ]
    assert dict(zip(STATISTIC_NAMES, actual, strict=True)) == pytest.approx(
        dict(zip(STATISTIC_NAMES, expected, strict=True))
    )
    assert not empty_stats.any()


def test_scores_match_regularized_discriminant_formula(spark, as_if_large):
    rows = TEXTS + EDGE_CASE_ROWS
    features = compute_text_statistics(pa.array([text or "" for _, text in rows]))
    labels = np.array(LABELS)[:, 1]
    class_samples = [features[: len(labels)][labels == label] for label in (0, 1)]
    priors = [(len(samples) + 1) / (len(labels) + 2) for samples in class_samples]
    pooled_cov = sum(
        prior * np.cov(samples.T, bias=True)
        for prior, samples in zip(priors, class_samples)
    )
    log_probs = []
    for prior, samples in zip(priors, class_samples):
        blended_cov = 0.7 * np.cov(samples.T, bias=True) + 0.3 * pooled_cov
        covariance = 0.9 * blended_cov + np.diag(
            0.1 * features[: len(labels)].var(axis=0) + 1e-4
        )
        centered = features - samples.mean(axis=0)
        squared_distances = np.einsum(
            "ni,ij,nj->n", centered, np.linalg.inv(covariance), centered
        )
        log_probs.append(
            math.log(prior) - (squared_distances + np.linalg.slogdet(covariance)[1]) / 2
        )
    model = _fit_classifier(spark, LABELS, pooling=0.3, shrinkage=0.1)
    assert np.allclose(
        model.good.log_density(features) - model.poor.log_density(features),
        log_probs[1] - log_probs[0],
    )
    scores = [
        score
        for _, score in collect_rows(
            score_quality(measure_documents(documents(spark, rows)), model)
        )
    ]
    assert np.allclose(
        sorted(scores), sorted(np.exp(log_probs[1] - np.logaddexp(*log_probs)))
    )


def test_drops_unseen_low_quality_documents_and_preserves_columns(spark):
    input_df = documents(spark, TEXTS[len(LABELS) :])
    filtered_df = drop_low_quality(input_df, _fit_classifier(spark, LABELS))
    assert filtered_df.columns == input_df.columns
    assert_same_rows(
        filtered_df.select("doc_id"),
        [(doc_id,) for doc_id in range(300, 400) if doc_id % 3],
    )


@pytest.mark.parametrize(
    ("labels", "share"),
    [([], 1 / 2), ([(101, 1), (103, 1)], 3 / 4), ([(102, 0)], 1 / 3)],
)
def test_scores_fall_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, share
):
    scored_df = score_quality(
        measure_documents(documents(spark, EDGE_CASE_ROWS)),
        _fit_classifier(spark, labels),
    )
    assert [score for _, score in collect_rows(scored_df)] == pytest.approx(
        [share] * len(EDGE_CASE_ROWS)
    )


def test_resolves_duplicate_labels_by_majority_vote_and_ignores_invalid_labels(spark):
    labels = [
        (1, 1),
        (1, 1),
        (1, 0),
        (2, 1),
        (2, 0),
        (3, None),
        (3, 0),
        (4, 7),
        (None, 1),
    ]
    assert_same_rows(
        resolve_binary_labels(
            create_df(spark, "doc_id long, quality int", labels), "quality"
        ),
        [(1, 1), (3, 0)],
    )


def test_featurizing_only_labelled_documents_yields_same_model(
    spark, medium, monkeypatch
):
    expected = corpus.fit_quality_discriminant(
        measure_documents(corpus.read_documents(spark, medium)), medium
    )
    monkeypatch.setattr(
        corpus, "measure_documents", measure_spy := Mock(wraps=measure_documents)
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
        model = corpus.quality_model(spark, medium)
    labels_df = corpus.read_training_labels(
        spark, medium, "quality", corpus.QUALITY_HOLDOUT
    )
    assert_same_rows(
        measure_spy.call_args.args[0].select("doc_id"), labels_df.select("doc_id")
    )
    features = compute_text_statistics(pa.array([text for _, text in TEXTS]))
    assert np.allclose(
        model.good.log_density(features), expected.good.log_density(features)
    )
    assert np.allclose(
        model.poor.log_density(features), expected.poor.log_density(features)
    )


def test_quality_scores_predict_held_out_labels(spark, medium):
    quality_by_doc = dict(read_corpus_rows(medium, "labels", "doc_id", "quality"))
    scored_rows = queries.quality_scores(spark, medium).collect()
    held_out = [
        row for row in scored_rows if row.held_out and row.doc_id in quality_by_doc
    ]
    predictions_by_label = [
        [row.predicted for row in held_out if quality_by_doc[row.doc_id] == label]
        for label in (0, 1)
    ]
    assert (
        np.mean(predictions_by_label[0]) < 0.1
        and np.mean(predictions_by_label[1]) > 0.97
    )
