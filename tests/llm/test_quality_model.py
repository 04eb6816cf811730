"""Tests for the quality classifier: features, risk minimisation, class prior and predictions on unlabelled texts."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from orderbook.llm.positive_unlabelled import (
    PENALTY,
    PIECES,
    Classifier,
    TrainingSet,
    expand_basis,
)
from orderbook.llm.quality_model import (
    CHARACTER_CLASSES,
    FEATURES,
    filter_by_quality_score,
    train_quality_classifier,
    extract_features,
    score_quality,
)
from orderbook.sources.scratch import materialise
from tests.compare import rows
from tests.llm.samples import (
    documents,
    split_lowercase_words,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
    create_documents,
)

# Transformations that generate low-quality text.
TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(text.split()[:2] * 40),
)


def reference_features(text):
    text_bytes = (text or "").encode()
    words = split_lowercase_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    ratios = [
        sum(map(text_bytes.count, chars.encode())) / max(len(text_bytes), 1)
        for chars in CHARACTER_CLASSES.values()
    ]
    counts = [
        sum(len(word) <= 3 for word in words),
        sum(len(word) >= 20 for word in words),
    ]
    counts += [
        sum(a == b for a, b in zip(words, words[1:])),
        *(len(ngrams) - len(set(ngrams)) for ngrams in (words, trigrams)),
    ]
    ratios += [count / max(len(words), 1) for count in counts]
    return [*map(math.sqrt, ratios), min(math.log(len(words) + 1, 2**16), 1)]


def ids(spark, values):
    return spark.createDataFrame([(value,) for value in values], "doc_id long")


def test_features_and_scores_match_reference(spark):
    rng, parts = random.Random(0), [
        "a ",
        "A ",
        "b\n",
        "é",
        "x" * 10,
        "1",
        ".",
        ",",
        "!",
        "(",
        "#",
        "\t",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 80))) for _ in range(200)] + [
        None
    ]
    weights = np.random.default_rng(0).normal(0, 0.3, 1 + PIECES * len(FEATURES))
    scored_df = score_quality(
        extract_features(documents(spark, texts)), Classifier(weights, 0.5)
    )
    curves = np.pad(weights[1:].reshape(-1, PIECES).cumsum(axis=1), [(0, 0), (1, 0)])
    for doc_id, features, score, predicted in rows(
        scored_df, "doc_id", "features", "score", "predicted"
    ):
        assert features == pytest.approx(reference_features(texts[doc_id]))
        contributions = (
            np.interp(x * PIECES, range(PIECES + 1), curve)
            for x, curve in zip(features, curves, strict=True)
        )
        assert score == pytest.approx(
            1 / (1 + math.exp(-weights[0] - sum(contributions)))
        ) and predicted == (score >= 0.7)


@pytest.mark.parametrize(("prior", "is_clamped"), [(0.4, False), (0.8, True)])
def test_fit_minimises_non_negative_risk(spark, prior, is_clamped):
    rng = np.random.default_rng(1)
    features = np.clip(
        rng.normal(np.repeat([0.7, 0.3], 500)[:, None], 0.15, (1000, 2)), 0, 1
    )
    is_labelled = np.arange(1000) < 400
    design_matrix = expand_basis(features)

    def compute_risk_terms(weights):
        positive_loss = np.log1p(np.exp(-design_matrix @ weights))
        negative_loss = np.log1p(np.exp(design_matrix @ weights))
        penalty = PENALTY / is_labelled.sum() * (weights[1:] ** 2).sum() / 2
        return (
            prior * positive_loss[is_labelled].mean() + penalty,
            negative_loss.mean() - prior * negative_loss[is_labelled].mean(),
        )

    def compute_risk(weights):
        return np.maximum(compute_risk_terms(weights), 0).sum()

    schema = "features array<double>, trusted boolean"
    training_df = spark.createDataFrame(
        zip(features.tolist(), is_labelled.tolist(), strict=True), schema
    )
    weights = TrainingSet(materialise(training_df.coalesce(2)), 2).fit(prior).weights
    perturbed_weights = (
        weights + rng.normal(0, scale, len(weights))
        for scale in (0.003, 0.03, 0.3)
        for _ in range(300)
    )
    assert compute_risk(weights) < min(map(compute_risk, perturbed_weights)) + 2e-4
    assert (abs(compute_risk_terms(weights)[1]) < 1e-3) == is_clamped


@pytest.mark.usefixtures("as_if_large")
def test_estimates_prior_and_filters_low_quality_text_without_negative_labels(spark):
    rng = random.Random(2)
    texts = [generate_text(rng, rng.randint(30, 90)) for _ in range(1500)]
    docs_df = documents(
        spark,
        texts[:900] + [rng.choice(TEXT_CORRUPTIONS)(text) for text in texts[900:]],
    )
    classifier = train_quality_classifier(
        extract_features(docs_df), ids(spark, range(400))
    )
    assert classifier.prior == pytest.approx(0.6, abs=0.03)
    assert rows(filter_by_quality_score(docs_df, classifier)) == rows(
        docs_df.filter("doc_id < 900")
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    features_df = materialise(
        extract_features(
            with_clashing_columns(create_documents(spark, make_edge_case_rows()))
        )
    )
    classifier = train_quality_classifier(
        features_df, with_clashing_columns(ids(spark, [None, 4, 5, 5, 6, 99]))
    )
    scored_df = score_quality(features_df, classifier).filter(
        col("score").between(0, 1) & (col("trusted") == "theirs")
    )
    actual = rows(scored_df, "doc_id", "score")
    assert [doc_id for doc_id, _ in actual] == [None, 1, 2, 3, 4, 5, 5, 6, 6, 7]
    assert actual[1][1] == actual[2][1] < actual[5][1] == actual[6][1]


def test_handles_empty_inputs_and_score_at_threshold(spark):
    empty_df, single_row_df = (
        extract_features(documents(spark, texts)) for texts in ([], ["a"])
    )
    assert (
        score_quality(
            empty_df, train_quality_classifier(empty_df, ids(spark, [0]))
        ).collect()
        == []
    )
    untrained_classifier = train_quality_classifier(single_row_df, ids(spark, []))
    assert rows(
        score_quality(single_row_df, untrained_classifier), "score", "predicted"
    ) == [(0.5, 0)]
    assert rows(
        score_quality(single_row_df, untrained_classifier, good_from=0.5), "predicted"
    ) == [(1,)]
