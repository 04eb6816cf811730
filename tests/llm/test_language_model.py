"""Test Bloom filter error rates and compare language model scores with an exact-count reference."""

import random
from collections import Counter
from math import log10

import numpy as np
import pytest

from orderbook.llm import language_model
from orderbook.llm.bloom import FrequencyFilter, build_shard
from orderbook.llm.language_model import (
    HALF_WEIGHT_COUNT,
    HISTORY_WEIGHT,
    score_documents,
)
from orderbook.llm.ngram_counts import count_ngrams
from tests.compare import rows, collect_shuffle_stats
from tests.llm.samples import (
    documents,
    split_lowercase_words,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
    create_documents,
)
from tests.running import AQE_DISABLED_CONF, configured

END_TOKEN = None


def tokens(text):
    return [*split_lowercase_words(text), END_TOKEN]


def reference_scores(train_texts, texts):
    """Return each text's token count, in-vocabulary token count, unigram score and bigram score.

    The bigram score uses quantised counts from a dictionary rather than a Bloom filter.
    """
    unigrams = Counter(token for text in train_texts for token in tokens(text))
    bigrams = Counter(
        pair
        for text in train_texts
        for pair in zip([END_TOKEN, *tokens(text)], tokens(text), strict=False)
    )
    total = unigrams.total() + len(unigrams) + 1

    def quantise(count):
        return (3 * 2 ** (count.bit_length() - 1) - 1) / 2 if count else 0

    def estimate_probability(prev_token, token):
        history_count = (
            len(train_texts)
            if prev_token is END_TOKEN
            else quantise(unigrams[prev_token])
        )
        weight = HISTORY_WEIGHT * history_count / (history_count + HALF_WEIGHT_COUNT)
        bigram_prob = (
            min(quantise(bigrams[prev_token, token]) / history_count, 1)
            if history_count
            else 0
        )
        return (
            weight * bigram_prob
            + (1 - weight) * (quantise(unigrams[token]) + 1) / total
        )

    return [
        (
            len(tokens(text)),
            sum(token in unigrams for token in tokens(text)),
            sum(log10((unigrams[token] + 1) / total) for token in tokens(text)),
            sum(
                map(
                    log10,
                    map(estimate_probability, [END_TOKEN, *tokens(text)], tokens(text)),
                )
            ),
        )
        for text in texts
    ]


@pytest.fixture(scope="module")
def texts():
    """Generate texts from recurring phrases so the model can learn word order."""
    rng = random.Random(0)
    phrases = [generate_text(rng, 4) for _ in range(40)]
    return [
        " ".join([*rng.choices(phrases, k=12), generate_text(rng, 3).title()])
        for _ in range(240)
    ]


@pytest.fixture(scope="module")
def model(spark, texts):
    return count_ngrams(documents(spark, texts[:200]))


def test_bloom_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 100_000, np.uint64)
    counts = np.append(rng.zipf(2, 49_999), 2**40)
    estimates = FrequencyFilter([build_shard(keys[:50_000], counts)]).counts(keys)
    quantised_counts = np.append(
        (3 * 2 ** np.floor(np.log2(counts)) - 1) / 2, np.zeros(50_000)
    )
    assert (estimates >= quantised_counts).all() and (
        estimates > quantised_counts
    ).mean() < 0.02


def test_scores_match_exact_count_reference(spark, texts, model):
    scores = np.array(rows(score_documents(documents(spark, texts), model)))[:, 1:]
    expected = np.array(reference_scores(texts[:200], texts))
    np.testing.assert_allclose(scores[:, :3], expected[:, :3], rtol=1e-12)
    assert np.median(np.abs(scores[:, 3] / expected[:, 3] - 1)) < 0.005
    np.testing.assert_allclose(scores[:, 3], expected[:, 3], rtol=0.06)


@pytest.mark.usefixtures("as_if_large")
def test_scores_are_unchanged_when_model_exceeds_broadcast_limit(spark, texts, model):
    docs = documents(spark, [*texts, None, "never seen"])
    join_scores = score_documents(
        docs, model, max_broadcast_bytes=0, max_common_tokens=100
    )
    np.testing.assert_allclose(
        rows(join_scores), rows(score_documents(docs, model)), rtol=1e-12
    )


@pytest.mark.usefixtures("as_if_large")
def test_repeated_rare_token_is_joined_once_per_document(spark, texts, model):
    docs = documents(spark, [f"{texts[0].split()[0]} unheard-of " * 5000])
    with configured(spark, AQE_DISABLED_CONF):
        scores = score_documents(docs, model, max_common_tokens=1)
        # Expect three shuffled rows: the two distinct words and the end token.
        assert [
            n_rows
            for _, columns, n_rows in collect_shuffle_stats(scores)
            if {"serial", "token"} <= columns
        ] == [3]
    assert rows(scores, "n_tokens", "n_known") == [(10_001, 5001)]
    np.testing.assert_allclose(
        rows(scores), rows(score_documents(docs, model)), rtol=1e-12
    )


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_and_duplicate_scores_are_unchanged_with_more_batches_than_shards(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(language_model, "PARCEL_TOKENS", 200)
    docs = with_clashing_columns(
        create_documents(
            spark, [*make_edge_case_rows(), *enumerate(texts + texts[:1] * 120, 100)]
        )
    )
    # Train on so few n-grams that most shards are empty.
    sparse_model = count_ngrams(documents(spark, texts[:1]), order=3)
    columns = ("n_tokens", "n_known", "score")
    batched_scores = rows(
        score_documents(docs, sparse_model, max_broadcast_bytes=0), *columns
    )
    np.testing.assert_allclose(
        batched_scores, rows(score_documents(docs, sparse_model), *columns), rtol=1e-12
    )


@pytest.mark.parametrize("order", [2, 3])
def test_held_out_text_scores_higher_than_shuffled_text(spark, texts, order):
    rng = random.Random(1)
    shuffled = [
        " ".join(rng.sample(text.split(), len(text.split()))) for text in texts[200:]
    ]
    scores = rows(
        score_documents(
            documents(spark, texts[200:] + shuffled),
            count_ngrams(documents(spark, texts[:200]), order),
        )
    )
    for (*_, base, score), (*_, shuffled_base, shuffled_score) in zip(
        scores[:40], scores[40:], strict=True
    ):
        assert (
            score > base == pytest.approx(shuffled_base) and score > shuffled_score + 20
        )


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    edge_cases = make_edge_case_rows()
    docs = with_clashing_columns(create_documents(spark, edge_cases))
    doc_texts = [text for _, text in edge_cases]
    edge_case_model = count_ngrams(docs)
    scores = rows(
        score_documents(docs, edge_case_model),
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )
    np.testing.assert_allclose(
        np.array(scores)[:, :3],
        np.array(sorted(reference_scores(doc_texts, doc_texts)))[:, :3],
    )
    assert all(-np.inf < row[3] < 0 for row in scores)
    assert edge_case_model.filter_bytes > 5 * model.filter_bytes


def test_handles_empty_input(spark, model):
    empty_docs = documents(spark, [])
    assert score_documents(empty_docs, model).collect() == []
    assert score_documents(empty_docs, model, max_broadcast_bytes=0).collect() == []
    assert rows(
        score_documents(documents(spark, ["a b"]), count_ngrams(empty_docs))
    ) == [(0, 3, 0, 0, 0)]
