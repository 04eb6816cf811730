"""Test the lattice against exhaustive segmentation, and language identification on held-out text."""

import random
from math import prod

import numpy as np
import pytest
from pyspark.sql.functions import lit

from orderbook.llm.language_id import (
    LanguageProfiles,
    identify_language,
    fit_language_profiles,
)
from orderbook.llm.lattice import Lattice, ChunkedLattice, Vocabulary
from tests.compare import rows
from tests.llm.samples import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
    create_documents,
)

# Synthetic languages. The first two share an alphabet and differ only in letter order.
LANGUAGES = {
    "aa": SYLLABLES,
    "bb": [syllable[::-1] for syllable in SYLLABLES],
    "cc": ["жи", "ло", "на", "中"],
}


def enumerate_segmentations(word, pieces):
    if not word:
        return [[]]
    prefix_ids = (i for i, piece in enumerate(pieces) if word.startswith(piece))
    return [
        [i, *rest]
        for i in prefix_ids
        for rest in enumerate_segmentations(word[len(pieces[i]) :], pieces)
    ]


def test_likelihoods_and_expected_counts_match_brute_force():
    vocabulary = Vocabulary([b"ab", b"ba", b"aba", b"bbab", b"aa", b"\xff\x00"])
    rng = random.Random(0)
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(vocabulary.pieces)))
    words = [
        bytes(rng.choices(b"aaabb\xff\x00", k=rng.randint(1, 10))) for _ in range(60)
    ]
    frequencies = np.arange(1, len(words) + 1)

    likelihoods = []
    counts = np.zeros(len(probabilities))
    for word, frequency in zip(words, frequencies, strict=True):
        segmentations = enumerate_segmentations(word, vocabulary.pieces)
        likelihoods.append(
            sum(prod(probabilities[segmentation]) for segmentation in segmentations)
        )
        for segmentation in segmentations:
            np.add.at(
                counts,
                segmentation,
                frequency * prod(probabilities[segmentation]) / likelihoods[-1],
            )
    lattice = Lattice(
        vocabulary,
        np.frombuffer(b"".join(words), np.uint8),
        np.array(list(map(len, words))),
    )
    np.testing.assert_allclose(
        lattice.log_likelihoods(np.log(probabilities)), np.log(likelihoods)
    )
    np.testing.assert_allclose(
        lattice.expected_counts(np.log(probabilities), frequencies), counts
    )


def reference_forward(word, pieces, log_probabilities):
    piece_ids = {piece: i for i, piece in enumerate(pieces)}
    log_alpha = [0]
    for end in range(1, len(word) + 1):
        starts = (
            start
            for start in range(max(end - 8, 0), end)
            if word[start:end] in piece_ids
        )
        log_alpha.append(
            np.logaddexp.reduce(
                [
                    log_alpha[i] + log_probabilities[piece_ids[word[i:end]]]
                    for i in starts
                ]
            )
        )
    return log_alpha[-1]


@pytest.mark.parametrize("stretch_bytes", [1, 3, 256])
def test_chunking_long_words_preserves_all_segmentations(monkeypatch, stretch_bytes):
    monkeypatch.setattr("orderbook.llm.lattice.STRETCH_BYTES", stretch_bytes)
    vocabulary = Vocabulary([b"ab", b"ba", b"aba", b"bbab", b"aa", b"aaaaaaa"])
    rng = random.Random(4)
    log_probabilities = np.log(
        np.random.default_rng(0).dirichlet(np.ones(len(vocabulary.pieces)))
    )
    sizes = np.array([5000, 1, 256, 257, 258, 512, 700])
    words = [bytes(rng.choices(b"aaab", k=size)) for size in sizes]
    data = np.frombuffer(b"".join(words), np.uint8)
    chunked = ChunkedLattice(vocabulary, data, sizes, max_bytes=1000)
    unchunked = Lattice(vocabulary, data, sizes)
    expected = [
        reference_forward(word, vocabulary.pieces, log_probabilities) for word in words
    ]
    np.testing.assert_allclose(
        chunked.log_likelihoods(log_probabilities), expected, rtol=1e-12
    )
    np.testing.assert_allclose(
        *(
            lattice.expected_counts(log_probabilities, sizes)
            for lattice in (chunked, unchunked)
        )
    )


def test_scores_match_forward_algorithm_and_ties_resolve_to_first_language(spark):
    vocabulary = Vocabulary([b" a", b"ab", b"ba", b"aba", b"bbab"])
    rng = random.Random(5)
    # Near-identical profiles keep scores from saturating, even on long words. Single-byte probabilities are equal.
    log_probabilities = np.full((len(vocabulary.pieces), 2), -3.0)
    log_probabilities[
        [vocabulary.pieces.index(b"ab"), vocabulary.pieces.index(b"ba")], [0, 1]
    ] += 0.02
    sizes_by_doc = [
        [5000],
        [255, 256, 3],
        *([rng.randint(1, 9) for _ in range(20)] for _ in range(20)),
    ]
    texts = [
        " ".join("".join(rng.choices("ab", k=size)) for size in sizes)
        for sizes in sizes_by_doc
    ] + ["xyz"]
    profiles = LanguageProfiles(
        vocabulary, ["aa", "bb"], np.zeros(2), log_probabilities
    )
    predictions = rows(
        identify_language(documents(spark, texts), profiles),
        "doc_id",
        "lang_pred",
        "score",
    )
    for (_, language, score), text in zip(predictions, texts, strict=True):
        log_likelihoods = sum(
            reference_forward(b" " + word, vocabulary.pieces, log_probabilities)
            for word in text.encode().split()
        )
        assert language == profiles.languages[log_likelihoods.argmax()]
        assert score == pytest.approx(
            np.exp(log_likelihoods.max() - np.logaddexp.reduce(log_likelihoods))
        )
    assert predictions[-1][1:] == ("aa", 0.5)


@pytest.fixture(scope="module")
def profiles(spark):
    rng = random.Random(1)
    labels = ["aa"] * 300 + ["bb"] * 100 + ["cc"] * 2
    labelled = [
        (n, generate_text(rng, 40, LANGUAGES[lang]), lang)
        for n, lang in enumerate(labels)
    ]
    labelled += [
        labelled[0],
        (None, "x", "dd"),
        (900, None, "ee"),
        (901, "x", None),
        (902, "жило" * 20_000, "cc"),
    ]
    docs = spark.createDataFrame(labelled, "doc_id long, text string, lang string")
    return fit_language_profiles(with_clashing_columns(docs), max_documents=60)


def test_classifies_held_out_texts_including_rare_language(spark, profiles):
    rng = random.Random(2)
    labels = list(LANGUAGES) * 30
    docs = documents(
        spark, [generate_text(rng, 8, LANGUAGES[lang]) for lang in labels]
    ).withColumn("lang", lit("aa"))
    predictions = rows(
        identify_language(docs, profiles), "doc_id", "lang_pred", "score"
    )
    assert profiles.languages == list(LANGUAGES)
    assert [row[1] for row in predictions] == labels and all(
        0.9 < row[2] <= 1 for row in predictions
    )


def test_prediction_uses_full_text_not_just_prefix(spark, profiles):
    rng = random.Random(3)
    mixed_text = (
        f"{generate_text(rng, 20_000)} {generate_text(rng, 60_000, LANGUAGES['bb'])}"
    )
    assert (
        rows(
            identify_language(
                documents(spark, [mixed_text, mixed_text.replace(" ", ".")]), profiles
            ),
            "lang_pred",
        )
        == [("bb",)] * 2
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, profiles):
    docs = with_clashing_columns(
        create_documents(spark, [*make_edge_case_rows()[:-1], (8, "12 + 3 \U0001f600")])
    )
    assert rows(identify_language(docs, profiles), "doc_id", "lang_pred", "score") == [
        (doc_id, "und", 0) if doc_id in (1, 2, 3, 8) else (doc_id, "aa", 1)
        for doc_id in (None, 1, 2, 3, 4, 5, 5, 6, 6, 8)
    ]


def test_handles_empty_input(spark, profiles):
    empty_docs = documents(spark, [])
    assert identify_language(empty_docs, profiles).collect() == []
    assert rows(
        identify_language(documents(spark, ["a"]), fit_language_profiles(empty_docs)),
        "lang_pred",
    ) == [("und",)]
