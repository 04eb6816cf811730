"""Tests for near-duplicate detection, checked against a brute-force Jaccard similarity join."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderbook.llm import candidates, near_duplicates
from orderbook.llm.candidates import find_candidate_edges
from orderbook.llm.crowds import find_group_leaders
from orderbook.llm.near_duplicates import drop_near_duplicates, duplicate_components
from orderbook.llm.partenum import PARTS, Similarity, shingle_sets, compute_signatures
from orderbook.sources.scratch import Staging
from tests.compare import rows
from tests.llm.samples import (
    documents,
    apply_random_edits,
    split_lowercase_words,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
    create_documents,
)


def shingles(text, n=5):
    words = split_lowercase_words(text)
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1)) if words}


def find_similar_pairs(texts, similarity):
    sets = [shingles(text, similarity.shingle_words) for text in texts]
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= similarity.percent * len(a | b)
    ]


def expected_components(texts, similarity):
    labels = list(range(len(texts)))
    for i, j in find_similar_pairs(texts, similarity):
        if labels[i] != labels[j]:
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (n, len(shingles(text, similarity.shingle_words)), labels[n])
        for n, text in enumerate(texts)
    ]


def families(seed):
    """Generate edited and truncated texts above and below the similarity threshold, across size bands."""
    rng, texts = random.Random(seed), []
    for n_words in (1, 4, 5, 6, 9, 20, 22, 30, 45, 70, 110, 175, 290, 440):
        original = generate_text(rng, n_words)
        texts += [original, original.upper().replace("É", "é").replace(" ", "\n ")]
        texts += [
            apply_random_edits(rng, original, rng.randint(1, 1 + n_words // 25))
            for _ in range(8)
        ]
        texts += [
            " ".join(original.split()[: round(n_words * fraction)])
            for fraction in (0.5, 0.64, 0.79, 0.81)
        ]
    rng.shuffle(texts)
    return texts


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbéÉ \n\x0b\x00 ", max_size=60), min_size=1, max_size=5))
def test_shingle_counts_match_brute_force(texts):
    assert shingle_sets(pa.array(texts), 5)[1].tolist() == [
        len(shingles(text)) for text in texts
    ]


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_similar_texts_always_share_a_signature(percent):
    texts = families(0)
    similarity = Similarity(percent=percent)
    signatures = defaultdict(set)
    for batch in compute_signatures(pa.array(texts), similarity):
        for text_index, signature in zip(
            np.repeat(batch.text, PARTS * batch.n_partitions),
            batch.signatures,
            strict=True,
        ):
            signatures[text_index].add(signature)
    assert all(
        signatures[i] & signatures[j] for i, j in find_similar_pairs(texts, similarity)
    )


@pytest.mark.parametrize(
    "similarity", [Similarity(), Similarity(shingle_words=2, percent=50)]
)
def test_components_match_brute_force(spark, similarity):
    texts = families(1)
    components_df = duplicate_components(documents(spark, texts), similarity)
    assert rows(
        components_df, "doc_id", "n_shingles", "component_id"
    ) == expected_components(texts, similarity)


def test_pairs_match_at_exactly_eighty_percent_but_not_below(spark):
    rng, texts = random.Random(2), []
    for n_shingles in range(5, 300, 5):
        for n_missing in (0, 1):
            words = generate_text(rng, n_shingles + 4).split()
            texts += [
                " ".join(words),
                " ".join(words[: n_shingles * 4 // 5 + 4 - n_missing]),
            ]
    actual = rows(
        duplicate_components(documents(spark, texts)), "doc_id", "component_id"
    )
    assert actual == [(n, n - 1 if n % 4 == 1 else n) for n in range(len(texts))]


@pytest.mark.usefixtures("as_if_large")
def test_handles_large_group_with_many_blocks_and_hot_signatures(spark, monkeypatch):
    monkeypatch.setattr(candidates, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(near_duplicates, "MEETINGS_PER_COPYING", 5)
    rng = random.Random(3)
    original = generate_text(rng, 120)
    revisions = [generate_text(rng, 120)]
    for _ in range(40):
        revisions.append(apply_random_edits(rng, revisions[-1], 2))
    texts = (
        [apply_random_edits(rng, original, rng.randint(0, 6)) for _ in range(150)]
        + revisions
        + [original] * 100
    )
    components_df = duplicate_components(documents(spark, texts), block_texts=8)
    assert rows(
        components_df, "doc_id", "n_shingles", "component_id"
    ) == expected_components(texts, Similarity())


@pytest.fixture
def compared(spark, monkeypatch):
    """Return an accumulator that counts the texts sent for comparison, including replicas."""
    text_count = spark.sparkContext.accumulator(0)
    spanning_links = near_duplicates._spanning_links

    def spanning_links_spy(texts, similarity):
        text_count.add(len(texts))
        return spanning_links(texts, similarity)

    monkeypatch.setattr(near_duplicates, "_spanning_links", spanning_links_spy)
    return text_count


def test_replication_is_linear_for_revision_chain(spark, compared):
    words = generate_text(random.Random(6), 5 * 4000 + 64).split()
    revisions_df = documents(
        spark, [" ".join(words[5 * n : 5 * n + 64]) for n in range(4000)]
    )
    assert (
        rows(duplicate_components(revisions_df), "component_size") == [(4000,)] * 4000
    )
    assert 4000 <= compared.value < 3 * 4000


def test_multilevel_signature_shuffle_produces_same_candidates(spark, monkeypatch):
    docs_df = documents(spark, families(2))
    expected = rows(find_candidate_edges(docs_df, Similarity(), n_passes=1))
    monkeypatch.setattr(candidates, "MAX_FAN_OUT", 7)
    assert candidates.bucket_levels(candidates.MIN_BUCKETS) == [7, 49, 343]
    assert (
        rows(find_candidate_edges(docs_df, Similarity(), n_passes=1)) == expected != []
    )


def test_replication_is_linear_for_large_near_duplicate_group(spark, compared):
    rng = random.Random(4)
    original = generate_text(rng, 150)
    texts = [f"{original} {generate_text(rng, 2)}" for _ in range(600)]
    assert (
        rows(
            duplicate_components(documents(spark, texts), block_texts=16),
            "component_size",
        )
        == [(600,)] * 600
    )
    assert 600 <= compared.value < 4 * 600


def test_replication_is_bounded_when_many_pairs_are_just_below_threshold(
    spark, compared
):
    rng = random.Random(7)
    original = generate_text(rng, 150)
    texts = [
        original,
        *(apply_random_edits(rng, original, rng.randint(1, 8)) for _ in range(1200)),
    ]
    components_df = duplicate_components(documents(spark, texts), block_texts=16)
    assert rows(
        components_df, "doc_id", "n_shingles", "component_id"
    ) == expected_components(texts, Similarity())
    assert compared.value < 5 * len(texts)


@pytest.mark.parametrize(
    "similarity", [Similarity(), Similarity(2, 50), Similarity(percent=100)]
)
def test_similar_texts_always_share_a_group_leader(spark, similarity):
    rng, texts, leaders = random.Random(8), families(3), defaultdict(set)
    for n_shingles in range(5, 100, 5):
        words = generate_text(rng, n_shingles + 4).split()
        texts += [" ".join(words), " ".join(words[: n_shingles * 4 // 5 + 4])]
    group_df = documents(spark, texts).select("doc_id", "text").toDF("digest", "text")
    with Staging(spark) as staging:
        for doc_id, leader in rows(find_group_leaders(group_df, similarity, staging)):
            leaders[doc_id].add(leader)
    assert all(
        leaders[i] & leaders[j] for i, j in find_similar_pairs(texts, similarity)
    )


def test_shared_boilerplate_produces_few_candidates(spark):
    rng = random.Random(5)
    boilerplate = generate_text(rng, 60)
    docs_df = documents(
        spark, [f"{boilerplate} {generate_text(rng, 140)}" for _ in range(300)]
    )
    assert find_candidate_edges(docs_df, Similarity()).count() < 10


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    edge_cases = make_edge_case_rows()
    docs_df = with_clashing_columns(
        create_documents(
            spark,
            [
                *edge_cases,
                (8, f"{edge_cases[3][1]} and more"),
                (None, edge_cases[4][1]),
            ],
        )
    )
    components_df = duplicate_components(docs_df)
    assert rows(
        components_df,
        "doc_id",
        "n_shingles",
        "component_id",
        "component_size",
        "digest",
    ) == [
        (*row, "theirs")
        for row in [
            (None, 26, None, 1),
            (None, 26, 5, 3),
            (1, 0, 1, 1),
            (2, 0, 2, 1),
            (3, 0, 3, 1),
            (4, 199_996, 4, 2),
        ]
        + [
            (5, 26, 5, 3),
            (5, 26, 5, 3),
            (6, 26, 6, 1),
            (6, 26, 6, 1),
            (7, 1, 7, 1),
            (8, 199_998, 4, 2),
        ]
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert [doc_id for (doc_id,) in rows(deduplicated_df, "doc_id")] == [
        None,
        1,
        2,
        3,
        4,
        5,
        6,
        6,
        7,
    ]


def test_empty_input_returns_no_rows(spark):
    assert duplicate_components(documents(spark, [])).collect() == []
