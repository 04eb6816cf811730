"""Tests for importance resampling, checked against a pure-Python reference implementation."""

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderbook.llm import resampling
from orderbook.llm.resampling import (
    DEFAULT_SAMPLING,
    DEFAULT_FEATURES,
    SamplingConfig,
    FeatureConfig,
    sample_documents,
    resample,
    word_offsets,
)
from tests.compare import nulls_first, rows
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
    create_documents,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RESULT_COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def reference_resample(docs, target, features=DEFAULT_FEATURES, draw=DEFAULT_SAMPLING):
    def tokenize(text):
        return re.findall(WORD_PATTERN.encode(), (text or "").encode().lower())

    def hash_ngrams(text):
        words = tokenize(text)
        sizes = range(1, features.max_words + 1)
        ngrams = (
            words[i : i + size] for size in sizes for i in range(len(words) - size + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % features.n_buckets for ngram in ngrams]

    doc_buckets = [hash_ngrams(text) for _, text in docs]
    source_counts, target_counts = (
        Counter(bucket for buckets in corpus for bucket in buckets)
        for corpus in (doc_buckets, map(hash_ngrams, target))
    )
    n_source = source_counts.total() + features.n_buckets
    n_target = target_counts.total() + features.n_buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1) * n_source / ((source_counts[b] + 1) * n_target)
            )
        )
        for b in source_counts
    }
    results, eligible = [], []
    for (doc_id, text), buckets in zip(docs, doc_buckets, strict=True):
        id_hash = int(
            sha256(
                f"{draw.seed}:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        weight = sum(map(log_ratios.get, buckets))
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        results.append([doc_id, len(buckets), weight, weight + gumbel_noise, None])
        if len(tokenize(text)) >= draw.min_words:
            eligible.append(results[-1])
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: draw.percent * len(eligible) // 100], 1):
        row[-1] = rank
    return sorted(map(tuple, results), key=nulls_first)


@settings(deadline=None, database=None)
@given(
    st.text("ab1 _\n\x00\x7f\x80é́ 中\U0001f600", max_size=60),
    st.sampled_from([1, 7, 100]),
)
def test_word_offsets_match_regex_for_any_passage_size(text, passage_chars):
    with mock.patch.object(resampling, "PASSAGE_CHARS", passage_chars):
        assert list(zip(*word_offsets(text), strict=True)) == [
            word.span() for word in re.finditer(WORD_PATTERN, text)
        ]


@pytest.mark.usefixtures("as_if_large")
def test_resampling_with_ngram_features_matches_reference(spark):
    rng = random.Random(0)
    features = FeatureConfig(max_words=3, n_buckets=97)
    sampling_config = SamplingConfig(percent=35, min_words=4, seed=1)
    parts = ["a", "B", "É", "é", "7", "\U0001f600", " ", ", ", "_", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(220)]
    docs = texts[20:] + texts[-1:] * 100
    target = texts[:20]
    result_df = resample(
        documents(spark, docs), documents(spark, target), features, sampling_config
    )
    assert rows(result_df, *RESULT_COLUMNS) == reference_resample(
        list(enumerate(docs)), target, features, sampling_config
    )


def test_score_ties_are_broken_by_lowest_doc_id(spark):
    texts = ["a"] * 300
    sampling_config = SamplingConfig(percent=100, min_words=1)
    actual = rows(
        resample(documents(spark, texts), documents(spark, []), draw=sampling_config),
        *RESULT_COLUMNS,
    )
    assert actual == reference_resample(
        list(enumerate(texts)), [], draw=sampling_config
    )
    assert len({row[3] for row in actual}) < len(actual)


def test_samples_documents_similar_to_target_and_preserves_columns(spark):
    rng = random.Random(1)
    target_vocabulary = ["xu", "qi"]
    docs_df = documents(
        spark,
        [generate_text(rng, 20, target_vocabulary) for _ in range(5)]
        + [generate_text(rng, 20) for _ in range(54)]
        + ["xuxu"],
    )
    docs_df = with_clashing_columns(docs_df)
    sampled_df = sample_documents(
        docs_df, documents(spark, [generate_text(rng, 2000, target_vocabulary)])
    )
    assert rows(sampled_df.drop("rank")) == rows(
        docs_df.filter("doc_id < 5").drop("rank")
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    edge_cases = make_edge_case_rows()
    sampling_config = SamplingConfig(percent=90)
    docs_df = with_clashing_columns(create_documents(spark, edge_cases))
    result_df = resample(
        docs_df, docs_df.filter("doc_id in (1, 2, 5)"), draw=sampling_config
    )
    assert rows(result_df, *RESULT_COLUMNS) == reference_resample(
        edge_cases, [edge_cases[4][1]] * 2, draw=sampling_config
    )
    assert set(rows(result_df, "serial", "buckets", "`a.b`")) == {("theirs",) * 3}


def test_empty_input_returns_no_rows(spark):
    assert resample(documents(spark, []), documents(spark, ["a"])).collect() == []
