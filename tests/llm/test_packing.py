"""Tests for sequence packing: tokenizer parity, document round trips and packing efficiency."""

import random
from collections import Counter, defaultdict
from itertools import combinations_with_replacement
from math import ceil

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import create_map
from tokenizers import Tokenizer

from orderbook.llm.packing import (
    TOKENIZER_FILE,
    assemble_sequences,
    split_into_pieces,
    pack_documents,
    packing_layout,
    place_pieces,
)
from orderbook.llm.packing_plan import (
    best_fit_decreasing,
    fit_repeats,
    plan_packing,
    find_candidate_patterns,
)
from orderbook.llm.tokens import load_encoder, resolve_vocabulary_path
from tests.compare import rows
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
    create_documents,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(resolve_vocabulary_path(None, TOKENIZER_FILE)))


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def n_sequences(plan):
    return sum(pattern.repeats for pattern in plan)


@pytest.mark.parametrize("file", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(file):
    tokenizer_json = resolve_vocabulary_path(None, file).read_text(encoding="utf-8")
    rng = random.Random(0)
    reference = Tokenizer.from_str(tokenizer_json)
    parts = [*" \n\t\r\x0b\x1c\x85 　'sS1²é中\U0001f600.\x00", "  ", "'ll", "the", "é"]
    texts = ["".join(rng.choices(parts, k=20)) for _ in range(2000)] + [
        "a  <|endoftext|> b",
        " " * 1_100_000 + "x",
    ]
    texts += reference.decode_batch(
        [[token] for token in range(reference.get_vocab_size())]
    )
    encode = load_encoder(tokenizer_json)
    assert [encode(text).tolist() for text in texts] == [
        encode_text(reference, text) for text in texts
    ]


def enumerate_exact_packings(capacity):
    return [
        list(lengths)
        for lengths in combinations_with_replacement(range(capacity + 1), 3)
        if sum(lengths) == capacity
    ]


@pytest.mark.parametrize("capacity", [1, 2, 3, 8, 17])
def test_candidate_patterns_match_exhaustive_search(capacity):
    for residuals in np.random.default_rng(0).uniform(1, 2, (50, capacity + 1)):
        by_gain = sorted(
            enumerate_exact_packings(capacity),
            key=lambda pattern: -residuals[pattern].sum(),
        )
        expected = [
            next(pattern for pattern in by_gain if length in pattern)
            for length in range(capacity + 1)
        ]
        assert find_candidate_patterns(residuals).tolist() == expected


def test_fit_satisfies_least_squares_optimality_conditions():
    histogram = np.append(0, np.random.default_rng(0).integers(0, 1000, 64))
    patterns, repeats = fit_repeats(histogram)
    residuals = (
        histogram
        - np.stack([np.bincount(pattern, minlength=65) for pattern in patterns], axis=1)
        @ repeats
    )
    gains, active_gains = (
        np.append(0, residuals[1:])[pattern_set].sum(axis=1)
        for pattern_set in (enumerate_exact_packings(64), patterns[repeats > 0])
    )
    assert repeats.min() >= 0 and gains.max() < 0.5 and np.abs(active_gains).max() < 0.5


def min_sequence_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    placements = (
        (*loads[:i], load + lengths[0], *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    )
    return min(
        min_sequence_count(lengths[1:], capacity, new_loads)
        for new_loads in placements
        if max(new_loads) <= capacity
    )


@pytest.mark.parametrize(
    ("lengths", "capacity"),
    [
        ([4, 4, 3, 3, 3, 3, 10], 10),
        ([9, 8, 7, 5, 2, 2, 1, 1], 12),
        ([4999, 1, 2501, 2499, 1666, 1667, 1667], 5000),
    ],
)
def test_small_histograms_are_packed_optimally_using_exact_lengths(
    spark, lengths, capacity
):
    pieces_df = spark.createDataFrame(zip(lengths), "length long").withColumn(
        "tags", create_map("length", "length")
    )
    loads = rows(
        place_pieces(pieces_df.coalesce(2), capacity)
        .groupBy("sequence_id")
        .sum("length")
    )
    assert (
        len(loads) == min_sequence_count(lengths, capacity)
        and max(load for _, load in loads) <= capacity
    )


def test_plan_outperforms_best_fit_when_greedy_is_suboptimal():
    histogram = np.bincount([40] * 600 + [30] * 1200, minlength=101)
    assert (
        n_sequences(plan_packing(histogram)),
        n_sequences(best_fit_decreasing(histogram)),
    ) == (600, 700)


@settings(deadline=None, database=None, max_examples=40)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**10]), min_size=1, max_size=30))
def test_plan_covers_histogram_without_exceeding_capacity(counts):
    packed_counts = Counter()
    for repeats, lengths in plan_packing(np.array([0, *counts])):
        assert repeats > 0 and 0 < sum(lengths.elements()) <= len(counts)
        packed_counts.update(
            {length: repeats * count for length, count in lengths.items()}
        )
    assert packed_counts == Counter(dict(enumerate(counts, 1)))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("max_tokens", [128, 5000])
def test_documents_round_trip_through_nearly_full_sequences(
    spark, tokenizer, max_tokens
):
    rng = random.Random(1)
    texts = [
        generate_text(rng, round(rng.lognormvariate(3.5, 1.2))) for _ in range(400)
    ] + ["one text, many copies"] * 200
    sequences = rows(
        pack_documents(documents(spark, texts), max_tokens),
        "sequence_id",
        "ids",
        "pieces",
    )

    pieces = defaultdict(dict)
    for _, id_bytes, placements in sequences:
        ids = np.frombuffer(id_bytes, "<u4").tolist()
        assert (
            len(ids) == sum(placement.length for placement in placements) <= max_tokens
        )
        for placement in placements:
            pieces[placement.doc_id][placement.piece] = ids[
                placement.offset : placement.offset + placement.length
            ]
    expected = [[*encode_text(tokenizer, text), 2] for text in texts]
    for doc_id, ids in enumerate(expected):
        first, *rest = (pieces[doc_id][i] for i in range(len(pieces[doc_id])))
        assert sum(rest, first) == ids and all(
            len(piece) == max_tokens for piece in rest
        )
    assert [row[0] for row in sequences] == list(range(len(sequences)))
    assert len(sequences) <= ceil(1.01 * sum(map(len, expected)) / max_tokens)


def test_document_at_exact_capacity_is_not_split(spark):
    pieces_df = split_into_pieces(documents(spark, [" a" * 1023, " a" * 1024]))
    assert rows(pieces_df, "doc_id", "piece", "start", "length") == [
        (0, 0, 0, 1024),
        (1, 0, 0, 1),
        (1, 1, 1, 1024),
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark, tokenizer):
    layout = rows(
        packing_layout(
            with_clashing_columns(create_documents(spark, make_edge_case_rows()))
        ),
        "sequence_id",
        "offset",
        "length",
        "doc_id",
    )
    tokens_by_id = Counter()
    expected = Counter()
    sequence_lengths = Counter()
    for sequence_id, offset, length, doc_id in layout:
        assert offset == sequence_lengths[sequence_id] <= 1024 - length
        sequence_lengths[sequence_id] += length
        tokens_by_id[doc_id] += length
    for doc_id, text in make_edge_case_rows():
        expected[doc_id] += len(encode_text(tokenizer, text)) + 1
    assert tokens_by_id == expected


def test_rejects_out_of_range_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces have no length"):
        place_pieces(
            spark.createDataFrame([(None,), (0,), (5,), (2000,)], "length long")
        )


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, [])).collect() == []


def test_assembles_all_edge_case_pieces_in_offset_order(spark):
    pieces = [
        (0, 2, 5, b"cccc"),
        (0, 0, None, b"aaaa"),
        (0, 1, 5, b"bbbb"),
        (1, 0, 6, None),
        (1, 1, 7, b"dddd"),
    ]
    placed_df = spark.createDataFrame(
        pieces, "sequence_id long, offset long, doc_id long, ids binary"
    )
    placed_df = placed_df.selectExpr(
        "*", "0 AS piece", "1L AS length", "'theirs' AS n_tokens", "'theirs' AS pieces"
    )
    sequences_df = assemble_sequences(placed_df).select(
        "sequence_id", "ids", "n_tokens", "pieces.doc_id"
    )
    assert rows(sequences_df) == [
        (0, b"aaaabbbbcccc", 3, [None, 5, 5]),
        (1, None, 2, [6, 7]),
    ]
    assert rows(assemble_sequences(placed_df.limit(0))) == []
