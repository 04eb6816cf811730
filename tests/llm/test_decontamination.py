"""Test suffix arrays and benchmark matching against brute-force references."""

import random
import re
from os.path import commonprefix
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderbook.llm.decontamination import drop_contaminated, find_contamination
from orderbook.llm.suffix_array import build_suffix_array
from tests.compare import rows
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
    create_documents,
)


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_window_overlap(text, items, window_size):
    words = split_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        item_words = split_words(item)
        size = min(window_size, len(item_words))
        ngrams = {
            tuple(item_words[pos : pos + size])
            for pos in range(len(item_words) - size + 1)
            if size
        }
        for pos in range(len(words)):
            if tuple(words[pos : pos + size]) in ngrams:
                hit_positions.update(range(pos, pos + size))
                item_ids.add(str(item_id))
    return len(words), len(hit_positions), sorted(item_ids), bool(hit_positions)


def find_longest_matches(text, items, window_size):
    words, matches = split_words(text), []
    for item_id, item in items:
        item_words = split_words(item)
        starts = [
            (doc_pos, item_pos)
            for doc_pos in range(len(words))
            for item_pos in range(len(item_words))
        ]
        lengths = [
            len(commonprefix([words[doc_pos:], item_words[item_pos:]]))
            for doc_pos, item_pos in starts
        ]
        if lengths and max(lengths) >= min(window_size, len(item_words)):
            matches.append(
                (
                    str(item_id),
                    *reversed(starts[lengths.index(max(lengths))]),
                    max(lengths),
                )
            )
    return sorted(matches)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=80))
def test_suffix_array_sorts_all_suffixes(symbols):
    symbols = [*symbols, 9]
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda pos: symbols[pos:]
    )


@pytest.mark.parametrize("block_bytes", [2**20, 250])
def test_contamination_matches_brute_force_on_repetitive_text(spark, block_bytes):
    rng = random.Random(0)

    def make_text(n_words):
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(n_words)
        )

    items = list(
        enumerate(
            [
                *(make_text(rng.randint(10, 25)) for _ in range(11)),
                make_text(7),
                "É",
                "...",
                None,
            ]
        )
    )
    texts = [make_text(rng.randint(0, 60)) for _ in range(200)] + ["É", "é"]
    result = find_contamination(
        documents(spark, texts), benchmark(spark, items), block_bytes=block_bytes
    )
    expected = [
        (n, *reference_window_overlap(text, items, 10)) for n, text in enumerate(texts)
    ]
    assert (
        rows(result, "doc_id", "n_words", "n_hit", "item_ids", "contaminated")
        == expected
    )
    assert 20 < sum(row[-1] for row in expected) < 190
    for doc_id, matches, spans in rows(result, "doc_id", "matches", "hit_spans"):
        offsets = [offset for span in spans for offset in span]
        assert matches == find_longest_matches(
            texts[doc_id], items, 10
        ) and offsets == sorted(set(offsets))


def test_repetitive_text_gives_one_span_and_one_match_per_item(spark):
    items = benchmark(
        spark, [(n, f"question {n + 1}: {'0 ' * 10}") for n in range(200)]
    )
    (row,) = find_contamination(documents(spark, ["0 " * 200_000]), items).collect()
    assert row.hit_spans == [(0, 200_000)] and row.matches == sorted(
        (str(n), 2, 0, 10) for n in range(200)
    )


def test_multi_block_scan_does_not_checkpoint_text(spark):
    def get_checkpoint_bytes():
        return sum(
            file.stat().st_size
            for file in Path(spark.conf.get("spark.checkpoint.dir")).rglob("part-*")
        )

    rng = random.Random(2)
    texts = [generate_text(rng, 2000) for _ in range(60)]
    bytes_before = get_checkpoint_bytes()
    items = benchmark(spark, [(n, text[:200]) for n, text in enumerate(texts[:40])])
    result = find_contamination(documents(spark, texts), items, block_bytes=1024)
    assert rows(result.filter("contaminated"), "doc_id") == [(n,) for n in range(40)]
    assert get_checkpoint_bytes() - bytes_before < sum(map(len, texts)) / 50


def test_locates_longest_match_within_document_boundaries(spark):
    item = generate_text(random.Random(1), 40).split()
    excerpts = [
        f"x y z {' '.join(item[5:28]).title()}! z",
        " ".join(item[:9]),
        " ".join(item[9:18]),
    ]
    result = find_contamination(
        documents(spark, excerpts).coalesce(1), benchmark(spark, [(7, " ".join(item))])
    )
    assert rows(result, "doc_id", "matches", "longest_match") == [
        (0, [("7", 5, 3, 23)], 23),
        (1, [], 0),
        (2, [], 0),
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    edge_cases = [*make_edge_case_rows(), (8, "again " * 100_000)]
    suffix = " ".join(edge_cases[3][1].split()[-12:])
    items = benchmark(
        spark,
        [
            (1, suffix),
            (1, suffix),
            (None, edge_cases[4][1]),
            (2, None),
            (3, ""),
            (4, "again " * 15),
        ],
    )
    docs = with_clashing_columns(create_documents(spark, edge_cases))
    result = find_contamination(docs, with_clashing_columns(items)).filter(
        "contaminated"
    )
    assert rows(result, "doc_id", "n_hit", "item_ids") == [
        (4, 12, ["1"]),
        (5, 30, []),
        (5, 30, []),
        (8, 100_000, ["4"]),
    ]
    cleaned_docs = drop_contaminated(docs, items)
    assert cleaned_docs.dtypes == docs.dtypes
    assert [doc_id for (doc_id,) in rows(cleaned_docs, "doc_id")] == [
        None,
        1,
        2,
        3,
        6,
        6,
        7,
    ]


def test_handles_empty_input(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    assert rows(
        find_contamination(documents(spark, ["a b"]), benchmark(spark, [])),
        "n_words",
        "n_hit",
    ) == [(2, 0)]
