"""End-to-end pipeline tests on a synthetic corpus with one case per stage."""

import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from orderbook.llm.batches import ship_package
from orderbook.llm.packing import TOKENIZER_FILE
from orderbook.llm.tokens import resolve_vocabulary_path
from orderbook.sources.scratch import scratch_scope
from tests.compare import rows
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
    create_documents,
)


def write_corpus(corpus_dir, docs, items):
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    docs.sparkSession.createDataFrame(items, "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_packed_sequences_reflect_every_stage(spark, tmp_path):
    rng = random.Random(0)
    clean, duplicate, question, pii_text = (generate_text(rng, 100) for _ in range(4))
    # The first duplicate fails the quality rules, so deduplication keeps the second.
    texts = [
        clean,
        f"{duplicate} {'#' * 50}",
        duplicate,
        f"{duplicate} again",
        f"{generate_text(rng, 200)} {question}",
        "too short",
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents(spark, [*texts, f"{pii_text} kim@mail.example"]),
        [(1, question)],
    )

    ship_package(spark)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope(spark):
        packed = rows(
            corpus_pipeline.run(spark, corpus_dir), "doc_id", "ids", "ids_crc32"
        )
    assert set(checkpoint_dir.iterdir()) == paths_before

    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(None, TOKENIZER_FILE)))
    expected = {0: clean, 2: duplicate, 6: f"{pii_text} [EMAIL]"}
    ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 2], "<u4").tobytes()
        for doc_id, text in expected.items()
    }
    assert packed == [
        (doc_id, token_bytes, zlib.crc32(token_bytes))
        for doc_id, token_bytes in ids.items()
    ]


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("quality_rules", [None, 4, 5, 5, 6, 6]),
        ("jaccard_join", [None, 1, 2, 3, 4, 5, 6, 6, 7]),
        ("decontamination", [None, 1, 2, 3, 4, 5, 5, 6, 6, 7]),
        ("pii", [None, 1, 2, 3, 4, 5, 5, 6, 6, 7]),
    ],
)
def test_cleaning_stage_passes_through_edge_case_rows_and_extra_columns(
    spark, tmp_path, name, kept_ids
):
    docs = with_clashing_columns(create_documents(spark, make_edge_case_rows(20_000)))
    cleaned_docs = dict(corpus_pipeline.STAGES)[name](
        spark, docs, write_corpus(tmp_path, docs, [(None, None)])
    )
    actual = rows(cleaned_docs)
    assert cleaned_docs.dtypes == docs.dtypes
    assert [row[0] for row in actual] == kept_ids and set(actual) <= set(rows(docs))


def test_packing_preserves_all_tokens_of_edge_case_rows(spark, tmp_path):
    edge_cases = make_edge_case_rows(20_000)
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(None, TOKENIZER_FILE)))
    packed = corpus_pipeline.pack(
        spark, with_clashing_columns(create_documents(spark, edge_cases)), str(tmp_path)
    )
    expected = Counter()
    for doc_id, text in edge_cases:
        ids = np.array([*tokenizer.encode(text or "").ids, 2], "<u4")
        for end in range(len(ids), 0, -1024):
            expected[
                doc_id, max(end - 1024, 0), ids[max(end - 1024, 0) : end].tobytes()
            ] += 1
    assert Counter(rows(packed, "doc_id", "start", "ids")) == expected


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(tmp_path, documents(spark, []), [])
        ).collect()
        == []
    )
