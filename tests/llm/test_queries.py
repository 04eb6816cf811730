"""Tests for the queries on the sample corpus: SQL parity and evaluation on held-out documents."""

import zlib
from hashlib import sha256

import duckdb
import pandas as pd
import pytest

from orderbook.crosscheck import build_sql
from orderbook.llm import queries
from tests.compare import assert_matches_sql, rows
from tests.llm.test_clustering import reference_k_means
from tests.llm.test_pii import plain_spans
from tests.llm.test_resampling import reference_resample


@pytest.fixture(scope="module")
def corpus(data_dir):
    return f"{data_dir}/sf0.01"


def table(corpus_dir, name):
    return pd.read_parquet(f"{corpus_dir}/{name}.parquet")


def sort_by_doc_id(pdf):
    return pdf.sort_values("doc_id", ignore_index=True)


def assign_folds(doc_ids, n_folds):
    return doc_ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_groups, "near_duplicate_groups"),
        (queries.benchmark_overlap, "benchmark_overlap"),
        (queries.language_model_scores, "unigram_scores"),
    ],
)
def test_query_matches_sql(spark, corpus, query, statement):
    documents = table(corpus, "documents")
    with duckdb.connect() as connection:
        connection.register(
            "documents",
            documents.assign(held_out=assign_folds(documents.doc_id, 7) == 2),
        )
        connection.register("benchmark", table(corpus, "benchmark"))
        expected = connection.sql(build_sql(statement)).df()
    pd.testing.assert_frame_equal(
        sort_by_doc_id(query(spark, corpus).toPandas()[expected.columns]),
        sort_by_doc_id(expected),
        rtol=1e-9,
    )


@pytest.mark.parametrize(
    "query", [queries.importance_sample, queries.embedding_clusters]
)
def test_full_result_matches_sql(spark, corpus, query):
    assert (
        assert_matches_sql(query(spark, corpus), build_sql(query.__name__), corpus) > 0
    )


def test_pii_span_digests_match_reference_patterns(spark, corpus):
    actual = sort_by_doc_id(queries.personal_data_spans(spark, corpus).toPandas())
    for row, text in zip(
        actual.itertuples(),
        sort_by_doc_id(table(corpus, "documents")).text,
        strict=True,
    ):
        spans = [":".join(map(str, span)) for span in plain_spans(text)]
        assert row.base_sha256 == sha256(
            ",".join(spans).encode()
        ).hexdigest() and row.spans.startswith(",".join(spans))
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)


def test_quality_filter_results_match_labels(spark, corpus):
    results = (
        queries.quality_verdicts(spark, corpus)
        .toPandas()
        .merge(table(corpus, "labels"))
    )
    assert not results[results.base_failed].kept.any()
    assert results[(results.quality == 1) & ~results.base_failed].kept.all()
    assert results[results.quality == 0].kept.mean() < 0.05


def test_held_out_toxicity_recall_and_precision(spark, data_dir):
    corpus_dir = f"{data_dir}/sf0.1"
    scored = (
        queries.toxicity_scores(spark, corpus_dir)
        .toPandas()
        .merge(table(corpus_dir, "labels"))
    )
    assert scored.held_out.equals(assign_folds(scored.doc_id, 5) == 0)
    held_out = scored[scored.held_out]
    assert (
        held_out[held_out.toxic == 1].predicted.mean() > 0.9
        and held_out[held_out.predicted == 1].toxic.mean() > 0.95
    )


def test_held_out_language_accuracy(spark, corpus):
    predictions = (
        queries.predicted_languages(spark, corpus)
        .toPandas()
        .merge(table(corpus, "documents"))
    )
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.99


@pytest.mark.parametrize(
    "query", [queries.toxicity_scores, queries.predicted_languages]
)
def test_held_out_labels_do_not_leak_into_predictions(spark, data_dir, tmp_path, query):
    corpus_dir = f"{data_dir}/sf0.001"
    documents = table(corpus_dir, "documents")
    labels = table(corpus_dir, "labels")
    documents.loc[assign_folds(documents.doc_id, 5) == 0, "lang"] = "xx"
    labels.loc[assign_folds(labels.doc_id, 5) == 0, "toxic"] = 1
    documents.assign(source="elsewhere").to_parquet(tmp_path / "documents.parquet")
    labels.to_parquet(tmp_path / "labels.parquet")
    pd.testing.assert_frame_equal(
        *(
            sort_by_doc_id(query(spark, path).toPandas())
            for path in (corpus_dir, str(tmp_path))
        )
    )


def test_held_out_quality_recall_per_class(spark, data_dir):
    corpus_dir = f"{data_dir}/sf0.1"
    scored = (
        queries.quality_scores(spark, corpus_dir)
        .toPandas()
        .merge(table(corpus_dir, "labels"))
    )
    assert scored.held_out.equals(assign_folds(scored.doc_id, 4) == 2)
    assert (scored.predicted == scored.quality)[scored.held_out].groupby(
        scored.quality
    ).mean().min() > 0.97


def test_quality_scores_use_only_positive_training_labels(spark, data_dir, tmp_path):
    corpus_dir = f"{data_dir}/sf0.001"
    labels = table(corpus_dir, "labels")
    labels.loc[assign_folds(labels.doc_id, 4) == 2, "quality"] = 1
    labels[labels.quality == 1].to_parquet(tmp_path / "labels.parquet", index=False)
    table(corpus_dir, "documents").assign(lang="xx", source="elsewhere").to_parquet(
        tmp_path / "documents.parquet"
    )
    scores = (
        sort_by_doc_id(queries.quality_scores(spark, path).toPandas())
        for path in (corpus_dir, str(tmp_path))
    )
    pd.testing.assert_frame_equal(*scores)


def test_importance_sample_matches_reference(spark, corpus):
    documents = table(corpus, "documents")
    expected = reference_resample(
        list(zip(documents.doc_id, documents.text)), table(corpus, "benchmark").text
    )
    assert rows(queries.importance_sample(spark, corpus)) == expected


def test_embedding_clusters_match_reference_k_means(spark, corpus):
    vectors = table(corpus, "embeddings")
    assignments, centroids = reference_k_means(
        list(zip(vectors.vec_id, vectors.embedding.map(lambda array: array.tolist())))
    )
    cluster_costs = [
        sum(
            distance
            for _, assigned_cluster, distance in assignments
            if assigned_cluster == cluster
        )
        for cluster in range(40)
    ]
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = [
        (*row, cluster_costs[row[1]], sum(cluster_costs), digests[row[1]])
        for row in assignments
    ]
    assert rows(queries.embedding_clusters(spark, corpus)) == expected


def test_shard_layout_reports_size_checksum_and_shard_per_document(spark, corpus):
    layout = sort_by_doc_id(queries.shard_layout(spark, corpus).toPandas())
    texts = sort_by_doc_id(table(corpus, "documents")).text.str.encode("utf-8")
    assert layout["size"].equals(texts.map(len) + 8) and layout.text_crc32.equals(
        texts.map(zlib.crc32)
    )
    assert (
        layout.shard.nunique() == 24
        and layout.groupby(texts).shard.nunique().max() == 1
    )
