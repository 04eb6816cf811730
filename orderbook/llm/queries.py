"""Queries that run each operator with its production settings on the full tables in a corpus folder."""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from orderbook.llm.clustering import cluster_vectors, with_inertia
from orderbook.llm.corpus import constant_array, in_fold, read_table, text_or_empty
from orderbook.llm.decontamination import find_contamination
from orderbook.llm.language_id import identify_language, fit_language_profiles
from orderbook.llm.language_model import score_documents
from orderbook.llm.mentions import IDENTIFIER, KINDS
from orderbook.llm.near_duplicates import duplicate_components
from orderbook.llm.ngram_counts import count_ngrams
from orderbook.llm.packing import packing_layout
from orderbook.llm.pii import find_personal_data
from orderbook.llm.quality import assess_documents
from orderbook.llm.quality_model import (
    train_quality_classifier,
    extract_features,
    score_quality,
)
from orderbook.llm.resampling import resample
from orderbook.llm.sharding import with_shard_key_and_size, assign_shards
from orderbook.llm.toxicity import train_lexicon, score_toxicity
from orderbook.llm.transcripts import train_speaker_model, parse_transcripts
from orderbook.sources.scratch import short_lived_shuffles, materialise


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate group."""
    return duplicate_components(_read_texts(spark, folder)).select(
        "doc_id", "n_shingles", "component_id", "component_size"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, and whether it and its host pass the rules."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    result_columns = [
        "base_failed",
        "kept",
        "host",
        "host_failure_rate",
        "host_rejected",
    ]
    return assess_documents(read_table(spark, folder, "documents")).select(
        "doc_id", *metric_columns, *result_columns
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the spans detected by format."""

    def serialise_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    format_kinds = [kind for kind in KINDS if kind != IDENTIFIER]
    return find_personal_data(_read_texts(spark, folder)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in format_kinds
        ),
        sha2(serialise_spans(filter_spans(*format_kinds)), 256).alias("base_sha256"),
        serialise_spans(col("pii_spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's verbatim benchmark overlap, with a count and digest of the matching items."""
    return find_contamination(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_layout(_read_texts(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on the labels from four of five folds."""
    docs = _read_texts(spark, folder)
    held_out = in_fold(5, 0)
    lexicon = train_lexicon(docs, read_table(spark, folder, "labels").filter(~held_out))
    return score_toxicity(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with profiles fitted on four of five folds."""
    held_out = in_fold(5, 0)
    profiles = fit_language_profiles(
        read_table(spark, folder, "documents").filter(~held_out)
    )
    predictions = identify_language(_read_texts(spark, folder), profiles)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def shard_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot.

    The sharding strategy (``law``) balances by byte size, so adding a shard may reassign any row.
    """
    records = (
        with_shard_key_and_size(_read_texts(spark, folder))
        .withColumn("text_crc32", crc32(text_or_empty()))
        .drop("text")
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assign_shards(records).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under an n-gram model trained on six of seven folds."""
    docs = _read_texts(spark, folder)
    held_out = in_fold(7, 2)
    model = count_ngrams(docs.filter(~held_out))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    scores = score_documents(docs, model)
    scores_with_split = scores.withColumn("held_out", held_out)
    return scores_with_split.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def canonical_turns(pages: DataFrame) -> DataFrame:
    """Parse each transcript into turns from its raw text only, using a model trained on four of five folds.

    See ``parse_transcripts`` and ``train_speaker_model`` for the required ``pages`` schema and edge case handling.
    """
    held_out = in_fold(5, 0, "conv_id")
    with short_lived_shuffles(pages.sparkSession):
        model = train_speaker_model(pages.filter(~held_out))
    return parse_transcripts(pages.select("conv_id", "page", "text"), model).withColumn(
        "held_out", held_out
    )


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's similarity to the benchmark texts, and its rank if it is in the 10% sample."""
    ranked = resample(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark")
    )
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, training on all texts with positive labels from three of four folds."""
    features_df = materialise(extract_features(_read_texts(spark, folder)).drop("text"))
    held_out = in_fold(4, 2)
    trusted = read_table(spark, folder, "labels").filter(
        ~held_out & (col("quality") == 1)
    )
    scored = score_quality(features_df, train_quality_classifier(features_df, trusted))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's cluster and distance, with the inertia and a digest of its centroid."""
    assignments, centroids = cluster_vectors(read_table(spark, folder, "embeddings"))
    digests = (
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids.tolist()
    )
    return with_inertia(assignments).withColumn(
        "centroid_sha256", constant_array(digests, "string")[col("cluster")]
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")
