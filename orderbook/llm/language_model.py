"""Score texts with an interpolated n-gram model whose counts are looked up in a Bloom filter.

The filter is broadcast, so texts are scored without being shuffled. A filter that exceeds the broadcast
limit stays sharded and the lookups are shuffled to it instead, giving the same scores. In that case,
distinct texts are hash-partitioned into buckets (the ``parcel`` column). Each bucket sends one request per
shard with an array of its distinct keys and receives one byte per key, so neither duplicate texts nor
frequent n-grams create a hot key.

An exact add-one unigram score is also computed as a baseline. Counts of common tokens are broadcast.
Rare tokens, which cannot be hot keys in the count table, are joined once per text.
"""

from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_set,
    explode,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from orderbook.llm.batches import to_list_array, with_text_columns
from orderbook.llm.bloom import FrequencyFilter, level_midpoints, shard_of
from orderbook.llm.corpus import text_digest, text_or_empty
from orderbook.llm.ngram_counts import NgramCounts, ngram_keys
from orderbook.llm.words import sizes_to_bounds
from orderbook.operators.joins import lookup
from orderbook.sources.scratch import short_lived_shuffles, materialise

MAX_BROADCAST_BYTES = 192 * 2**20
# A token is common if its relative frequency exceeds 1 / MAX_COMMON_TOKENS, which bounds the number of such tokens.
MAX_COMMON_TOKENS = 2**22
# Approximate number of tokens per bucket. Each bucket is scored in memory.
PARCEL_TOKENS = 2**20
# A longer history's interpolation weight approaches HISTORY_WEIGHT as its count grows, reaching half at HALF_WEIGHT_COUNT.
HISTORY_WEIGHT = 0.5
HALF_WEIGHT_COUNT = 20


def score_documents(
    docs: DataFrame,
    model: NgramCounts,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    max_common_tokens: int = MAX_COMMON_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    Both scores are log10 probabilities. ``n_known`` counts the tokens seen in training. A null or empty
    text is scored as a single end token. Rows with null or duplicate ids are each scored, and other
    columns are ignored. A model trained on no data gives scores of 0. Long texts are not truncated, and
    empty input returns no rows. The two limits only control what is broadcast and never affect the result.
    """
    sc = docs.sparkSession.sparkContext
    order = model.order
    smoothing = Smoothing(model)
    common_tokens_bc = sc.broadcast(_collect_common_tokens(model, max_common_tokens))
    filter_bc = (
        sc.broadcast(_collect_filter(model))
        if model.filter_bytes <= max_broadcast_bytes
        else None
    )

    def compute_stats(texts: pa.Array) -> Sequence:
        keys, bounds = ngram_keys(texts, order if filter_bc else 1)
        scores = (
            [smoothing.log_probabilities(filter_bc.value.counts(keys), bounds)]
            if filter_bc
            else []
        )
        return (
            np.diff(bounds),
            *_count_common(*common_tokens_bc.value, keys[:, 0].view(np.int64), bounds),
            *scores,
        )

    texts = docs.select("doc_id", "text")
    row_id = monotonically_increasing_id()
    schema = "n_tokens long, n_known long, log_counts double, rare_tokens array<long>, rare_uses array<long>"
    if filter_bc:
        doc_stats = with_text_columns(texts, compute_stats, f"{schema}, score double")
        scored = doc_stats = materialise(
            doc_stats.withColumn("serial", row_id).drop("text")
        )
    else:
        doc_stats = with_text_columns(texts, compute_stats, schema)
        doc_stats = materialise(
            doc_stats.withColumns({"serial": row_id, "digest": text_digest()}).drop(
                "text"
            )
        )
        n_buckets = ceil(
            (doc_stats.agg(F.sum("n_tokens")).first()[0] or 1) / PARCEL_TOKENS
        )
        # The lookup requests are larger than the text, so delete their shuffle files before writing another shuffle.
        with short_lived_shuffles(docs.sparkSession):
            scores = materialise(_score_distributed(texts, model, n_buckets))
        scored = lookup(doc_stats, scores, "digest", spread_by="serial")

    log_counts = col("log_counts") + col("rare_log_counts")
    return (
        scored.join(_count_rare(doc_stats, model), "serial", "left")
        .fillna(0, ["n_rare_known", "rare_log_counts"])
        .select(
            "doc_id",
            "n_tokens",
            (col("n_known") + col("n_rare_known")).alias("n_known"),
            (
                log_counts - col("n_tokens") * float(np.log10(smoothing.add_one_total))
            ).alias("base_score"),
            "score",
        )
    )


class Smoothing:
    """Jelinek-Mercer interpolation of add-one unigram probabilities with higher-order relative frequencies."""

    def __init__(self, model: NgramCounts) -> None:
        self.add_one_total = model.n_tokens + model.n_distinct_tokens + 1
        self.n_documents = model.n_documents

    def log_probabilities(self, counts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute the log10 probability of each text from the counts of its ``ngram_keys``."""
        ngram_counts = counts[:, 0]
        probability = np.minimum((ngram_counts + 1) / self.add_one_total, 1)
        for raw_counts in counts.T[1:]:
            history_counts = np.roll(ngram_counts, 1)
            history_counts[bounds[:-1]] = self.n_documents
            # An n-gram cannot be more frequent than its prefix or suffix. Capping it corrects many false positives.
            ngram_counts = np.minimum(
                raw_counts, np.minimum(history_counts, ngram_counts)
            )
            probability += (
                HISTORY_WEIGHT
                * (ngram_counts - history_counts * probability)
                / (history_counts + HALF_WEIGHT_COUNT)
            )
        return np.add.reduceat(np.log10(probability), bounds[:-1])


def _collect_filter(model: NgramCounts) -> FrequencyFilter:
    shards = [b""] * model.n_shards
    for shard_id, bits in model.shards.select("shard", "bits").toLocalIterator():
        shards[shard_id] = bits
    return FrequencyFilter(shards)


def _score_distributed(
    docs: DataFrame, model: NgramCounts, n_buckets: int
) -> DataFrame:
    """Compute the ``score`` for each text ``digest`` without collecting the full filter on any node."""
    order, smoothing = model.order, Smoothing(model)

    def score_bucket(bucket: pa.Table, responses: pa.Table) -> pa.Table:
        texts = _flatten_lists(bucket["texts"])
        keys, bounds = ngram_keys(texts, order)
        # Shards are range-partitioned by key, so sorting by shard aligns the responses with the sorted keys.
        levels = _flatten_lists(responses.sort_by("shard")["levels"]).to_numpy()
        counts = level_midpoints(levels)[
            np.unique(keys, return_inverse=True)[1]
        ].reshape(keys.shape)
        return pa.table(
            {"text": texts, "score": smoothing.log_probabilities(counts, bounds)}
        )

    bucket_id = pmod(xxhash64(text_or_empty()), lit(n_buckets)).alias("parcel")
    buckets = docs.groupBy(bucket_id).agg(collect_set(text_or_empty()).alias("texts"))
    cogrouped = buckets.groupBy("parcel").cogroup(
        _probe_shards(buckets, model, n_buckets).groupBy("parcel")
    )
    return cogrouped.applyInArrow(score_bucket, "text string, score double").select(
        text_digest().alias("digest"), "score"
    )


def _probe_shards(buckets: DataFrame, model: NgramCounts, n_buckets: int) -> DataFrame:
    """Look up the ``levels`` of each bucket's sorted distinct keys, returning one row per ``(parcel, shard)``.

    Each shard replica serves ``n_shards`` buckets, so it receives about one bucket's worth of keys,
    even when the scored corpus is much larger than the training corpus.
    """
    order, n_shards = model.order, model.n_shards

    def build_requests(bucket: pa.Table) -> pa.Table:
        keys, _ = np.unique(
            ngram_keys(_flatten_lists(bucket["texts"]), order)[0], return_counts=True
        )
        shard_ids, sizes = np.unique(shard_of(keys, n_shards), return_counts=True)
        bucket_ids = pa.repeat(bucket["parcel"][0], len(shard_ids))
        key_lists = to_list_array(keys.view(np.int64), sizes_to_bounds(sizes))
        return pa.table(
            {
                "parcel": bucket_ids,
                "shard": shard_ids.astype(np.int32),
                "keys": key_lists,
            }
        )

    def lookup_levels(requests: pa.Table, shard: pa.Table) -> pa.Table:
        shard_filter = FrequencyFilter(shard["bits"].to_pylist() or [b""])
        levels = shard_filter.levels(
            _flatten_lists(requests["keys"]).to_numpy().view(np.uint64)
        )
        bounds = sizes_to_bounds(
            requests["keys"].combine_chunks().value_lengths().to_numpy()
        )
        return requests.select(["parcel", "shard"]).append_column(
            "levels", to_list_array(levels, bounds)
        )

    requests = buckets.groupBy("parcel").applyInArrow(
        build_requests, "parcel long, shard int, keys array<long>"
    )
    grouped_requests = requests.withColumn(
        "replica", (col("parcel") / n_shards).cast("int")
    ).groupBy("shard", "replica")
    replicas = explode(sequence(lit(0), lit((n_buckets - 1) // n_shards))).alias(
        "replica"
    )
    grouped_shards = model.shards.select("shard", replicas, "bits").groupBy(
        "shard", "replica"
    )
    return grouped_requests.cogroup(grouped_shards).applyInArrow(
        lookup_levels, "parcel long, shard int, levels array<byte>"
    )


def _flatten_lists(lists: pa.ChunkedArray) -> pa.Array:
    return lists.combine_chunks().flatten()


def _collect_common_tokens(
    model: NgramCounts, max_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect sorted common-token keys and their log counts, ending with an odd sentinel key that no token can have."""
    common = (
        model.token_counts()
        .filter(col("count") > model.n_tokens / max_tokens)
        .toArrow()
        .sort_by("token")
    )
    return np.append(common["token"].to_numpy(), 2**63 - 1), np.log10(
        np.append(common["count"].to_numpy(), 0) + 1
    )


def _count_common(
    common_tokens: np.ndarray,
    log_counts: np.ndarray,
    tokens: np.ndarray,
    bounds: np.ndarray,
) -> tuple:
    unique_tokens, inverse = np.unique(tokens, return_inverse=True)
    common_idx = np.searchsorted(common_tokens, unique_tokens)[inverse]
    is_common = common_tokens[common_idx] == tokens
    n_rare = np.diff(sizes_to_bounds(~is_common)[bounds])
    log_count_sums = np.add.reduceat(log_counts[common_idx] * is_common, bounds[:-1])

    text_offsets = np.arange(len(bounds)) * len(unique_tokens)
    pair_keys, counts = np.unique(
        np.repeat(text_offsets[:-1], n_rare) + inverse[~is_common], return_counts=True
    )
    rare_bounds = np.searchsorted(pair_keys, text_offsets)
    rare_cols = (
        to_list_array(values, rare_bounds)
        for values in (unique_tokens[pair_keys % len(unique_tokens)], counts)
    )
    return np.diff(bounds) - n_rare, log_count_sums, *rare_cols


def _count_rare(doc_stats: DataFrame, model: NgramCounts) -> DataFrame:
    rare_tokens = doc_stats.select(
        "serial", inline(arrays_zip("rare_tokens", "rare_uses")).alias("token", "uses")
    )
    known_tokens = lookup(
        rare_tokens, model.token_counts(), "token", "inner", spread_by="serial"
    ).groupBy("serial")
    log_counts = col("uses") * log10(col("count") + 1)
    return known_tokens.agg(
        F.sum("uses").alias("n_rare_known"), F.sum(log_counts).alias("rare_log_counts")
    )
