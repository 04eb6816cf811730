"""Count every n-gram of a corpus into a log-frequency Bloom filter.

Texts are split on ASCII whitespace, with A-Z lower-cased and one end token appended to each.
Tasks pre-aggregate the n-grams of a slice of text and emit one pair of arrays per shard.
The number of shards scales with the corpus to keep the shard size bounded.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, arrays_zip, inline, lit, octet_length, size

from orderbook.llm.batches import to_list_array, ship_package, text_slices
from orderbook.llm.bloom import build_shard, shard_of
from orderbook.llm.corpus import text_or_empty
from orderbook.llm.words import ODD_MULTIPLIER, sizes_to_bounds, mix64, split_words
from orderbook.sources.scratch import short_lived_shuffles, materialise
from orderbook.sources.statistics import get_shuffle_partitions

ORDER = 2
MIN_SHARDS = 256
# Approximate bytes of input text per shard, for each n-gram order.
SHARD_TEXT_BYTES = 8 * 2**20
COUNTING_SLICE_BYTES = 4 * 2**20
# Merge a shard's partial counts once more than this many new rows are buffered.
MERGE_THRESHOLD = 2**21
END_TOKEN = np.uint64(0)


@dataclass(frozen=True)
class NgramCounts:
    """A trained n-gram model. It stays distributed in ``shards``, and the scoring code chooses how to access it.

    Each ``shard`` row holds the Bloom filter ``bits``, and the ``tokens`` in its range with their exact ``counts``.
    """

    shards: DataFrame
    n_shards: int
    order: int
    n_documents: int
    n_tokens: int
    n_distinct_tokens: int
    filter_bytes: int

    def token_counts(self) -> DataFrame:
        """Return the exact ``count`` of each ``token``, identified by its hash key."""
        return self.shards.select(inline(arrays_zip("tokens", "counts"))).toDF(
            "token", "count"
        )


def count_ngrams(docs: DataFrame, order: int = ORDER) -> NgramCounts:
    """Count all n-grams of up to ``order`` tokens, without pruning rare ones.

    A null or empty text counts as one end token. Duplicate rows are counted every time. Only ``text``
    is read, and empty input returns an empty model.
    """
    n_documents, n_bytes = docs.agg(F.count("*"), F.sum(octet_length("text"))).first()
    n_shards = max(MIN_SHARDS, ceil(order * (n_bytes or 0) / SHARD_TEXT_BYTES))

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in text_slices(batch["text"], COUNTING_SLICE_BYTES):
                keys, counts = np.unique(
                    ngram_keys(batch["text"][text_slice], order)[0], return_counts=True
                )
                shards, sizes = np.unique(shard_of(keys, n_shards), return_counts=True)
                bounds = sizes_to_bounds(sizes)
                list_arrays = to_list_array(keys.view(np.int64), bounds), to_list_array(
                    counts.astype(np.int32), bounds
                )
                yield pa.record_batch(
                    [shards.astype(np.int32), *list_arrays], ["shard", "keys", "counts"]
                )

    ship_package(docs.sparkSession)
    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        compute_partial_counts, "shard int, keys array<long>, counts array<int>"
    )
    by_shard = partial_counts.repartitionById(
        get_shuffle_partitions(docs.sparkSession), "shard"
    ).groupBy("shard")
    with short_lived_shuffles(docs.sparkSession):
        schema = "shard int, bits binary, tokens array<long>, counts array<long>"
        shards = materialise(by_shard.applyInArrow(_build_shard_batch, schema))
    tokens_in_shard = aggregate(
        "counts", lit(0).cast("long"), lambda total, count: total + count
    )
    totals = shards.agg(
        F.sum(tokens_in_shard), F.sum(size("counts")), F.sum(F.length("bits"))
    ).first()
    return NgramCounts(
        shards, n_shards, order, n_documents, *(total or 0 for total in totals)
    )


def ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit keys of the n-grams ending at each token, shortest first, and each text's bounds.

    Texts are left-padded with end tokens. Unigram keys are even, and all other keys are odd.
    """
    words = split_words(texts)
    bounds = sizes_to_bounds(words.counts + 1)
    keys = [np.insert(words.hashes() << 1, words.bounds[1:], END_TOKEN)]
    for length in range(2, order + 1):
        history = np.roll(keys[-1], 1)
        history[bounds[:-1]] = END_TOKEN
        keys.append(mix64((history + np.uint64(length)) * ODD_MULTIPLIER + keys[0]) | 1)
    return np.column_stack(keys), bounds


def _build_shard_batch(
    shard: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by("key", use_threads=False)
        return grouped.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )

    partials = []
    for batch in batches:
        partials.append(
            pa.table(
                {
                    "key": batch["keys"].flatten(),
                    "count": batch["counts"].flatten().cast(pa.int64()),
                }
            )
        )
        if sum(map(len, partials[1:])) > MERGE_THRESHOLD:
            partials = [merge_counts(partials)]
    keys, counts = (
        column.to_numpy()
        for column in merge_counts(partials).select(["key", "count"]).columns
    )
    is_unigram = keys % 2 == 0
    bits = build_shard(keys.view(np.uint64), counts)
    token_counts = {"tokens": [keys[is_unigram]], "counts": [counts[is_unigram]]}
    yield pa.record_batch({"shard": pa.array(shard), "bits": [bits], **token_counts})
