"""Importance resampling towards a target corpus (Xie et al., "Data selection via importance resampling", 2023).

Both corpora are reduced to histograms of hashed word n-grams. A document's importance weight is its
log-likelihood ratio under the two distributions. Gumbel top-k sampling then selects documents
without replacement, in proportion to the likelihood ratio.

Log values are stored as integer thousandths, so sums are exact in any order. The noise is derived
from a hash of the document id, so task retries are deterministic. Each text is read once, and
counting features does not shuffle the text.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import chain
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    asc,
    asc_nulls_last,
    col,
    concat_ws,
    conv,
    desc,
    floor,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    when,
)
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from orderbook.llm.batches import to_list_array, with_text_columns
from orderbook.llm.corpus import pack_columns, unpack_columns
from orderbook.llm.words import sizes_to_bounds
from orderbook.operators.running import with_running_totals
from orderbook.sources.scratch import materialise

# Word separators in lowercased text: all ASCII characters except digits and lowercase letters.
SEPARATORS = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOG_UNITS = 1000
# The pre-tokenizer uses about 100 bytes per character, so long texts are processed in chunks of this size.
PASSAGE_CHARS = 2**14


@dataclass(frozen=True)
class FeatureConfig:
    """Feature hashing settings: space-joined n-grams of 1 to ``max_words`` words, hashed into ``n_buckets`` by CRC-32.

    A lookup table of eight bytes per bucket is broadcast to every worker.
    """

    max_words: int = 1
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.max_words < 1 or not 1 <= self.n_buckets <= 2**24:
            raise ValueError(
                "a feature needs a word, and there must be from 1 to 2**24 buckets"
            )


@dataclass(frozen=True)
class SamplingConfig:
    """Settings for sampling ``percent`` of the documents with at least ``min_words`` words, rounded down."""

    percent: int = 10
    min_words: int = 20
    seed: int = 2024

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise ValueError("the share to draw must be from 0 to 100 percent")


DEFAULT_FEATURES = FeatureConfig()
DEFAULT_SAMPLING = SamplingConfig()


def sample_documents(
    docs: DataFrame,
    target: DataFrame,
    features: FeatureConfig = DEFAULT_FEATURES,
    draw: SamplingConfig = DEFAULT_SAMPLING,
) -> DataFrame:
    """Return the rows sampled by ``resample``, with all input columns and their ``rank``."""
    ranked = resample(pack_columns(docs, "doc_id", "text"), target, features, draw)
    return unpack_columns(ranked.filter(col("rank").isNotNull()), rank=col("rank"))


def resample(
    docs: DataFrame,
    target: DataFrame,
    features: FeatureConfig = DEFAULT_FEATURES,
    draw: SamplingConfig = DEFAULT_SAMPLING,
) -> DataFrame:
    """Replace ``text`` with ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` (null if not sampled).

    ``weight`` is the sum of ``bucket_log_ratios`` against ``target`` over every feature occurrence in
    the text. ``score`` is the weight plus Gumbel noise, and ranks start at 1 in descending score order.
    Ties are broken by ascending ``doc_id``; a null id sorts last and is hashed as an empty string.

    Null or empty texts have no features and a weight of 0. Long texts are not truncated. Duplicate
    rows are counted separately in both corpora and get consecutive ranks. An empty target is treated
    as a uniform distribution, and empty input returns no rows. Other columns are passed through,
    and any with the same name as an output column are overwritten.
    """
    packed = docs.select(struct("*").dropFields("text").alias("row"), "text")
    bucket_counts = materialise(
        _with_bucket_counts(packed, features).withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    target_histogram = _collect_histogram(
        _with_bucket_counts(target.select("text"), features), features
    )
    weight = _log_importance_weight(
        docs.sparkSession,
        bucket_log_ratios(
            _collect_histogram(bucket_counts, features), target_histogram
        ),
    )

    eligible = (col("n_words") >= draw.min_words).alias("eligible")
    weighted = bucket_counts.select(
        "serial", "row.doc_id", eligible, weight.alias("weight")
    )
    scored = materialise(
        weighted.withColumn("score", col("weight") + _gumbel_noise(draw.seed))
    )
    sample_size = draw.percent * scored.filter("eligible").count() // 100
    rank_order = [
        desc("eligible"),
        desc("score"),
        asc_nulls_last("doc_id"),
        asc("serial"),
    ]
    ranked = bucket_counts.join(
        with_running_totals(scored, {"rank": lit(1)}, order_by=rank_order), "serial"
    )
    metric_columns = {
        name: col(name) for name in ("n_words", "n_features", "weight", "score")
    }
    return unpack_columns(
        ranked, **metric_columns, rank=when(col("rank") <= sample_size, col("rank"))
    )


def bucket_log_ratios(source: Sequence[int], target: Sequence[int]) -> list[int]:
    """Return each bucket's log ratio of target to source probability, with add-one smoothing on both."""
    source_total, target_total = (
        float(sum(counts) + len(counts)) for counts in (source, target)
    )
    ratios = (
        (t + 1) * source_total / ((s + 1) * target_total)
        for s, t in zip(source, target, strict=True)
    )
    return [math.floor(LOG_UNITS * math.log(ratio)) for ratio in ratios]


def word_offsets(text: str) -> tuple[list[int], list[int]]:
    """Return the start and end offsets, in code points, of the words in a lowercased text."""
    offsets, start = [], 0
    while start < len(text):
        separator = SEPARATORS.search(text, start + PASSAGE_CHARS)
        end = separator.start() if separator else len(text)
        chunk_offsets = chain.from_iterable(
            map(itemgetter(1), _build_splitter().pre_tokenize_str(text[start:end]))
        )
        offsets += (
            [start + offset for offset in chunk_offsets] if start else chunk_offsets
        )
        start = end
    return offsets[::2], offsets[1::2]


@cache
def _build_splitter() -> Split:
    return Split(Regex(SEPARATORS.pattern), behavior="removed")


def _with_bucket_counts(df: DataFrame, features: FeatureConfig) -> DataFrame:
    """Replace each text with its sparse feature histogram: the non-empty ``buckets`` and their ``counts``."""
    schema = "n_words long, n_features long, buckets array<int>, counts array<int>"
    return with_text_columns(df, partial(_count_buckets, features), schema).drop("text")


def _count_buckets(features: FeatureConfig, texts: pa.Array) -> tuple:
    n_words, feature_offsets, hashes = [], [0], []
    for text in pc.ascii_lower(texts).to_pylist():
        starts, ends = word_offsets(text)
        for n_extra_words in range(features.max_words):
            # An n-gram spans from the start of one word to the end of the same word or a later one.
            ngrams = [
                text[start:end]
                for start, end in zip(starts, ends[n_extra_words:], strict=False)
            ]
            normalised = (
                map(partial(SEPARATORS.sub, " "), ngrams) if n_extra_words else ngrams
            )
            hashes += map(crc32, map(str.encode, normalised))
        n_words.append(len(starts))
        feature_offsets.append(len(hashes))

    row_base_keys = np.arange(len(texts) + 1) * features.n_buckets
    keys = (
        np.repeat(row_base_keys[:-1], np.diff(feature_offsets))
        + np.array(hashes, np.int64) % features.n_buckets
    )
    keys, counts = np.unique(keys, return_counts=True)
    row_offsets = np.searchsorted(keys, row_base_keys)
    list_arrays = (
        to_list_array(values.astype(np.int32), row_offsets)
        for values in (keys % features.n_buckets, counts)
    )
    return n_words, np.diff(feature_offsets), *list_arrays


def _collect_histogram(bucket_counts: DataFrame, features: FeatureConfig) -> list[int]:
    exploded = bucket_counts.select(inline(arrays_zip("buckets", "counts")))
    totals = dict(exploded.groupBy("buckets").sum("counts").collect())
    return [totals.get(bucket, 0) for bucket in range(features.n_buckets)]


def _log_importance_weight(spark: SparkSession, gains: Sequence[int]) -> Column:
    broadcast_log_ratios = spark.sparkContext.broadcast(np.array(gains, np.int64))

    @arrow_udf("long")
    def sum_log_ratios(buckets: pa.Array, counts: pa.Array) -> pa.Array:
        prefix_sums = sizes_to_bounds(
            broadcast_log_ratios.value[buckets.flatten().to_numpy()]
            * counts.flatten().to_numpy()
        )
        return pa.array(
            np.diff(prefix_sums[sizes_to_bounds(buckets.value_lengths().to_numpy())])
        )

    return sum_log_ratios("buckets", "counts")


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-LOG_UNITS * log(-log(uniform)))
