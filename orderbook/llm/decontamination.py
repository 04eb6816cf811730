"""Detect benchmark passages in training documents using suffix arrays of the training text.

Each task indexes its documents in shards of a few megabytes, and binary-searches each shard for every
suffix of every benchmark item. Documents are searched within their existing partitions, so neither
duplicates nor common passages cause skew. The benchmark is broadcast in blocks of bounded size, one per
pass. Every pass except the last stores only its hits, never any text, and then releases its broadcast.
"""

from collections.abc import Iterable
from functools import partial, reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from orderbook.llm.batches import to_list_array, with_text_columns
from orderbook.llm.corpus import (
    join_by_digest,
    let,
    pack_columns,
    text_digest,
    unpack_columns,
    text_or_empty,
)
from orderbook.llm.suffix_array import ConcatenatedTexts, search
from orderbook.llm.words import (
    ASCII_PUNCTUATION_TRANSLATION,
    sizes_to_bounds,
    positions_within_runs,
    split_words,
)
from orderbook.sources.scratch import Staging, materialise

WINDOW_WORDS = 10
SHARD_BYTES = 4 * 2**20
BENCHMARK_BLOCK_BYTES = 8 * 2**20
MATCH_FIELDS = ("item_id", "item_start", "start", "n_words")
MATCHES_TYPE = (
    "array<struct<item_id string, item_start long, start long, n_words long>>"
)
SEARCH_RESULT_SCHEMA = f"n_words long, matches {MATCHES_TYPE}, hit_spans array<struct<start long, end long>>"


class BenchmarkBlock(NamedTuple):
    """Benchmark items encoded as one sequence of 1-based word ids, with a 0 terminating each item."""

    item_ids: pa.Array
    vocabulary: pa.Array
    symbols: np.ndarray
    n_words: np.ndarray


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its word-for-word matches against the ``(item_id, text)`` rows of ``benchmark``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A match covers
    at least ``window_words`` words or an entire item. ``hit_spans`` holds the word ranges covered by any
    match, from ``start`` (inclusive) to ``end`` (exclusive). ``matches`` holds the longest match per item,
    taking the first on ties: its ``item_id`` as a string, its starting word offsets in the item and in the
    document, and ``n_words``. The summary columns are the document's ``n_words``, ``n_hit`` (words inside
    its spans), ``longest_match``, the sorted distinct ``item_ids`` and the ``contaminated`` flag.

    Null or wordless texts on either side never match, and an empty benchmark produces no matches.
    Long texts are not truncated, and empty input returns no rows. Duplicate documents are each
    reported, while duplicate items count once. An item with a null id still counts as contamination but
    is omitted from ``item_ids``. Input columns with the same names as the output columns are replaced.
    """
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    n_bytes = items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[
        0
    ]
    n_blocks = ceil((n_bytes or 1) / block_bytes)

    def broadcast_block(block_id: int) -> Broadcast:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        )
        return docs.sparkSession.sparkContext.broadcast(
            _encode_benchmark_block(block_items.toArrow())
        )

    if n_blocks == 1:
        results = _search_block(
            pack_columns(docs, "text"), broadcast_block(0), window_words
        )
    else:
        joined = join_by_digest(
            docs,
            _find_earlier_hits(
                docs, map(broadcast_block, range(1, n_blocks)), window_words
            ),
        )
        results = _search_block(
            joined.withColumn("text", col("row.text")), broadcast_block(0), window_words
        )
        merged_cols = {
            name: concat(name, coalesce(f"earlier_{name}", array()))
            for name in ("matches", "hit_spans")
        }
        results = results.withColumns(merged_cols).withColumn(
            "hit_spans", _merge_spans(col("hit_spans"))
        )

    matches = col("matches")
    return unpack_columns(
        results,
        n_words=col("n_words"),
        matches=sort_array(matches),
        hit_spans=col("hit_spans"),
        n_hit=aggregate(
            "hit_spans",
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
        longest_match=coalesce(array_max(matches["n_words"]), lit(0)),
        item_ids=sort_array(array_distinct(array_compact(matches["item_id"]))),
        contaminated=size(matches) > 0,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows in which ``find_contamination`` finds no match, with all columns unchanged."""
    flagged = find_contamination(
        pack_columns(docs, "doc_id", "text"), benchmark, window_words
    )
    return unpack_columns(flagged.filter(~col("contaminated")))


def _search_block(docs: DataFrame, block: Broadcast, window_words: int) -> DataFrame:
    return with_text_columns(
        docs,
        partial(_search_shard, block, window_words),
        SEARCH_RESULT_SCHEMA,
        SHARD_BYTES,
    )


def _find_earlier_hits(
    docs: DataFrame, blocks: Iterable[Broadcast], window_words: int
) -> DataFrame:
    """Return ``earlier_matches`` and ``earlier_hit_spans`` for each ``digest`` with a match in these blocks."""
    result_cols = ("matches", "hit_spans")
    block_hits = []
    with Staging(docs.sparkSession) as staging:
        for block in blocks:
            hits = _search_block(docs.select("text"), block, window_words).filter(
                size("matches") > 0
            )
            block_hits.append(
                staging.keep(
                    hits.select(text_digest().alias("digest"), *result_cols).distinct()
                )
            )
            block.destroy()
        agg_exprs = (
            flatten(collect_list(name)).alias(f"earlier_{name}") for name in result_cols
        )
        return materialise(
            reduce(DataFrame.union, block_hits).groupBy("digest").agg(*agg_exprs)
        )


def _encode_benchmark_block(items: pa.Table) -> BenchmarkBlock:
    words = split_words(items["text"].combine_chunks(), ASCII_PUNCTUATION_TRANSLATION)
    encoded = words.strings().dictionary_encode()
    symbols = np.insert(encoded.indices.to_numpy() + 1, words.bounds[1:], 0)
    return BenchmarkBlock(
        items["item_id"].combine_chunks(), encoded.dictionary, symbols, words.counts
    )


def _search_shard(
    benchmark: Broadcast, window_words: int, texts: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    block: BenchmarkBlock = benchmark.value
    words = split_words(texts, ASCII_PUNCTUATION_TRANSLATION)
    word_ids = (
        pc.index_in(words.strings(), block.vocabulary).fill_null(-1).to_numpy() + 1
    )
    word_ids = np.insert(word_ids, words.bounds[1:], 0)
    # A match cannot cross a document boundary or an out-of-vocabulary word. Give each of those a
    # unique sentinel symbol so that suffix comparisons stop there too.
    symbols = np.where(
        word_ids > 0, word_ids, len(block.vocabulary) + 1 + np.arange(len(word_ids))
    )

    min_lengths = np.minimum(block.n_words, window_words)
    n_suffixes = np.where(block.n_words > 0, block.n_words - min_lengths + 1, 0)
    item_starts = sizes_to_bounds(block.n_words + 1)
    text_starts = sizes_to_bounds(words.counts + 1)
    suffixes = np.repeat(item_starts[:-1], n_suffixes) + positions_within_runs(
        n_suffixes
    )
    shard = ConcatenatedTexts(
        symbols, np.repeat(np.arange(len(texts)), words.counts + 1)
    )
    items = ConcatenatedTexts(
        block.symbols, np.repeat(np.arange(len(block.n_words)), block.n_words + 1)
    )
    is_hit, longest_matches = search(
        shard, items, suffixes, np.repeat(min_lengths, n_suffixes)
    )

    def group_by_text(
        text_idx: np.ndarray, fields: list, names: Iterable[str]
    ) -> pa.Array:
        return to_list_array(
            pa.StructArray.from_arrays(fields, names),
            np.searchsorted(text_idx, np.arange(len(texts) + 1)),
        )

    shard_pos, block_pos, lengths = longest_matches.T
    text_idx = shard.owner[shard_pos]
    item_idx = items.owner[block_pos]
    fields = [
        block.item_ids.take(item_idx),
        block_pos - item_starts[item_idx],
        shard_pos - text_starts[text_idx],
        lengths,
    ]
    span_bounds = np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2).T
    span_text_idx = shard.owner[span_bounds[0]]
    spans = group_by_text(
        span_text_idx, list(span_bounds - text_starts[span_text_idx]), ("start", "end")
    )
    return words.counts, group_by_text(text_idx, fields, MATCH_FIELDS), spans


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans by sorting starts and ends, then finding gaps from an end to the next start."""

    def merge_sorted(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: (i == size(ends) - 1) | (end < get(starts, i + 1))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    starts = sort_array(spans["start"])
    ends = sort_array(spans["end"])
    return let(
        starts,
        lambda sorted_starts: let(
            ends, lambda sorted_ends: merge_sorted(sorted_starts, sorted_ends)
        ),
    )
