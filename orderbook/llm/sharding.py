"""Split a corpus into shards of near-equal byte size by range partitioning, using only built-in Spark functions.

Records are sorted by a hash of their text, which randomises their order and makes duplicates adjacent.
Keys are sampled in proportion to record size, and the sample quantiles become the range splitters.
Oversized ranges are sampled and split again. Once the size of every range is known, a range that
crosses a shard boundary is split exactly at that boundary. Sampling error therefore does not affect
balance, and the same rows always produce the same shards.

Ranges only parallelise the computation of byte offsets and slots, so duplicates may span ranges. A group
of duplicates is assigned to the shard containing its byte midpoint, unless it is larger than a shard.
"""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate, groupby
from math import ceil

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from orderbook.llm.corpus import (
    constant_array,
    pack_columns,
    unpack_columns,
    text_or_empty,
)
from orderbook.operators.joins import lookup
from orderbook.sources.scratch import Staging, materialise
from orderbook.sources.statistics import get_shuffle_partitions

N_SHARDS = 24
RECORD_OVERHEAD_BYTES = 8
SAMPLES_PER_RANGE = 16
# A range is oversized if it exceeds this multiple of the average size.
MAX_LOAD_FACTOR = 2

Position = tuple[int, int, int]
POSITION_FIELDS = ("key", "doc_id", "serial")


def with_shard_key_and_size(docs: DataFrame) -> DataFrame:
    """Add the columns ``assign_shards`` requires: ``size`` (UTF-8 text bytes plus 8) and ``shard_key`` (text hash)."""
    size = octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES
    return docs.withColumns({"size": size, "shard_key": xxhash64(text_or_empty())})


def assign_shards(records: DataFrame, n_shards: int = N_SHARDS) -> DataFrame:
    """Add a zero-based ``shard`` and a consecutive ``slot`` within it to the output of ``with_shard_key_and_size``.

    Duplicate texts share a shard unless their total size exceeds the average shard size, in which case
    they span several. A shard's size differs from the average by at most the largest record or unsplit
    duplicate group. With very few rows, shards may be empty. Null and empty texts count as duplicates
    of each other. Duplicates are ordered by ``doc_id``, nulls first, and identical rows get consecutive slots.

    Other columns are passed through, so drop the text first if only the assignments are needed. Existing
    ``shard`` and ``slot`` columns are overwritten. A text is never split, even if it is larger than a
    shard. Empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    n_partitions = get_shuffle_partitions(records.sparkSession)
    row_id = monotonically_increasing_id().alias("serial")
    indexed = materialise(
        pack_columns(records, "doc_id", "size", col("shard_key").alias("key"), row_id)
    )
    total_bytes = indexed.agg(F.sum("size")).first()[0] or 1
    doc_id_nulls_first = coalesce(
        col("doc_id").try_cast("long"), lit(-(2**63))
    ).alias("doc_id")
    positions = indexed.select(
        "serial",
        "key",
        "size",
        struct("key", doc_id_nulls_first, "serial").alias("position"),
    )
    splitters, range_stats = choose_splitters(
        positions, total_bytes / max(n_shards, n_partitions)
    )

    partitioned = positions.withColumn("range", range_index(splitters)).repartitionById(
        n_partitions, "range"
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end_offset = _range_offset(range_stats, "n_bytes") + F.sum("size").over(
        running_window
    )
    row_number = _range_offset(range_stats, "n_rows") + F.row_number().over(
        running_window
    )
    with Staging(records.sparkSession) as staging:
        offsets = staging.keep(
            partitioned.select(
                "serial",
                "key",
                "size",
                end_offset.alias("end"),
                row_number.alias("number"),
            )
        )
        unsplit_groups = staging.keep(
            _find_unsplit_groups(offsets, total_bytes / n_shards)
        )
        shard = floor(
            coalesce("middle", col("end") - col("size") / 2) / total_bytes * n_shards
        ).cast("int")
        assignments = lookup(offsets, unsplit_groups, "key", spread_by="serial")
        assignments = materialise(
            assignments.select("serial", shard.alias("shard"), "number")
        )
    shard_starts = broadcast(
        assignments.groupBy("shard").agg(F.min("number").alias("first"))
    )
    sharded = indexed.join(assignments.join(shard_starts, "shard"), "serial")
    return unpack_columns(
        sharded, shard=col("shard"), slot=col("number") - col("first")
    )


def write_shards(docs: DataFrame, path: str, n_shards: int = N_SHARDS) -> None:
    """Write documents as Parquet under ``path/shard=N``, with files and rows in slot order. ``path`` must not exist."""
    sharded = assign_shards(with_shard_key_and_size(docs), n_shards).drop("shard_key")
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def choose_splitters(
    df: DataFrame, range_bytes: float
) -> tuple[list[Position], list[Row]]:
    """Split ``(position, size, serial)`` rows until every range is within the size limit or holds a single position.

    Returns the splitters and per-range statistics. Each pass samples ``SAMPLES_PER_RANGE`` rows per
    output range, regardless of the input row count.
    """
    splitters: list[Position] = []
    bytes_per_sample = range_bytes / SAMPLES_PER_RANGE
    while True:
        with_range = df.withColumn("range", range_index(splitters))
        bound_aggs = [F.min("position").alias("first"), F.max("position").alias("last")]
        size_aggs = [F.sum("size").alias("n_bytes"), count("*").alias("n_rows")]
        range_stats = with_range.groupBy("range").agg(*size_aggs, *bound_aggs).collect()
        oversized = {
            r.range: r
            for r in range_stats
            if r.n_bytes > MAX_LOAD_FACTOR * range_bytes and r.first != r.last
        }
        if not oversized:
            return splitters, range_stats

        uniform = (
            shiftrightunsigned(xxhash64("serial", lit(len(splitters))), 11) / 2.0**53
        )
        sample_df = with_range.filter(
            (uniform * bytes_per_sample < col("size"))
            & col("range").isin(list(oversized))
        )
        sample = sorted(
            sample_df.select(
                "range",
                "position",
                greatest("size", lit(bytes_per_sample)).alias("weight"),
            ).collect()
        )
        samples_by_range = {
            range_id: list(rows)
            for range_id, rows in groupby(sample, key=lambda row: row.range)
        }
        for range_id, stats in oversized.items():
            # A splitter at the range's first position would have no effect, so move it to the next position.
            min_splitter = (*stats.first[:-1], stats.first[-1] + 1)
            quantiles = _quantiles(
                samples_by_range.get(range_id, []), ceil(stats.n_bytes / range_bytes)
            )
            splitters += {
                max(quantile, min_splitter) for quantile in quantiles or [min_splitter]
            }
        splitters.sort()


def range_index(splitters: Sequence[Position]) -> Column:
    """Count the sorted splitters at or below the row's ``position``, using binary search."""
    splitter_structs = (
        dict(zip(POSITION_FIELDS, splitter, strict=True)) for splitter in splitters
    )
    bounds = constant_array(
        splitter_structs,
        f"struct<{', '.join(f'{name} long' for name in POSITION_FIELDS)}>",
    )
    strides = lit([2**power for power in range(len(splitters).bit_length(), -1, -1)])

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(bounds, index + stride - 1) <= col("position"), index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), advance)


def _find_unsplit_groups(offsets: DataFrame, shard_bytes: float) -> DataFrame:
    """Return the byte midpoint (``middle``) of each duplicated ``key`` whose rows fit in one shard."""
    n_bytes = F.sum("size")
    midpoint = when(
        (count("*") > 1) & (n_bytes <= shard_bytes), F.max("end") - n_bytes / 2
    )
    return offsets.groupBy("key").agg(midpoint.alias("middle")).dropna()


def _quantiles(sample: Sequence[Row], n_parts: int) -> set[Position]:
    cumulative_weights = list(accumulate(row.weight for row in sample))
    thresholds = (
        cumulative_weights[-1] * part / n_parts
        for part in range(1, n_parts)
        if cumulative_weights
    )
    return {
        tuple(sample[bisect_left(cumulative_weights, threshold)].position)
        for threshold in thresholds
    }


def _range_offset(range_stats: Sequence[Row], metric: str) -> Column:
    totals = {stats.range: stats[metric] for stats in range_stats}
    offsets = accumulate(
        (totals.get(range_id, 0) for range_id in range(max(totals, default=0))),
        initial=0,
    )
    return constant_array(offsets, "long")[col("range")]
