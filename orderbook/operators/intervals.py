"""Detect overlapping date intervals without a pairwise self-join.

Two periods overlap when they start on the same day, or when one starts in the other's tail, defined
as ``(first_day, last_day]``. Each tail is decomposed into dyadic blocks, at most two per level, where
a block of level ``h`` is an aligned range of ``2**h`` days. A start day falls in one block per level.
Every tail in a block contains every start day in it, so a count and a minimum per block are enough.
The cost is the number of periods times the logarithm of their length, regardless of how many overlap.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    least,
    length,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from orderbook.functions.money import zero_if_null
from orderbook.operators.joins import lookup
from orderbook.sources.scratch import Staging, materialise
from orderbook.sources.statistics import hot_keys


def find_overlaps(periods: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return the periods that overlap another in their group, with ``n_overlaps`` and the minimum ``other_id``.

    ``periods`` must have a unique ``id``, non-null ``group_by`` columns, and inclusive date bounds
    with ``first_day <= last_day``.
    """
    interval_key = [*group_by, "first_day", "last_day"]
    with Staging(periods.sparkSession) as staging:
        epoch_periods = staging.keep(
            periods.withColumns(
                {name: unix_date(name) for name in ("first_day", "last_day")}
            )
        )
        candidates = staging.keep(_drop_singleton_groups(epoch_periods, group_by))
        blocks = staging.keep(_split_into_blocks(candidates, interval_key))

        overlaps = _with_same_start_overlaps(candidates, [*group_by, "first_day"])
        overlaps = lookup(
            overlaps,
            _count_different_start_overlaps(blocks, group_by, interval_key),
            interval_key,
            spread_by="id",
            hot=hot_keys(candidates, interval_key),
        )
        overlap_counts = overlaps.select(
            "id",
            *group_by,
            (col("n_same_start") + zero_if_null("n_other_start")).alias("n_overlaps"),
            least("same_start_id", "other_start_id").alias("other_id"),
        )
        return materialise(overlap_counts.filter(col("n_overlaps") > 0))


def _drop_singleton_groups(periods: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Drop groups with a single period and add ``top_level``, the highest block level each group needs."""
    max_tail_length = F.max(col("last_day") - col("first_day"))
    top_level = length(F.bin(max_tail_length)) - 1
    group_stats = periods.groupBy(*group_by).agg(
        count("*").alias("n"), top_level.alias("top_level")
    )
    return lookup(
        periods,
        group_stats.filter(col("n") > 1).drop("n"),
        group_by,
        "inner",
        spread_by="id",
    )


def _with_same_start_overlaps(
    periods: DataFrame, start_key: Sequence[str]
) -> DataFrame:
    """Add the count and minimum id of the other periods that start on the same day."""
    start_stats = periods.groupBy(*start_key).agg(
        (count("*") - 1).alias("n_same_start"), F.min("id").alias("lowest")
    )
    with_stats = lookup(periods, start_stats, start_key, "inner", spread_by="id")
    is_not_min_id = col("id") != col("lowest")
    second_min_ids = (
        with_stats.filter(is_not_min_id)
        .groupBy(col("lowest").alias("id"))
        .agg(F.min("id").alias("second"))
    )
    other_id = when(is_not_min_id, col("lowest")).otherwise(col("second"))
    return with_stats.join(second_min_ids, "id", "left").withColumn(
        "same_start_id", other_id
    )


def _split_into_blocks(periods: DataFrame, interval_key: Sequence[str]) -> DataFrame:
    """Explode each distinct period into the blocks that contain its start day and those that cover its tail."""
    distinct_periods = periods.groupBy(*interval_key, "top_level").agg(
        count("*").alias("n"), F.min("id").alias("lowest")
    )
    levels = distinct_periods.withColumn(
        "level", explode(sequence(lit(0), "top_level"))
    )

    start_block = expr("shiftright(first_day, level)")
    # The tail fully covers blocks [tail_start, tail_end). All but the unpaired ones at
    # either edge merge into blocks of the next level.
    tail_start = start_block + 1
    tail_end = expr("shiftright(last_day + 1, level)")
    candidates = array(
        _block_struct(start_block, is_tail=False),
        _block_struct(
            when((tail_start < tail_end) & (tail_start.bitwiseAND(1) == 1), tail_start),
            is_tail=True,
        ),
        _block_struct(
            when((tail_start < tail_end) & (tail_end.bitwiseAND(1) == 1), tail_end - 1),
            is_tail=True,
        ),
    )
    return levels.select(
        *interval_key, "n", "lowest", "level", inline(candidates)
    ).filter(col("block").isNotNull())


def _block_struct(block_index: Column, *, is_tail: bool) -> Column:
    return struct(block_index.alias("block"), lit(is_tail).alias("is_tail"))


def _count_different_start_overlaps(
    blocks: DataFrame, group_by: Sequence[str], interval_key: Sequence[str]
) -> DataFrame:
    """Return, per distinct period, the count and minimum id of overlapping periods with a different start day."""
    block_key = [*group_by, "level", "block", "is_tail"]
    block_stats = blocks.groupBy(*block_key).agg(
        F.sum("n").alias("n_met"), F.min("lowest").alias("lowest_met")
    )
    matched = lookup(
        blocks,
        block_stats.withColumn("is_tail", ~col("is_tail")),
        block_key,
        "inner",
        spread_by="lowest",
    )
    return matched.groupBy(*interval_key).agg(
        F.sum("n_met").alias("n_other_start"),
        F.min("lowest_met").alias("other_start_id"),
    )
