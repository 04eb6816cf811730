"""Skew-aware joins and group totals.

Billing data has many hot keys: a framework order's line, a pooled invoice, a regional funder,
and null. They are detected by sampling, and their rows are salted across many tasks. Sampling
affects only partitioning, never the result.

Spark's built-in skew handling is not enough here. It splits neither a window nor a join whose other
side comes directly from an aggregation.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

from orderbook.sources import statistics
from orderbook.sources.statistics import HotKeys, Key, column_names

CATALOGUE_LIMIT_BYTES = 2 * 2**20
# Bloom filter size in 64-bit words. With ten million ids, it still rejects about 90% of non-matching rows.
BLOOM_FILTER_WORDS = 2**20


def catalogue(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a reference table (code lists, products, grants) if it is within the size limit.

    Above the limit, the join is left to Spark, which shuffles and splits skewed partitions.
    """
    return (
        broadcast(rows)
        if statistics.largest_input_bytes(rows) <= CATALOGUE_LIMIT_BYTES
        else rows
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Key,
    how: str = "left",
    *,
    spread_by: Key,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run a one-off ``SkewedKey.lookup``. Without ``hot``, ``rows`` is sampled, so it should be cheap to compute."""
    return SkewedKey(
        on, spread_by=spread_by, hot=hot or statistics.hot_keys(rows, on)
    ).lookup(rows, table, how)


def sparse_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    how: str = "left",
    *,
    spread_by: Key,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run a ``lookup`` on wide rows that rarely match. Most skip the shuffle, at the cost of an extra scan."""
    if statistics.is_broadcastable(table):
        return lookup(rows, table, on, how, spread_by=spread_by)
    keys = table.select(on)
    hot = hot or statistics.hot_keys(rows, on)
    joined = lookup(
        apply_bloom_filter(rows, on, keys), table, on, how, spread_by=spread_by, hot=hot
    )
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        apply_bloom_filter(rows, on, keys, "left_anti"), allowMissingColumns=True
    )


def apply_bloom_filter(
    rows: DataFrame, on: str, ids: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the rows whose ``on`` value is in ``ids``, plus a few false positives, without shuffling them.

    ``left_anti`` returns the complement. The ids are broadcast as a Bloom filter of at most
    ``BLOOM_FILTER_WORDS`` rows, regardless of how many ids there are.
    """

    def word_index(col_name: str) -> Column:
        return pmod(xxhash64(col_name), lit(BLOOM_FILTER_WORDS))

    def bit_mask(col_name: str) -> Column:
        return expr(
            f"shiftleft(1L, hash({col_name})) | shiftleft(1L, shiftright(hash({col_name}), 6))"
        )

    (id_column,) = ids.columns
    bloom_filter = ids.groupBy(word_index(id_column).alias("_word")).agg(
        bit_or(bit_mask(id_column)).alias("_bits")
    )
    might_contain = col("_bits").bitwiseAND(bit_mask(on)) == bit_mask(on)
    return rows.join(
        broadcast(bloom_filter), (word_index(on) == col("_word")) & might_contain, how
    )


class SkewedKey:
    """A join or grouping key whose hot values are salted across many tasks.

    The salt stays an expression and is never added to the rows as a column, so that successive
    operations on the same key share one shuffle.

    Args:
        on: The key column or columns.
        spread_by: Columns that vary among the rows of one key. The salt is their hash, so
            partitioning is deterministic across task retries.
        hot: The key's hot values.
    """

    def __init__(self, on: Key, *, spread_by: Key, hot: HotKeys) -> None:
        self._on = column_names(on)
        self._spread_by = column_names(spread_by)
        self._hot = hot

    def lookup(self, rows: DataFrame, table: DataFrame, how: str = "left") -> DataFrame:
        """Join ``rows`` to a ``table`` with one row per key; ``how`` is left, inner, semi or anti.

        A small table is broadcast. Otherwise both sides are shuffled, and the table's row for a
        hot key is replicated once per salt value.
        """
        if statistics.is_broadcastable(table):
            return rows.join(broadcast(table), self._on, how)
        if not self._hot():
            return rows.join(table, self._on, how)
        salts = sequence(lit(0), self._n_salts - 1)
        key_aliases = {name: f"_key_{name}" for name in self._on}
        salted_table = table.withColumn("_salt", explode(salts)).withColumnsRenamed(
            key_aliases
        )
        key_conditions = [
            col(name) == col(alias) for name, alias in key_aliases.items()
        ]
        joined = rows.join(
            salted_table, [*key_conditions, self._salt == col("_salt")], how
        )
        return joined.drop("_salt", *key_aliases.values())

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``rows`` into those that are safe to group by key and those with hot keys.

        ``rows`` must not have null keys. The second result is ``None`` if no non-null key is hot.
        """
        if set(self._hot()) <= {statistics.NULL_KEY}:
            return rows, None
        # Use a join: Spark would propagate a filter to every table later joined on this key, preventing scan reuse.
        hot_fingerprints = broadcast(
            rows.sparkSession.range(1).select(
                explode(lit(list(self._hot()))).alias("_hot")
            )
        )
        is_hot = statistics.fingerprint(self._on) == col("_hot")
        return rows.join(hot_fingerprints, is_hot, "left_anti"), rows.join(
            hot_fingerprints, is_hot, "left_semi"
        )

    def with_totals(
        self, rows: DataFrame, totals: Mapping[str, Column], per: Sequence[str] = ()
    ) -> DataFrame:
        """Add the per-key sums of ``totals`` to each row. The sums are null for a null key.

        ``per`` lists extra grouping columns, which must be non-null and low-cardinality, such as a year.
        Non-skewed keys are summed with a window. Hot keys are aggregated separately, and the result,
        which is small because hot keys are few, is broadcast.
        """
        partition_columns = [*self._on, self._salt] if self._hot() else self._on
        window = Window.partitionBy(*partition_columns, *per)
        has_key = ~statistics.has_null(self._on)
        window_sums = {
            name: when(has_key, F.sum(value).over(window))
            for name, value in totals.items()
        }
        with_sums = rows.repartition(*partition_columns).withColumns(window_sums)
        if set(self._hot()) <= {statistics.NULL_KEY}:
            return with_sums

        hot_sums = (
            F.sum(value).alias(f"_hot_{name}") for name, value in totals.items()
        )
        hot_groups = (
            rows.filter(has_key & (self._n_salts > 1))
            .groupBy(*self._on, *per)
            .agg(*hot_sums)
        )
        return with_sums.join(broadcast(hot_groups), [*self._on, *per], "left").select(
            *rows.columns,
            *(coalesce(f"_hot_{name}", name).alias(name) for name in totals),
        )

    @cached_property
    def _n_salts(self) -> Column:
        """Number of salt buckets, 1 for a non-skewed key. ``isin`` runs first because Spark's map lookup is linear."""
        hot = self._hot()
        fingerprint = statistics.fingerprint(self._on)
        salt_counts = map_from_arrays(
            lit(list(hot)).cast("array<long>"), lit(list(hot.values()))
        )
        return when(fingerprint.isin(list(hot)), salt_counts[fingerprint]).otherwise(1)

    @cached_property
    def _salt(self) -> Column:
        return pmod(F.hash(*self._spread_by), self._n_salts)
