"""Statistics for join planning: input size estimates and hot key detection."""

from collections.abc import Callable, Sequence
from functools import cache, reduce
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    desc,
    isnull,
    lit,
    posexplode,
    when,
    xxhash64,
)

SAMPLE_FRACTION = 0.01
# A key is hot if its rows exceed this fraction of a shuffle partition. It is then salted into
# buckets of at most that size, so all hot keys combined add ten buckets per partition.
SALT_BUCKET_SHARE = 0.1

NULL_KEY = 0
# Null keys never match in a join, so salting them has no replication cost.
NULL_KEY_SALT_BUCKETS = 2**20

Key = str | Sequence[str]
# Returns the salt bucket count for each hot key's fingerprint. Lazy: no data is scanned until it is called.
HotKeys = Callable[[], dict[int, int]]


def largest_input_bytes(df: DataFrame) -> int:
    """Return the size of the largest source table of ``df``, from metadata. Unknown sizes are treated as very large.

    Spark's estimate for ``df`` itself is unreliable after a join, because it multiplies the input sizes.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Whether every table behind ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return largest_input_bytes(df) <= threshold


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def column_names(key: Key) -> list[str]:
    """Normalize a single-column or composite key to a list of column names."""
    return [key] if isinstance(key, str) else list(key)


def has_null(key: Key) -> Column:
    """Return a condition that is true if any key column is null, so the key cannot match in a join."""
    return reduce(or_, map(isnull, column_names(key)))


def fingerprint(key: Key) -> Column:
    """Hash the key columns to an odd integer, or return ``NULL_KEY`` if any of them is null."""
    return when(has_null(key), NULL_KEY).otherwise(
        xxhash64(*column_names(key)).bitwiseOR(1)
    )


def hot_keys(df: DataFrame, key: Key) -> HotKeys:
    """Lazily detect the hot values of a single join key in ``df``."""
    return find_hot_keys(df, [key])[0]


def include_null_key(get_hot_keys: HotKeys) -> HotKeys:
    """Add null to the hot keys, for a key that may be null after an outer join."""
    return lambda: get_hot_keys() | {NULL_KEY: NULL_KEY_SALT_BUCKETS}


def find_hot_keys(df: DataFrame, keys: Sequence[Key]) -> list[HotKeys]:
    """Lazily detect the hot values of several join keys from one sample. Broadcastable tables report none."""

    @cache
    def sample_hot_keys() -> list[tuple[int, int, int]]:
        if is_broadcastable(df):
            return []
        # Add a constant key to get the sample size, which is always the largest count.
        values = posexplode(array(*map(fingerprint, keys), lit(NULL_KEY))).alias(
            "position", "value"
        )
        counts = (
            df.sample(SAMPLE_FRACTION, seed=0)
            .select(values)
            .groupBy("position", "value")
            .count()
        )
        # At most n_buckets values per key can exceed the bucket size, so the limit never drops a hot key.
        n_buckets = ceil(get_shuffle_partitions(df.sparkSession) / SALT_BUCKET_SHARE)
        top_counts = (
            counts.filter(col("count") > 1)
            .orderBy(desc("count"))
            .take(n_buckets * len(keys) + 1)
        )
        sample_size = top_counts[0]["count"] if top_counts else 0
        bucket_size = max(sample_size / n_buckets, 1)
        return [
            (position, value, ceil(count / bucket_size))
            for position, value, count in top_counts
            if count > bucket_size
        ]

    def make_getter(key_index: int) -> HotKeys:
        return lambda: {
            value: buckets
            for position, value, buckets in sample_hot_keys()
            if position == key_index
        }

    return [make_getter(position) for position in range(len(keys))]
