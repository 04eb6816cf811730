"""Versioned tables on plain Parquet, with one folder per version, for idempotent and restartable jobs.

A version is committed once Spark writes its success marker, so an interrupted write leaves the
table unchanged. Committed versions are never rewritten or deleted. Assumes a single writer.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from heapq import nlargest
from itertools import chain, pairwise
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, max_by, struct, when
from pyspark.sql.types import StructType

from orderbook.operators.joins import lookup
from orderbook.sources.files import list_committed_folders, escape_glob
from orderbook.sources.sinks import write_parquet

DELETED_COLUMN = "is_deleted"
# IDs are grouped into equal-width buckets, then merged across the smallest gaps into at most MAX_ID_RANGES ranges.
N_ID_BUCKETS = 4096
MAX_ID_RANGES = 32

RowFilter = Callable[[DataFrame], DataFrame]


class AppendOnlyTable:
    """An append-only table whose writes are idempotent per version."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._partition_by = partition_by

    def versions(self, max_version: int | None = None) -> list[int]:
        """Return the committed version numbers in ascending order."""
        committed = (
            int(name.removeprefix("version="))
            for name in list_committed_folders(self._spark, self._path)
        )
        return sorted(
            version
            for version in committed
            if max_version is None or version <= max_version
        )

    def append(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as ``version``, unless that version is already committed."""
        if version in self.versions():
            return
        typed_df = df.select(
            *(col(field.name).cast(field.dataType) for field in self._schema)
        )
        write_parquet(typed_df, f"{self._path}/version={version}", *self._partition_by)

    def read(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the given ``versions`` (default: all), including a ``version`` column."""
        versions = self.versions() if versions is None else versions
        schema = StructType(list(self._schema)).add("version", "long")
        if not versions:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self._spark.range(0).select(*null_columns)
        folders = (
            f"{escape_glob(self._path)}/version={version}" for version in versions
        )
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._path)
            .parquet(*folders)
        )


class KeyedTable:
    """A merge-on-read table with one row per ``key``, where each version stores only the changed rows.

    Key matching is null-safe. Compaction is tiered: every ``fan_in`` versions are compacted into one,
    as are every ``fan_in`` of those, and so on. This keeps read and write amplification logarithmic.
    Files are sorted by key to enable data skipping on key lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        fan_in: int = 8,
    ) -> None:
        self.path = path
        self._columns = schema.names
        self._key = list(key)
        self._values = [name for name in schema.names if name not in key]
        self._fan_in = fan_in
        change_schema = StructType(list(schema)).add(DELETED_COLUMN, "boolean")
        self._changes = AppendOnlyTable(spark, f"{path}/changes", change_schema)
        self._combined = AppendOnlyTable(
            spark, f"{path}/combined_by_{fan_in}", change_schema
        )

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max(self._changes.versions(), default=-1)

    def read(
        self, version: int | None = None, only: RowFilter | None = None
    ) -> DataFrame:
        """Read a snapshot as of ``version`` (default: latest). Later commits do not affect the result.

        ``only`` is a filter on the key columns, applied before versions are merged.
        """
        latest = self._newest(
            0, self.latest_version() if version is None else version, only
        )
        return latest.filter(~col(DELETED_COLUMN)).select(*self._columns)

    def commit(self, changes: DataFrame, version: int) -> None:
        """Upsert ``changes``, one row per key, as a new ``version``. Rows with ``DELETED_COLUMN`` set delete their key."""
        if version <= self.latest_version():
            raise ValueError(f"{self.path} is already at version {version} or later")
        self._changes.append(
            _with_deleted_flag(changes).sortWithinPartitions(*self._key), version
        )
        if (start_version := self._first_combined_with(version)) < version:
            # Tombstones are only needed if there are versions older than the compacted range.
            compacted = self._newest(start_version, version).filter(
                ~col(DELETED_COLUMN) | lit(start_version > 0)
            )
            self._combined.append(compacted.orderBy(*self._key), version)

    def commit_once(self, changes: DataFrame, version: int) -> None:
        """Idempotent ``commit``: do nothing if a previous attempt already committed ``version``."""
        if version > self.latest_version():
            self.commit(changes, version)

    def merge(self, source_df: DataFrame) -> DataFrame:
        """Sync the table to ``source_df``, writing only the changed rows.

        Returns every key, old or new, with its ``change_type`` (insert, update, delete or keep) and
        its values after the merge.
        """
        previous_version = self.latest_version()
        target_df = self.read(previous_version)
        changes = self._compare(target_df, source_df).filter(
            col("change_type") != "keep"
        )
        self.commit(
            changes.withColumn(DELETED_COLUMN, col("change_type") == "delete"),
            previous_version + 1,
        )
        return self._compare(target_df, self.read(previous_version + 1))

    def _compare(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        key = struct(*self._key).alias("key")
        values = struct(*self._values)
        joined = old_df.select(key, values.alias("old")).join(
            new_df.select(key, values.alias("new")), "key", "full"
        )
        change_type = (
            when(col("old").isNull(), "insert")
            .when(col("new").isNull(), "delete")
            .when(col("old") == col("new"), "keep")
            .otherwise("update")
        )
        return joined.select("key.*", change_type.alias("change_type"), "new.*")

    def _newest(
        self, start_version: int, end_version: int, only: RowFilter | None = None
    ) -> DataFrame:
        """Return the latest change per key in the inclusive version range, reading as few folders as possible."""
        all_compacted = set(self._combined.versions(end_version))
        compacted = []
        uncompacted = []
        for version in reversed(self._changes.versions(end_version)):
            if start_version <= version <= end_version and version in all_compacted:
                compacted.append(version)
                end_version = self._first_combined_with(version) - 1
            elif start_version <= version <= end_version:
                uncompacted.append(version)
        changes = self._changes.read(uncompacted).unionByName(
            self._combined.read(compacted)
        )
        changes = changes if only is None else only(changes)
        if len(uncompacted + compacted) <= 1:
            return changes
        latest = max_by(struct(*self._values, DELETED_COLUMN), "version")
        return (
            changes.groupBy(*self._key)
            .agg(latest.alias("newest"))
            .select(*self._key, "newest.*")
        )

    def _first_combined_with(self, version: int) -> int:
        span = 1
        while (version + 1) % (span * self._fan_in) == 0:
            span *= self._fan_in
        return version + 1 - span


def build_id_filter(ids: DataFrame, *, spread_by: str) -> RowFilter:
    """Build a filter that semi-joins rows to ``ids``, which must contain only the join key and be cheap to read.

    In addition to the exact join, a few range predicates covering the IDs are pushed down to the scan.
    """
    (id_column,) = ids.columns
    min_id, max_id = ids.agg(F.min(id_column), F.max(id_column)).first()
    if min_id is None:
        return lambda df: df.limit(0)
    bucket = floor(
        (col(id_column).cast("double") - min_id)
        * (N_ID_BUCKETS / (max_id - min_id + 1))
    )
    ranges = sorted(
        row[1:]
        for row in ids.dropna()
        .groupBy(bucket)
        .agg(F.min(id_column), F.max(id_column))
        .collect()
    )
    gaps = [(end, start) for (_, end), (start, _) in pairwise(ranges)]
    bounds = [
        min_id,
        *chain(
            *sorted(nlargest(MAX_ID_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0]))
        ),
        max_id,
    ]
    in_range = reduce(or_, map(col(id_column).between, bounds[::2], bounds[1::2]))
    return lambda df: lookup(
        df.filter(in_range), ids.distinct(), id_column, "left_semi", spread_by=spread_by
    )


def _with_deleted_flag(df: DataFrame) -> DataFrame:
    return (
        df
        if DELETED_COLUMN in df.columns
        else df.withColumn(DELETED_COLUMN, lit(False))
    )
