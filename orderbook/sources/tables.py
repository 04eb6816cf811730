"""Container for the input tables shared by all operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession

from orderbook.config import Codes
from orderbook.sources.schemas import EXTRACTS
from orderbook.sources.statistics import HotKeys, find_hot_keys

TableReader = Callable[[str], DataFrame]

FILES_PER_BATCH = 10_000


class Tables:
    """Lazily loaded billing tables and the reference codes used to interpret them."""

    billing_docs = property(itemgetter("billing_docs"))
    billing_lines = property(itemgetter("billing_lines"))
    instalments = property(itemgetter("instalments"))
    custom_fields = property(itemgetter("custom_fields"))
    action_links = property(itemgetter("action_links"))
    enrolment_links = property(itemgetter("enrolment_links"))
    parties = property(itemgetter("parties"))
    training_actions = property(itemgetter("training_actions"))
    products = property(itemgetter("products"))
    product_families = property(itemgetter("product_families"))
    code_lists = property(itemgetter("code_lists"))
    user_structures = property(itemgetter("user_structures"))

    def __init__(
        self,
        read_table: TableReader,
        codes: Codes | None = None,
        read_stream: TableReader | None = None,
    ) -> None:
        """Each reader maps a table name to a DataFrame, so any Spark source can be used."""
        self._open_table = cache(read_table)
        self._open_stream = read_stream
        self._sample = cache(self._find_hot_keys)
        self.codes = codes or Codes()
        self.folder: str | None = None

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        codes: Codes | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> Tables:
        """Read each table from ``<folder>/<table>.parquet`` (a file or folder) with its declared schema."""

        def read_table(name: str) -> DataFrame:
            return spark.read.schema(EXTRACTS[name].schema).parquet(
                extract_path(folder, name)
            )

        def read_stream(name: str) -> DataFrame:
            reader = spark.readStream.schema(EXTRACTS[name].schema).option(
                "maxFilesPerTrigger", files_per_batch
            )
            # The streaming file source needs a glob to read a single file, and skips old files by default.
            return reader.option("maxFileAge", "36500d").parquet(
                extract_path(folder, f"{{{name}}}")
            )

        tables = cls(read_table, codes, read_stream)
        tables.folder = folder
        return tables

    @classmethod
    def from_catalog(
        cls,
        spark: SparkSession,
        database: str | None = None,
        codes: Codes | None = None,
    ) -> Tables:
        """Read tables or views from ``database``, or by unqualified name if it is omitted."""
        prefix = f"{database}." if database else ""
        return cls(
            lambda name: spark.read.table(prefix + name).select(
                *EXTRACTS[name].schema.names
            ),
            codes,
            lambda name: spark.readStream.table(prefix + name).select(
                *EXTRACTS[name].schema.names
            ),
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream of appended rows."""
        if self._open_stream is None:
            raise ValueError("these tables cannot be read as streams")
        return self._open_stream(name)

    def hot_keys(self, name: str, join_key: str) -> HotKeys:
        """Return the hot values of a table's join key. Each table is sampled at most once for all its join keys."""
        return self._sample(name)[EXTRACTS[name].links.index(join_key)]

    def replace(self, **overrides: DataFrame) -> Tables:
        """Return a batch-only copy with the given tables overridden. Other tables are not resampled."""
        tables = self.subset(**overrides)
        tables._sample = cache(
            lambda name: (
                tables._find_hot_keys(name) if name in overrides else self._sample(name)
            )
        )
        return tables

    def subset(self, **overrides: DataFrame) -> Tables:
        """Like ``replace``, but for filtered tables, which can reuse the original tables' hot keys."""
        unknown = overrides.keys() - EXTRACTS.keys()
        if unknown:
            raise ValueError(f"not billing tables: {', '.join(sorted(unknown))}")
        tables = Tables(
            lambda name: overrides[name] if name in overrides else self[name],
            self.codes,
        )
        tables._sample = self._sample
        return tables

    def _find_hot_keys(self, name: str) -> list[HotKeys]:
        return find_hot_keys(self[name], EXTRACTS[name].links)


Source = str | Tables


def extract_path(folder: str, name: str) -> str:
    """Return the path of a table in an extract folder."""
    return f"{folder}/{name}.parquet"


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Return the tables for a job's ``source``, either an extract folder or an existing ``Tables`` instance."""
    return source if isinstance(source, Tables) else Tables.from_folder(spark, source)
