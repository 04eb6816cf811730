"""Staging of intermediate results on storage shared by all executors.

Materialising a result truncates the lineage of iterative jobs, protects against executor loss,
and gives downstream plans accurate size statistics. Only folders created by this module are ever deleted.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from orderbook.sources.files import resolve_hadoop_path

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_active_scope: ContextVar[Staging | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder of our own under ``spark.checkpoint.dir``; it goes when the application ends."""
    folder = f"{_get_checkpoint_root(spark)}/orderbook-{purpose}-{uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def resolve_output_folder(spark: SparkSession, output_dir: str) -> str:
    """Return the fully qualified output path, since the catalog resolves relative paths against its warehouse."""
    if not output_dir:
        raise ValueError("an output folder is required")
    fs, hadoop_path = resolve_hadoop_path(spark, output_dir)
    return fs.makeQualified(hadoop_path).toString()


class Staging:
    """Context manager that stores a job's intermediate results and deletes them on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = create_scratch_folder(spark, "staging")

    def __enter__(self) -> Staging:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        fs, hadoop_path = resolve_hadoop_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to the staging folder and return a DataFrame that reads it back."""
        path = f"{self._folder}/{uuid4().hex}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to scratch storage so that lazily evaluated results can read from it.

    The data is retained until the enclosing ``scratch_scope`` exits or, without one, until the application ends.
    """
    return (_active_scope.get() or Staging(df.sparkSession)).keep(df)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged by jobs in this block on exit. Collect or write their results inside the block."""
    with Staging(spark) as staging:
        token = _active_scope.set(staging)
        try:
            yield
        finally:
            _active_scope.reset(token)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a query finishes instead of waiting for garbage collection.

    Use this when staging a small result from a large shuffle that will not be reused.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        # If cleanup was already enabled, the code that enabled it is responsible for resetting it.
        if previous_value != "true":
            spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all machines of the cluster share"
    )
