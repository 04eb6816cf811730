"""Parquet and CSV writers, with readers that round-trip their output.

Existing output is replaced only after the new write completes, and the previous output is archived.
"""

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from urllib.parse import unquote, urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from orderbook.sources.files import (
    list_entry_names,
    escape_glob,
    resolve_hadoop_path,
    move_folder,
)

# Part files, partition folders, and Spark's marker, checksum and temporary files.
SPARK_OUTPUT_PATTERN = re.compile(
    r"part-.*|\w+=.*|_SUCCESS|_temporary|__magic.*|\.spark-staging.*|\..*\.crc",
    re.DOTALL,
)
INTERNAL_ENTRY_PATTERN = re.compile(r"_pending-.*|_replaced")

# RFC 4180 in UTF-8: quotes are escaped by doubling and backslashes are literal. Whitespace is not trimmed.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_parquet(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Write Parquet to ``path``, replacing any previous output."""
    with replacing(rows.sparkSession, path) as folder:
        _writer_with_success_marker(rows).partitionBy(*partition_by).parquet(folder)


def write_table(rows: DataFrame, path: str, table_name: str) -> None:
    """Write with ``write_parquet`` and register the output in the catalog as ``table_name``."""
    spark = rows.sparkSession
    if (
        spark.catalog.tableExists(table_name)
        and spark.catalog.getTable(table_name).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{table_name} is not an earlier result and will not be replaced: the catalog manages its files"
        )
    write_parquet(rows, path)
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": table_name})
    spark.catalog.createTable(table_name, path, "parquet", rows.schema)
    spark.catalog.refreshTable(table_name)


def read_parquet(path: str, *, like: DataFrame) -> DataFrame:
    """Read Parquet with the schema and column order of ``like``, including partition columns."""
    return (
        like.sparkSession.read.schema(like.schema)
        .parquet(escape_glob(path))
        .select(*like.columns)
    )


def write_csv(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Write CSV to ``path``, replacing any previous output. Nulls become empty fields and empty strings ``""``."""
    with replacing(rows.sparkSession, path) as folder:
        _writer_with_success_marker(rows).options(**CSV_OPTIONS).partitionBy(
            *partition_by
        ).csv(folder)


def read_csv(path: str, *, like: DataFrame) -> DataFrame:
    """Read all ``write_csv`` output under ``path``, failing if a header or row does not match the schema of ``like``."""
    return (
        like.sparkSession.read.schema(like.schema)
        .options(
            **CSV_OPTIONS,
            multiLine=True,
            recursiveFileLookup=True,
            enforceSchema=False,
            mode="FAILFAST",
        )
        # Spark reads any string equal to nullValue as null, so use a sentinel that won't occur in the data.
        .option("nullValue", uuid4().hex)
        .csv(escape_glob(path))
    )


@contextmanager
def replacing(
    spark: SparkSession, path: str, *, hide_first: bool = False
) -> Iterator[str]:
    """Yield the folder to write to in order to safely replace the output at ``path``.

    If output already exists, this is a hidden sibling staging folder. On success, the previous
    output is archived under ``_replaced``, which Spark's readers ignore, and the whole staging folder
    is moved to ``path``, leaving no stale partitions. If the staged write fails, ``path`` is
    unchanged. With ``hide_first``, the initial write is staged as well.
    """
    entries = list_entry_names(spark, path)
    if unexpected := [
        name
        for name in entries
        if not SPARK_OUTPUT_PATTERN.fullmatch(name)
        and not INTERNAL_ENTRY_PATTERN.fullmatch(name)
    ]:
        raise ValueError(
            f"{path} is not an earlier result and will not be replaced: it holds {unexpected[0]}"
        )
    if not entries and not hide_first:
        yield path
        return

    parent, _, name = path.rpartition("/")
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    staging_path = f"{parent}/_pending-{run_id}"
    try:
        yield staging_path
    except BaseException:
        file_system, hadoop_path = resolve_hadoop_path(spark, staging_path)
        file_system.delete(hadoop_path, True)
        raise
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        move_folder(spark, path, f"{parent}/_replaced/{run_id}/{name}")
    move_folder(spark, staging_path, path)
    spark.catalog.refreshByPath(path)


def require_no_input_overlap(path: str, inputs: Iterable[DataFrame]) -> None:
    """Raise if any of ``inputs`` reads files under the output ``path``, which must be absolute."""
    output_uri = urlsplit(path, allow_fragments=False)
    for df in inputs:
        for file_uri in map(urlsplit, df.inputFiles()):
            if file_uri.netloc == output_uri.netloc and unquote(
                file_uri.path
            ).startswith(f"{output_uri.path}/"):
                raise ValueError(
                    f"{path} holds this run's input and will not be replaced: give another output folder"
                )


def _writer_with_success_marker(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that emits a ``_SUCCESS`` marker. The target folder must be new or empty."""
    return rows.write.mode("append").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
