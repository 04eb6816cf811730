"""Utilities for applying NumPy functions to a text column in size-bounded slices."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import orderbook
from orderbook.llm.corpus import text_or_empty, with_fields
from orderbook.sources.files import resolve_hadoop_path
from orderbook.sources.scratch import create_scratch_folder

# Intermediate arrays use tens of bytes of memory per byte of text.
SLICE_BYTES = 2**20


def with_text_columns(
    docs: DataFrame,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each slice of texts, treating nulls as empty."""
    ship_package(docs.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def to_struct_array(columns: Sequence) -> pa.Array:
        arrays = [
            pa.array(column, field.type)
            for column, field in zip(columns, fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    @arrow_udf(result_type)
    def compute_text_columns(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_struct_array(compute(texts[chunk]))
                for chunk in text_slices(texts, slice_bytes)
            ]
        )

    return with_fields(docs, compute_text_columns(text_or_empty()))


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return contiguous slices of whole texts, each exceeding ``slice_bytes`` by at most one text."""
    return weighted_slices(pc.binary_length(texts).to_numpy() + 1, slice_bytes)


def weighted_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return contiguous slices whose total weight exceeds ``limit`` by at most one item."""
    slice_ids = (np.cumsum(weights, dtype=np.int64) - weights) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@cache
def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the Python workers so it does not have to be installed on executors."""
    package_dir = Path(orderbook.__file__).parent
    if not package_dir.is_dir():
        return  # Imported from an archive that spark-submit has already distributed to the workers.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    path = f"{create_scratch_folder(spark, 'code')}/orderbook-{uuid4().hex}.zip"
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(file_system.makeQualified(hadoop_path).toString())
