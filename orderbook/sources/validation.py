"""Schema and primary key validation for input extracts."""

import secrets
from functools import reduce
from operator import or_

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructField, StructType

from orderbook.sources.schemas import EXTRACTS, ID, INT, TIMESTAMP, MONEY, TEXT
from orderbook.sources.tables import Tables, extract_path


class ExtractValidationError(ValueError):
    """Raised when an extract fails schema or key validation."""


def read_stored_schema(spark: SparkSession, folder: str, name: str) -> StructType:
    """Return the merged schema of an extract's files. Raise if they are missing, unreadable or have conflicting types."""
    try:
        return spark.read.parquet(extract_path(folder, name), mergeSchema=True).schema
    except (PySparkException, Py4JJavaError) as exc:
        raise ExtractValidationError(
            f"{name}: its files are missing, unreadable or of conflicting types"
        ) from exc


def check_schema(name: str, actual_schema: StructType) -> None:
    """Raise if a declared column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {field.name.lower(): field.dataType for field in actual_schema}
    errors = []
    for field in EXTRACTS[name].schema:
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            errors.append(
                f"column {field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise ExtractValidationError(f"{name}: {'; '.join(errors)}")


def check_file_columns(spark: SparkSession, folder: str, name: str) -> None:
    """Raise if any non-empty file lacks a declared column, which would otherwise be read as nulls.

    Missing columns default to a random sentinel value far outside the range of real data.
    Executors filter for the sentinel, and Parquet statistics let them skip most of each valid file.
    """
    nonce = secrets.randbelow(2**30)
    sentinels = {
        ID: f"{nonce - 2**63}L",
        INT: f"{nonce - 2**31}",
        MONEY: f"-999999{nonce:010}.99",
        TIMESTAMP: f"TIMESTAMP_NTZ '9999-12-30 01:02:{nonce % 60:02}.{nonce % 10**6:06}'",
        TEXT: f"'\U0010ffff{nonce}'",
    }
    schema = EXTRACTS[name].schema
    sentinel_fields = [
        StructField(
            f.name, f.dataType, metadata={"EXISTS_DEFAULT": sentinels[f.dataType]}
        )
        for f in schema
    ]
    is_missing = {
        field.name: col(field.name) == expr(sentinels[field.dataType])
        for field in schema
    }
    missing_column = coalesce(*map(when, is_missing.values(), is_missing))
    df = spark.read.schema(StructType(sentinel_fields)).parquet(
        extract_path(folder, name)
    )
    example = (
        df.filter(reduce(or_, is_missing.values()))
        .select(missing_column, "_metadata.file_path")
        .first()
    )
    if example:
        raise ExtractValidationError(
            f"{name}: column {example[0]} is missing from {example[1]}"
        )


def check_keys(tables: Tables) -> None:
    """Raise if any table has null or duplicate primary keys, reporting one example per table."""
    violations = (
        _find_invalid_keys(name, tables[name], extract.key)
        for name, extract in EXTRACTS.items()
        if extract.key
    )
    examples = (
        reduce(DataFrame.union, violations)
        .groupBy("table")
        .agg(F.min("problem").alias("problem"))
        .collect()
    )
    if examples:
        raise ExtractValidationError(
            "; ".join(sorted(f"{row.table}: {row.problem}" for row in examples))
        )


def _find_invalid_keys(name: str, df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    is_null = reduce(or_, (col(column).isNull() for column in key))
    duplicate_message = format_string("key %s is repeated", to_json(struct(*key)))
    error_message = when(is_null, f"key {', '.join(key)} is null").otherwise(
        duplicate_message
    )
    invalid_keys = df.groupBy(*key).count().filter(is_null | (col("count") > 1))
    return invalid_keys.select(lit(name).alias("table"), error_message.alias("problem"))
