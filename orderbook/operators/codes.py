"""Decode ids by looking them up in the code lists."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderbook.operators.joins import catalogue
from orderbook.sources.tables import Tables

Kind = Literal["constant", "family", "site", "structure"]


def code_list(tables: Tables, kind: Kind) -> DataFrame:
    """Return the code list entries of the given kind, one row per ``entry_id``."""
    return tables.code_lists.filter(col("kind") == kind)


def decode(
    tables: Tables, df: DataFrame, kind: Kind, id_column: str, **columns: str
) -> DataFrame:
    """Left join a code list on ``id_column``, adding each ``new_name="entry column"`` (null if unmatched)."""
    entries = (
        code_list(tables, kind)
        .selectExpr("entry_id", *columns.values())
        .toDF(id_column, *columns)
    )
    return df.join(catalogue(entries), id_column, "left")
