"""Column expressions and DataFrame helpers shared by the text operators."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    crc32,
    from_json,
    inline,
    lit,
    sha2,
    shiftrightunsigned,
    substring,
    transform,
    unhex,
    xxhash64,
)

from orderbook.operators.joins import lookup, sparse_lookup
from orderbook.sources.scratch import Staging, materialise


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def text_digest() -> Column:
    """Return a 128-bit hash of the text, usable as a join key even when ids are null or duplicated."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


def in_fold(n_folds: int, fold: int, id_col: str = "doc_id") -> Column:
    """Check whether the CRC-32 of the id string modulo ``n_folds`` equals ``fold``. Null ids are in no fold."""
    return (crc32(col(id_col).cast("string")) % n_folds).eqNullSafe(fold)


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns with the same names.

    Using a generator evaluates the struct once per row, however often its fields are selected or filtered on.
    """
    fields = inline(array(struct))
    retained_cols = df.drop(*df.select(fields).columns).columns
    return df.select(*map(column_named, retained_cols), fields)


def column_named(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def pack_columns(df: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and select ``working_cols`` next to it."""
    return df.select(F.struct("*").alias("row"), *working_cols)


def unpack_columns(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the columns nested by ``pack_columns`` and append ``result_cols``, replacing any with the same names."""
    retained_names = df.select("row.*").drop(*result_cols).columns
    original_cols = (col("row").getField(name).alias(name) for name in retained_names)
    return df.select(
        *original_cols, *(value.alias(name) for name, value in result_cols.items())
    )


def key_by_digest(docs: DataFrame) -> DataFrame:
    """Apply ``pack_columns`` to the documents, with ``digest`` and ``doc_id`` as top-level columns."""
    return pack_columns(docs, text_digest().alias("digest"), "doc_id")


def join_by_digest(docs: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Pack the documents and left-join ``lookup_df``, which has one row per ``digest`` for a minority of texts.

    Most unmatched texts skip the shuffle, and heavily duplicated texts are salted.
    """
    return sparse_lookup(key_by_digest(docs), lookup_df, "digest", spread_by="doc_id")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding per-element evaluation inside array functions."""
    return transform(array(value), lambda bound: body(bound))[0]


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in a single call, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def balanced_sample(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct, non-null ``(doc_id, label)`` rows, balanced across labels.

    Rows are sampled by a hash of their id, and rare labels keep all their rows. ``label_rows`` is the
    label's row count before sampling.
    """
    with Staging(labels.sparkSession) as staging:
        valid_labels = staging.keep(
            labels.select("doc_id", "label").dropna().distinct()
        )
        label_counts = staging.keep(
            valid_labels.groupBy("label").agg(count("*").alias("label_rows"))
        )
        # Approximate rank of each row in a random ordering of its label's rows.
        rank = shiftrightunsigned(xxhash64("doc_id"), 11) / 2.0**53 * col("label_rows")
        candidates = lookup(
            valid_labels, label_counts, "label", spread_by="doc_id"
        ).filter(rank <= max_rows)
        return materialise(candidates.orderBy(rank, "doc_id", "label").limit(max_rows))
