"""Pack tokenised documents into as few training sequences as possible, without splitting those that fit.

Only the length histogram is collected to the driver. The packing plan built from it maps consecutive
rank ranges of each length to sequences. Each piece is then assigned a sequence based on its rank
among the pieces of the same length.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from orderbook.llm.batches import to_list_array, with_text_columns
from orderbook.llm.corpus import column_named, pack_columns, unpack_columns
from orderbook.llm.packing_plan import Recipe, plan_packing
from orderbook.llm.tokens import load_encoder, resolve_vocabulary_path
from orderbook.llm.words import sizes_to_bounds, positions_within_runs
from orderbook.operators.running import with_running_totals
from orderbook.sources.scratch import materialise

MAX_TOKENS = 1024
END_OF_DOCUMENT = 2
TOKENIZER_FILE = "byte_bpe_50k.json"


def pack_documents(
    docs: DataFrame, max_tokens: int = MAX_TOKENS, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into training sequences. See ``assemble_sequences`` for the output schema."""
    pieces = split_into_pieces(docs, max_tokens, tokenizer_path=tokenizer_path)
    return assemble_sequences(place_pieces(pieces, max_tokens))


def packing_layout(
    docs: DataFrame,
    max_tokens: int = MAX_TOKENS,
    tokenizer_path: str | None = None,
    *,
    with_ids: bool = False,
) -> DataFrame:
    """Return each piece's placement and an ``ids_crc32`` checksum. Omitting ``ids`` keeps the shuffle small."""
    pieces = split_into_pieces(
        docs, max_tokens, tokenizer_path=tokenizer_path
    ).withColumn("ids_crc32", crc32("ids"))
    placed = place_pieces(pieces if with_ids else pieces.drop("ids"), max_tokens)
    return placed.select(*placed.drop("ids").columns, "ids") if with_ids else placed


def split_into_pieces(
    docs: DataFrame,
    max_tokens: int = MAX_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split it if it exceeds ``max_tokens``, with the short piece first.

    Returns ``doc_id``, the 0-based ``piece`` index, its ``start`` in the document, its ``length``, and
    its ``ids`` as little-endian uint32. A null or empty text gives one piece containing only ``end_id``.
    Long texts are encoded in full before splitting. Each row is a document, even with a null or
    duplicate id. Other columns are ignored, and empty input returns no rows.
    """
    definition = resolve_vocabulary_path(tokenizer_path, TOKENIZER_FILE).read_text(
        encoding="utf-8"
    )
    split_fn = partial(
        _tokenize_and_split,
        docs.sparkSession.sparkContext.broadcast(definition),
        max_tokens,
        end_id,
    )
    schema = "pieces array<struct<piece int, start long, length long, ids binary>>"
    return with_text_columns(docs.select("doc_id", "text"), split_fn, schema).select(
        "doc_id", inline("pieces")
    )


def place_pieces(pieces: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Add a ``sequence_id`` and a contiguous ``offset`` to rows with a ``length`` of at most ``max_tokens``.

    Sequences are numbered from 0. Other columns are passed through, so omit ``ids`` to get only the
    layout. Ties are broken by a row hash, and duplicate rows are placed separately. A length that is
    null or out of range raises ``ValueError``. Existing columns with the output names are overwritten,
    and empty input returns no rows.
    """
    length = col("length")
    size = when(length.between(1, max_tokens), length).otherwise(0)
    tie_breaker = _row_hash(pieces).alias("draw")
    row_id = monotonically_increasing_id().alias("serial")
    indexed = materialise(
        pack_columns(pieces, "length", size.alias("size"), tie_breaker, row_id)
    )
    histogram = np.zeros(max_tokens + 1, np.int64)
    for size_class, count in indexed.groupBy("size").count().collect():
        histogram[size_class] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {max_tokens}")

    sort_keys = [col("draw"), col("serial")]
    ranked = with_running_totals(
        indexed.drop("row"), {"rank": lit(1)}, group_by=["size"], order_by=sort_keys
    )
    slots = broadcast(
        pieces.sparkSession.createDataFrame(_build_slot_table(plan_packing(histogram)))
    )
    slot_index = col("rank") - 1 - col("n_earlier")
    placed = ranked.join(slots, "size").filter(
        (slot_index >= 0) & (slot_index < col("n_pieces"))
    )
    placed = placed.withColumn(
        "sequence_id", col("first_sequence") + slot_index % col("n_sequences")
    )
    window = Window.partitionBy("sequence_id").orderBy(desc("size"), "rank")
    placements = placed.select(
        "serial", "sequence_id", (F.sum(length).over(window) - length).alias("offset")
    )
    return unpack_columns(
        indexed.join(placements, "serial"),
        sequence_id=col("sequence_id"),
        offset=col("offset"),
    )


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """Concatenate placed pieces into one row per ``sequence_id``, with ``ids``, ``n_tokens`` and ordered ``pieces``.

    Every piece is listed, even with a null or duplicate ``doc_id``. If any piece has null ``ids``, so
    does its sequence. Each group holds just one sequence, regardless of text length. Other columns are
    ignored, and empty input returns no rows.
    """
    placement = struct("doc_id", "piece", "offset", "length").alias("where")
    sorted_pieces = sort_array(collect_list(struct("offset", placement, "ids")))
    ids = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return placed.groupBy("sequence_id").agg(
        ids.alias("ids"),
        F.sum("length").alias("n_tokens"),
        sorted_pieces["where"].alias("pieces"),
    )


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns, casting maps and variants to strings because Spark cannot hash them directly."""
    columns = (
        (column_named(name), "map<" in dtype or "variant" in dtype)
        for name, dtype in df.dtypes
    )
    return xxhash64(
        *(
            column.cast("string") if needs_cast else column
            for column, needs_cast in columns
        )
    )


def _tokenize_and_split(
    definition: Broadcast, max_tokens: int, end_id: int, texts: pa.Array
) -> tuple[pa.Array]:
    encoded = list(map(load_encoder(definition.value), texts.to_pylist()))
    n_text_tokens = np.array(list(map(len, encoded)))
    ids = np.insert(np.concatenate(encoded), np.cumsum(n_text_tokens), end_id).astype(
        "<u4"
    )

    n_pieces = n_text_tokens // max_tokens + 1
    first_length = n_text_tokens % max_tokens + 1
    piece_index = positions_within_runs(n_pieces)
    end = np.repeat(first_length, n_pieces) + piece_index * max_tokens
    length = np.minimum(end, max_tokens)
    buffers = [
        None,
        pa.py_buffer(ids.itemsize * sizes_to_bounds(length)),
        pa.py_buffer(ids),
    ]
    id_bytes = pa.Array.from_buffers(pa.large_binary(), len(piece_index), buffers).cast(
        pa.binary()
    )
    fields = {
        "piece": piece_index.astype(np.int32),
        "start": end - length,
        "length": length,
        "ids": id_bytes,
    }
    return (
        to_list_array(
            pa.StructArray.from_arrays(list(fields.values()), list(fields)),
            sizes_to_bounds(n_pieces),
        ),
    )


def _build_slot_table(recipes: list[Recipe]) -> pa.Table:
    """Map piece ranks to sequences, with one row per recipe and size. The sequence capacity bounds the row count."""
    column_names = ["size", "n_earlier", "n_pieces", "first_sequence", "n_sequences"]
    rows, assigned_counts, first_sequence = [], {}, 0
    for repeats, sizes in recipes:
        for size, count in sizes.items():
            rows.append(
                (
                    size,
                    assigned_counts.get(size, 0),
                    repeats * count,
                    first_sequence,
                    repeats,
                )
            )
            assigned_counts[size] = assigned_counts.get(size, 0) + repeats * count
        first_sequence += repeats
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(column_names)).T), column_names
    )
