"""Generate near-duplicate candidates from PartEnum signatures.

Signature frequencies are counted across the corpus. Each text keeps just enough of its rarest signatures
to guarantee sharing one with any near duplicate (prefix filtering). Texts that keep the same one are connected.

A ``signing`` id identifies one row's text in one size band. Signatures are larger than their texts, so they
are shuffled with only that id, as one pair of arrays per batch and bucket. The remaining metadata is
shuffled once per id, as a ``header``. The bucket count grows with the corpus. To keep the arrays long,
a large corpus is first partitioned into a few coarse buckets, which are split in further shuffles.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    first,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from orderbook.llm.batches import to_list_array, ship_package, text_slices
from orderbook.llm.corpus import text_or_empty
from orderbook.llm.partenum import (
    N_BANDS,
    PARTS,
    SignatureBatch,
    Similarity,
    compute_signatures,
)
from orderbook.llm.words import mix64
from orderbook.operators.joins import lookup
from orderbook.sources.scratch import Staging, short_lived_shuffles, materialise
from orderbook.sources.statistics import (
    SALT_BUCKET_SHARE,
    SAMPLE_FRACTION,
    get_shuffle_partitions,
)

# Bands are processed in this many passes, so only a fraction of the signatures is on disk at a time.
COUNTING_PASSES = 2
# Approximate bytes of source text per bucket. Each bucket's signatures are counted in memory.
BUCKET_TEXT_BYTES = 8 * 2**20
MIN_BUCKETS = 256
# Approximate number of signatures per batch, and the maximum number of buckets a batch is split into.
SIGNATURES_PER_BATCH = 2**19
MAX_FAN_OUT = 4096
# Minimum number of occurrences in the sample for a signature to be salted.
HOT_SAMPLE_COUNT = 20
HEADER_TYPE = "struct<signing long, owner long, n_partitions long, surplus long>"
BUCKETED_SCHEMA = f"bucket int, signatures array<long>, signings array<long>, headers array<{HEADER_TYPE}>"


def find_candidate_edges(
    docs: DataFrame, similarity: Similarity, n_passes: int = COUNTING_PASSES
) -> DataFrame:
    """Return edges ``(a, b)`` connecting the ``xxhash64`` of all near-duplicate texts, with few false positives.

    Texts are grouped by the ``leader`` of each of their rarest signatures and linked to the group's
    minimum hash. The edge count per signature is therefore linear in its texts rather than quadratic.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts_df = docs.select(
        text_or_empty().alias("text"), xxhash64(text_or_empty()).alias("owner")
    )
    n_buckets = max(
        MIN_BUCKETS,
        ceil(
            (texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0)
            / BUCKET_TEXT_BYTES
        ),
    )
    hot = _find_hot_signatures(texts_df, similarity)
    levels = bucket_levels(n_buckets)
    # Sort first so that a retried task assigns the same id to each text.
    indexed_df = texts_df.sortWithinPartitions("owner").withColumn(
        "serial", monotonically_increasing_id()
    )

    def split_buckets(
        bucketed_df: DataFrame, bucket_counts: tuple[int, int]
    ) -> DataFrame:
        n_coarse, n_fine = bucket_counts
        batched_df = bucketed_df.withColumn(
            "parcel", pmod(xxhash64("signings"), lit(levels[-1] // n_coarse))
        )
        return batched_df.groupBy("bucket", "parcel").applyInArrow(
            lambda parcel: _bucket_signatures(parcel, hot, n_fine), BUCKETED_SCHEMA
        )

    def find_group_members(bands: range) -> DataFrame:
        def compute_bucketed_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _batch_slices(
                _iter_signature_slices(batches, similarity, bands)
            ):
                yield from _bucket_signatures(batch, hot, levels[0]).to_batches()

        bucketed_df = reduce(
            split_buckets,
            pairwise(levels),
            indexed_df.mapInArrow(compute_bucketed_signatures, BUCKETED_SCHEMA),
        )
        partitioned_df = bucketed_df.repartitionById(
            get_shuffle_partitions(spark), "bucket"
        )
        schema = f"signing long, signature long, frequency long, leader long, header {HEADER_TYPE}"
        shared_df = partitioned_df.groupBy("bucket").applyInArrow(
            lambda bucket: _find_shared_signatures(bucket, hot), schema
        )
        return _keep_rarest_signatures(shared_df).select("owner", "leader").distinct()

    with Staging(spark) as staging, short_lived_shuffles(spark):
        pass_dfs = [
            staging.keep(find_group_members(range(first_band, N_BANDS, n_passes)))
            for first_band in range(n_passes)
        ]
        members_df = reduce(DataFrame.union, pass_dfs)
        min_owner_df = members_df.groupBy("leader").agg(F.min("owner").alias("b"))
        edges_df = lookup(
            members_df, min_owner_df, "leader", "inner", spread_by="owner"
        ).select(col("owner").alias("a"), "b")
        return materialise(edges_df.filter(col("a") != col("b")))


def bucket_levels(n_buckets: int) -> list[int]:
    """Return per-shuffle bucket counts that reach ``n_buckets`` in the fewest shuffles. Each divides the next."""
    n_levels = next(n for n in count(1) if MAX_FAN_OUT**n >= n_buckets)
    return [
        ceil(n_buckets ** (1 / n_levels)) ** level for level in range(1, n_levels + 1)
    ]


def _iter_signature_slices(
    batches: Iterator[pa.RecordBatch], similarity: Similarity, bands: range
) -> Iterator[tuple[pa.RecordBatch, SignatureBatch]]:
    for batch in batches:
        for chunk in text_slices(batch["text"]):
            yield from (
                (batch[chunk], sig_batch)
                for sig_batch in compute_signatures(
                    batch["text"][chunk], similarity, bands
                )
            )


def _find_hot_signatures(texts_df: DataFrame, similarity: Similarity) -> np.ndarray:
    """Sample the texts and return the sorted signatures that could cause skew, at most ten per shuffle partition.

    Any other signature fills less than a tenth of a partition. Sampling does not affect which duplicates are found.
    """

    def generate_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, sig_batch in _iter_signature_slices(batches, similarity, range(N_BANDS)):
            yield pa.record_batch({"signature": sig_batch.signatures})

    sample_df = texts_df.sample(SAMPLE_FRACTION, seed=0).mapInArrow(
        generate_signatures, "signature long"
    )
    frequent_df = (
        sample_df.groupBy("signature").count().filter(col("count") >= HOT_SAMPLE_COUNT)
    )
    top_rows = frequent_df.orderBy(desc("count")).take(
        round(get_shuffle_partitions(texts_df.sparkSession) / SALT_BUCKET_SHARE)
    )
    # The sentinel -1 is never a valid signature and keeps the array non-empty.
    return np.sort([-1, *(row.signature for row in top_rows)])


def _is_hot(signatures: np.ndarray, hot: np.ndarray) -> np.ndarray:
    return hot.take(np.searchsorted(hot, signatures), mode="clip") == signatures


def _batch_slices(
    slices: Iterator[tuple[pa.RecordBatch, SignatureBatch]],
) -> Iterator[pa.Table]:
    """Buffer signature slices, one row each, into tables of about ``SIGNATURES_PER_BATCH`` signatures."""
    buffer, n_buffered = [], 0
    for rows, sig_batch in slices:
        signing_ids = (
            rows["serial"].to_numpy()[sig_batch.text] * N_BANDS + sig_batch.band
        )
        text_hashes = rows["owner"].to_numpy()[sig_batch.text]
        header_fields = {
            "signing": signing_ids,
            "owner": text_hashes,
            "n_partitions": sig_batch.n_partitions,
            "surplus": sig_batch.surplus,
        }
        columns = {
            "signatures": sig_batch.signatures,
            "signings": np.repeat(signing_ids, PARTS * sig_batch.n_partitions),
            "headers": pa.record_batch(header_fields).to_struct_array(),
        }
        buffer.append(
            pa.table(
                {
                    name: to_list_array(values, [0, len(values)])
                    for name, values in columns.items()
                }
            )
        )
        n_buffered += len(sig_batch.signatures)
        if n_buffered >= SIGNATURES_PER_BATCH:
            yield pa.concat_tables(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pa.concat_tables(buffer)


def _flatten_signature_columns(table: pa.Table) -> list[pa.Array]:
    return [
        table[name].combine_chunks().flatten()
        for name in ("signatures", "signings", "headers")
    ]


def _bucket_signatures(parcel: pa.Table, hot: np.ndarray, n_buckets: int) -> pa.Table:
    """Hash-partition a batch into one row per bucket, salting hot signatures with their signing id to avoid skew."""

    def sort_by_bucket(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bucket = (mix64(keys.view(np.uint64)) % n_buckets).astype(
            np.min_scalar_type(n_buckets)
        )
        order = np.argsort(bucket, kind="stable")
        return order, bucket[order]

    def group_by_bucket(
        values: pa.Array, order: np.ndarray, bucket: np.ndarray
    ) -> pa.Array:
        return to_list_array(
            values.take(order),
            np.append(np.searchsorted(bucket, nonempty_buckets), len(bucket)),
        )

    signatures, signing_ids, headers = _flatten_signature_columns(parcel)
    signature_layout = sort_by_bucket(
        signatures.to_numpy()
        + signing_ids.to_numpy() * _is_hot(signatures.to_numpy(), hot)
    )
    header_layout = sort_by_bucket(headers.field("signing").to_numpy())
    nonempty_buckets = np.union1d(
        *(pc.unique(bucket) for _, bucket in (signature_layout, header_layout))
    )
    return pa.table(
        {
            "bucket": nonempty_buckets.astype(np.int32),
            "signatures": group_by_bucket(signatures, *signature_layout),
            "signings": group_by_bucket(signing_ids, *signature_layout),
            "headers": group_by_bucket(headers, *header_layout),
        }
    )


def _find_shared_signatures(bucket: pa.Table, hot: np.ndarray) -> pa.Table:
    """Return a bucket's headers, plus its repeated signatures with their ``frequency`` and ``leader``.

    The leader is the signature's minimum signing id. A hot signature is ranked last and is its own leader.
    """
    signatures, signing_ids, headers = _flatten_signature_columns(bucket)
    order = np.argsort(signatures.to_numpy())
    signatures = signatures.to_numpy()[order]
    signing_ids = signing_ids.to_numpy()[order]
    starts = np.flatnonzero(np.diff(signatures, prepend=-1))
    counts = np.diff(starts, append=len(signatures))
    is_hot = _is_hot(signatures, hot)
    frequency = np.where(is_hot, 2**62, np.repeat(counts, counts))
    leader = np.where(
        is_hot, signatures, np.repeat(np.minimum.reduceat(signing_ids, starts), counts)
    )
    signature_table = pa.table(
        {
            "signing": signing_ids,
            "signature": signatures,
            "frequency": frequency,
            "leader": leader,
        }
    )
    header_table = pa.table({"signing": headers.field("signing"), "header": headers})
    return pa.concat_tables(
        [signature_table.filter(frequency > 1), header_table], promote_options="default"
    )


def _keep_rarest_signatures(shared_df: DataFrame) -> DataFrame:
    """Drop each text's most frequent signatures as long as the rest still guarantee a match with any near duplicate.

    All texts use the same ordering, so two near duplicates both keep their rarest shared signature.
    This prunes boilerplate signatures, and a text with too few shared signatures keeps none.
    """
    signing_window = Window.partitionBy("signing")
    with_header_df = shared_df.withColumn(
        "own", first("header", ignorenulls=True).over(signing_window)
    ).filter(col("header").isNull())
    frequency_desc = [desc("frequency"), desc("signature")]
    partition_window = Window.partitionBy(
        "signing", col("signature") % col("n_partitions")
    ).orderBy(*frequency_desc)
    # Dropping a PartEnum partition's first signature, and again its last, lowers the differences it tolerates by one.
    return (
        with_header_df.select("*", "own.owner", "own.n_partitions", "own.surplus")
        .withColumn(
            "protection", row_number().over(partition_window).isin(1, PARTS).cast("int")
        )
        .withColumn(
            "given_up",
            F.sum("protection").over(signing_window.orderBy(*frequency_desc)),
        )
        .filter(col("given_up") >= col("surplus"))
    )
