"""Near-duplicate detection: an exact Jaccard self-join on word shingles, reported as connected components.

1. Texts that retain the same PartEnum signature go into one candidate cluster, so any two similar
   texts share a cluster, and unclustered texts need no further work. Clusters may overlap. They are
   not merged transitively, so a long chain of revisions gives many small clusters, not one large one.
2. Large clusters are split by their texts' rarest shingles, as described in the ``crowds`` module.
3. The distinct texts of a cluster are verified by exact word comparison. A cluster that is still
   large is divided into blocks, and a task compares one pair of blocks at a time.
4. Each comparison returns one edge per text instead of all pairs, and the edges are merged into components.

In a large cluster, every block is first compared with block 0, which holds its representative text.
Texts connected by this pass need not be compared with each other, so a large group of near-duplicates
takes linear work. Only the remaining texts are compared with every block.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from orderbook.llm.batches import ship_package, with_text_columns
from orderbook.llm.candidates import find_candidate_edges
from orderbook.llm.corpus import (
    join_by_digest,
    key_by_digest,
    text_digest,
    unpack_columns,
    text_or_empty,
)
from orderbook.llm.crowds import find_group_leaders
from orderbook.llm.partenum import Similarity, shingle_sets, gather_shingle_words
from orderbook.llm.words import split_words
from orderbook.operators.graph import connected_components
from orderbook.operators.joins import lookup, sparse_lookup
from orderbook.sources.scratch import Staging, short_lived_shuffles, materialise
from orderbook.sources.statistics import hot_keys, get_shuffle_partitions

DEFAULT_SIMILARITY = Similarity(shingle_words=5, percent=80)
# A block holds about this many texts or this many bytes, whichever comes first.
BLOCK_TEXTS = 64
BLOCK_BYTES = 2**20
# Multiplier on texts per block in the all-pairs pass, where larger blocks reduce replication. The byte limit holds.
REMAINDER_FACTOR = 4
# Maximum number of block pairs that a single task replicates a text to.
MEETINGS_PER_COPYING = 1024
# Number of shingles per matrix multiplication.
PRODUCT_WIDTH = 2**13


def duplicate_components(
    docs: DataFrame,
    similarity: Similarity = DEFAULT_SIMILARITY,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``component_size`` to each document.

    A component is a set of rows that match directly or transitively, and its id is their smallest
    ``doc_id``. A null, empty or blank text has no shingles and forms its own component. Repeated rows
    are duplicates of each other. A row with a null id matches like any other, but a component's id is
    null only if all its rows have null ids. Very long texts are compared in full, and the similarity
    threshold is inclusive. Existing columns with the output names are overwritten, and empty input
    returns no rows.
    """
    sized = with_text_columns(
        docs,
        lambda texts: shingle_sets(texts, similarity.shingle_words)[1:],
        "n_shingles long",
    )
    # Detect hot keys on the raw input: shingling is too expensive to repeat for a sample or a second scan.
    hot = hot_keys(key_by_digest(docs), "digest")
    return unpack_columns(
        lookup(
            key_by_digest(sized),
            _groups(docs, similarity, block_texts),
            "digest",
            spread_by="doc_id",
            hot=hot,
        ),
        component_id=coalesce("keeper.doc_id", "row.doc_id"),
        component_size=coalesce("n_rows", lit(1)),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep exactly one row per component: the one with the smallest ``doc_id``, nulls last.

    Ties are broken by the lowest text digest. Texts without words are always kept.
    """
    grouped = join_by_digest(docs, _groups(docs, similarity, BLOCK_TEXTS))
    is_canonical = (col("digest") == col("keeper.digest")) & col(
        "row.doc_id"
    ).eqNullSafe(col("keeper.doc_id"))
    is_unique = col("n_rows").isNull()
    if docs.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return unpack_columns(grouped.filter(is_unique | is_canonical))
    # Rows with the same id and text all match the canonical row, so they need an extra deduplication pass.
    return unpack_columns(
        grouped.filter(is_unique).unionByName(
            grouped.filter(is_canonical).dropDuplicates(["digest"])
        )
    )


def _groups(docs: DataFrame, similarity: Similarity, block_texts: int) -> DataFrame:
    """Map each ``digest`` in a multi-row component to the component's ``n_rows`` and canonical row (``keeper``)."""
    with Staging(docs.sparkSession) as staging, short_lived_shuffles(docs.sparkSession):
        clusters = staging.keep(
            _build_candidate_clusters(find_candidate_edges(docs, similarity), staging)
        )
        members = _split_large_clusters(
            staging.keep(_get_cluster_members(docs, clusters)),
            similarity,
            block_texts,
            staging,
        )
        components = connected_components(
            _find_verified_edges(members, similarity, block_texts, staging)
        )

        sort_key = struct(col("doc_id").isNull().alias("nameless"), "doc_id", "digest")
        non_blank = docs.filter(col("text").rlike(r"[^\x20\x09-\x0D]")).select(
            "doc_id", text_digest().alias("digest")
        )
        texts = non_blank.groupBy("digest").agg(
            count("*").alias("n_rows"), F.min("doc_id").alias("doc_id")
        )
        with_component = texts.join(
            components.toDF("digest", "component"), "digest", "left"
        )
        duplicates = with_component.filter(
            (col("n_rows") > 1) | col("component").isNotNull()
        )
        duplicates = staging.keep(
            duplicates.withColumn("component", coalesce("component", "digest"))
        )
        totals = duplicates.groupBy("component").agg(
            F.sum("n_rows").alias("n_rows"), F.min(sort_key).alias("keeper")
        )
        grouped = lookup(
            duplicates.select("digest", "component"),
            totals,
            "component",
            spread_by="digest",
        )
        return materialise(grouped.drop("component"))


def _build_candidate_clusters(edges: DataFrame, staging: Staging) -> DataFrame:
    """Return the ``clusters`` of each text hash (``owner``). A text has no more clusters than signatures.

    A text ``b`` and its neighbours form a star, which must share a cluster. A large group of
    near-duplicates has many stars with mostly the same members, so each star is assigned to the
    largest star that contains its ``b``.
    """
    stars = staging.keep(
        edges.select(explode(array("a", "b")).alias("owner"), "b").distinct()
    )
    with_sizes = lookup(
        stars, stars.groupBy("b").count(), "b", "inner", spread_by="owner"
    )
    largest_stars = (
        with_sizes.groupBy("owner")
        .agg(F.max(struct("count", "b"))["b"])
        .toDF("b", "cluster")
    )
    assignments = lookup(stars, largest_stars, "b", "inner", spread_by="owner")
    return assignments.groupBy("owner").agg(collect_set("cluster").alias("clusters"))


def _get_cluster_members(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the distinct texts of each cluster."""
    texts = docs.select("doc_id", "text", xxhash64(text_or_empty()).alias("owner"))
    members = sparse_lookup(texts, clusters, "owner", "inner", spread_by="doc_id")
    distinct = (
        members.select("clusters", "text")
        .distinct()
        .select(explode("clusters").alias("cluster"), "text")
    )
    return distinct.withColumns(
        {"digest": text_digest(), "n_bytes": octet_length("text")}
    )


def _split_large_clusters(
    members: DataFrame, similarity: Similarity, block_texts: int, staging: Staging
) -> DataFrame:
    """Split clusters of more than two blocks into smaller ones, each identified by the hash of its leader."""
    blocked = _assign_blocks(members.withColumn("settled", lit(False)), block_texts)
    oversized = blocked.filter(col("n_blocks") > 2)
    if oversized.isEmpty():
        return members
    # Near-duplicates compress very well, so Spark would otherwise read them into too few partitions.
    texts = oversized.select("digest", "text", "n_bytes").repartition(
        get_shuffle_partitions(members.sparkSession), "digest"
    )
    texts = staging.keep(texts.distinct())
    with_leader = texts.join(
        find_group_leaders(texts, similarity, staging).hint("merge"), "digest"
    )
    reclustered = with_leader.withColumn("cluster", xxhash64("leader")).select(
        *members.columns
    )
    return staging.keep(
        blocked.filter(col("n_blocks") <= 2).select(*members.columns).union(reclustered)
    )


def _find_verified_edges(
    members: DataFrame, similarity: Similarity, block_texts: int, staging: Staging
) -> DataFrame:
    """Return edges between digests that connect exactly the texts that match, directly or transitively."""
    blocked = _assign_blocks(members.withColumn("settled", lit(False)), block_texts)
    first_pass_edges = staging.keep(
        _compare_blocks(blocked, n_leading=lit(1), similarity=similarity)
    )
    # The first pass already covers every pair in clusters of at most two blocks.
    oversized = blocked.filter(col("n_blocks") > 2).select(*members.columns)

    in_degrees = first_pass_edges.groupBy("cluster", "b").count()
    hubs = in_degrees.groupBy("cluster").agg(
        F.max(struct("count", "b"))["b"].alias("b")
    )
    resolved = lookup(
        first_pass_edges, hubs, ["cluster", "b"], "left_semi", spread_by="a"
    )
    resolved = resolved.select(
        "cluster", col("a").alias("digest"), lit(True).alias("settled")
    ).distinct()
    flagged = oversized.join(resolved, ["cluster", "digest"], "left")
    flagged = staging.keep(flagged.fillna({"settled": False}))
    reblocked = _assign_blocks(flagged, REMAINDER_FACTOR * block_texts)
    second_pass_edges = _compare_blocks(
        reblocked, n_leading=col("n_open"), similarity=similarity
    )
    return first_pass_edges.unionByName(second_pass_edges).select("a", "b")


def _assign_blocks(members: DataFrame, block_texts: int) -> DataFrame:
    """Hash-partition each cluster into ``n_blocks`` blocks. Texts not ``settled`` go to the first ``n_open``."""
    weight = greatest(
        lit(BLOCK_BYTES // block_texts), least("n_bytes", lit(BLOCK_BYTES))
    )

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, weight).otherwise(0)) / BLOCK_BYTES)

    block_counts = members.groupBy("cluster").agg(
        count_blocks(~col("settled")).alias("n_open"),
        count_blocks(col("settled")).alias("n_settled"),
    )
    # The XOR gives key 0 to the text whose hash is the cluster id.
    key = xxhash64("digest").bitwiseXOR(col("cluster"))
    block = when(col("settled"), col("n_open") + pmod(key, "n_settled")).otherwise(
        pmod(key, "n_open")
    )
    with_counts = lookup(members, block_counts, "cluster", "inner", spread_by="digest")
    return with_counts.withColumns(
        {"block": block, "n_blocks": col("n_open") + col("n_settled")}
    )


def _compare_blocks(
    blocked: DataFrame, n_leading: Column, similarity: Similarity
) -> DataFrame:
    """Compare each of a cluster's first ``n_leading`` blocks with itself and with every later block."""
    block = col("block")
    n_blocks = col("n_blocks")
    last_partner = when(block < n_leading, n_blocks).otherwise(n_leading) - 1
    chunk_starts = explode(sequence(lit(0), last_partner, lit(MEETINGS_PER_COPYING)))
    chunked = (
        blocked.filter(n_leading > 0)
        .withColumn("first", chunk_starts)
        .repartition("digest", "first")
    )
    partners = sequence(
        "first", least(col("first") + MEETINGS_PER_COPYING - 1, last_partner)
    )
    # Comparing two blocks also covers the pairs within each, so only a single-block cluster needs a self-pair.
    partner = explode(
        F.filter(partners, lambda other: (other != block) | (n_blocks == 1))
    )
    low = least("block", "partner")
    high = greatest("block", "partner")
    pair_id = shiftright(high * (high + 1), 1) + low
    replicated = chunked.withColumn("partner", partner)
    replicated = replicated.select(
        "cluster", pair_id.alias("meeting"), "block", "digest", "text"
    )

    # Assign a cluster's block pairs to tasks round-robin, which balances them better than hashing.
    n_tasks = get_shuffle_partitions(blocked.sparkSession)
    task = pmod(F.hash("cluster") + col("meeting"), lit(n_tasks)).cast("int")
    partitioned = replicated.withColumn("task", task).repartitionById(n_tasks, "task")
    ship_package(blocked.sparkSession)
    return partitioned.groupBy("task", "cluster", "meeting").applyInArrow(
        lambda texts: _spanning_links(texts, similarity),
        "cluster long, a binary, b binary",
    )


def _spanning_links(texts: pa.Table, similarity: Similarity) -> pa.Table:
    """Return an edge from each text ``a`` to the root ``b`` of its local component, the first text in block order."""
    texts = texts.sort_by([("block", "ascending"), ("digest", "ascending")])
    intersections = _count_shared_shingles(
        texts["text"].combine_chunks(), similarity.shingle_words
    )
    sizes = intersections.diagonal()
    adjacency = 100 * intersections >= similarity.percent * (
        sizes[:, None] + sizes - intersections
    )
    roots = adjacency.argmax(axis=1)
    while not np.array_equal(
        roots, next_roots := np.where(adjacency, roots, len(roots)).min(axis=1)
    ):
        roots = next_roots[next_roots]
    edges = pa.table(
        {
            "cluster": texts["cluster"],
            "a": texts["digest"],
            "b": texts["digest"].take(roots),
        }
    )
    return edges.filter(roots != np.arange(len(roots)))


def _count_shared_shingles(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Count the shingles shared by each pair of texts, comparing the actual words rather than hashes."""
    words = split_words(texts)
    n_windows, word_columns = gather_shingle_words(
        words, _dictionary_encode(words.strings()) + 1, shingle_words
    )
    shingle_ids = reduce(
        lambda acc, word: _dictionary_encode(pa.array(acc << 32 | word)), word_columns
    )
    text_indices = np.repeat(np.arange(len(texts)), n_windows)
    n_shingles = shingle_ids.max() + 1
    intersections = np.zeros((len(texts), len(texts)), np.int64)
    for start in range(0, n_shingles, PRODUCT_WIDTH):
        in_chunk = (shingle_ids >= start) & (shingle_ids < start + PRODUCT_WIDTH)
        incidence = np.zeros((len(texts), min(PRODUCT_WIDTH, n_shingles)), np.float32)
        incidence[text_indices[in_chunk], shingle_ids[in_chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)
