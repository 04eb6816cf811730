"""Split large groups of near-duplicate candidates, such as variants of one template, without losing a match.

These texts share signatures even when they are below the similarity threshold, so they are separated by
their shingles, using the prefix and positional filters of Xiao, Wang, Lin and Yu ("Efficient similarity
joins for near duplicate detection", 2008). All texts sort their shingles in the same global order, rarest
first. The overlap of two texts is bounded by the shingles remaining in either from their first shared one,
so each text only needs to be joined on its rarest shingles. For a heavily edited text, these all come from
its edits, which few other texts share. Lightly edited texts are grouped around the most representative
text, and most of them match it.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    row_number,
    size,
    struct,
)

from orderbook.llm.batches import to_list_array, with_text_columns
from orderbook.llm.partenum import Similarity, shingle_sets
from orderbook.llm.words import sizes_to_bounds
from orderbook.operators.joins import lookup
from orderbook.sources.scratch import Staging


def find_group_leaders(
    texts: DataFrame, similarity: Similarity, staging: Staging
) -> DataFrame:
    """Return ``(digest, leader)`` rows for distinct texts, such that any two near-duplicates share a leader.

    A leader is the digest of the most representative text for a prefix shingle, and belongs to its own group.
    """
    prefixes = staging.keep(_prefix_shingles(texts, similarity, staging))
    # In a matching pair, the smaller text's reach is at least the other's size, and therefore at least its own.
    groups = prefixes.filter(col("reach") >= col("size")).groupBy("shingle")
    groups = groups.agg(
        F.min("size").alias("smallest"),
        F.max(struct("typical", "digest"))["digest"].alias("leader"),
    )
    candidates = lookup(prefixes, groups, "shingle", "inner", spread_by="digest")
    members = candidates.filter(
        (col("reach") >= col("smallest")) & (col("digest") != col("leader"))
    )
    return members.select(
        explode(array("digest", "leader")).alias("digest"), "leader"
    ).distinct()


def _prefix_shingles(
    texts: DataFrame, similarity: Similarity, staging: Staging
) -> DataFrame:
    """Return each ``shingle`` that could be the first a text shares with a near-duplicate of size up to ``reach``."""

    def build_shingle_sets(batch: pa.Array) -> list[pa.Array]:
        shingles, sizes = shingle_sets(batch, similarity.shingle_words)
        return [to_list_array(shingles.view("int64"), sizes_to_bounds(sizes))]

    shingled = staging.keep(
        with_text_columns(texts, build_shingle_sets, "shingles array<long>").select(
            "digest", "shingles"
        )
    )
    postings = shingled.withColumn("size", size("shingles").cast("long"))
    postings = postings.select("digest", "size", explode("shingles").alias("shingle"))
    shared_shingles = postings.groupBy("shingle").count().filter(col("count") > 1)
    rank_window = Window.partitionBy("digest").orderBy(desc("count"), desc("shingle"))
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = lookup(
        postings, shared_shingles, "shingle", "inner", spread_by="digest"
    ).withColumns(
        {
            "n_left": row_number().over(rank_window).cast("long"),
            "typical": F.sum("count").over(full_window) / col("size"),
        }
    )
    max_match_size = expr(
        f"n_left * {100 + similarity.percent} div {similarity.percent} - size"
    )
    prefixes = ranked.filter(100 * col("n_left") >= similarity.percent * col("size"))
    return prefixes.select(
        "digest", "size", "typical", "shingle", max_match_size.alias("reach")
    )
