"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Every iteration is staged, so query plans stay short and a lost executor costs at most the current iteration.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from orderbook.operators.joins import lookup
from orderbook.sources.scratch import Staging, materialise
from orderbook.sources.statistics import hot_keys


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``(a, b)`` edges with a representative node as its ``component``.

    Each iteration merges every node into its lowest-hash neighbour. This shrinks the graph by a
    constant factor regardless of topology or id distribution, so the total cost is a small multiple
    of the first iteration (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020). Self-loops and edges with a null endpoint are ignored.
    """
    with Staging(raw_edges.sparkSession) as staging:
        edges = staging.keep(_normalise_edges(raw_edges))
        merges: list[DataFrame] = []
        while not merges or not edges.isEmpty():
            # Use each seed twice: the first iteration gives a star's centre the lowest hash, the second collapses it.
            merges.append(
                staging.keep(_find_min_hash_neighbours(edges, seed=len(merges) // 2))
            )
            edges = staging.keep(_contract_edges(edges, merges[-1]))
        return materialise(reduce(_compose_merges, reversed(merges)))


def find_roots(edges: DataFrame) -> DataFrame:
    """Find each node's ``root`` and ``depth`` from ``(node, parent)`` edges, one per node. Roots have no parent edge.

    Both are null for nodes on or leading into a cycle. Pointer jumping doubles the distance covered
    in each iteration and resolves at least the pending node closest to a root, so if an iteration
    resolves none, all remaining nodes lead to cycles.
    """
    with Staging(edges.sparkSession) as staging:
        initial = edges.select(
            "node", col("parent").alias("root"), lit(1).cast("long").alias("depth")
        )
        pending = staging.keep(initial.withColumn("settled", lit(False)))
        resolved_batches: list[DataFrame] = []
        while True:
            updated = staging.keep(
                _jump_pointers(
                    pending,
                    known=reduce(DataFrame.unionByName, resolved_batches, pending),
                )
            )
            resolved_batches.append(updated.filter("settled"))
            pending = updated.filter(~col("settled"))
            progress = updated.agg(
                bool_or("settled").alias("some"), bool_and("settled").alias("every")
            ).first()
            if progress.every or not progress.some:
                break
        resolved = reduce(DataFrame.unionByName, resolved_batches).drop("settled")
        return materialise(
            resolved.unionByName(pending.select("node"), allowMissingColumns=True)
        )


def find_ancestors(nodes: DataFrame) -> DataFrame:
    """Compute the transitive closure of ``(node, parent)`` rows, pairing each node with itself and every ``ancestor``.

    Pairs are unique even with cycles. Output grows with tree depth, so use this for hierarchies, not long chains.
    """
    self_pairs = nodes.select(
        "node", col("node").alias("ancestor"), lit(0).alias("steps")
    )
    parent_pairs = nodes.filter(col("parent") != col("node")).select(
        "node", "parent", lit(1)
    )
    with Staging(nodes.sparkSession) as staging:
        pairs = staging.keep(self_pairs.union(parent_pairs))
        distance = 1
        while not (frontier := pairs.filter(col("steps") == distance)).isEmpty():
            next_hops = pairs.select(
                col("node").alias("via"),
                "ancestor",
                (col("steps") + distance).alias("steps"),
            )
            new_pairs = (
                frontier.select("node", col("ancestor").alias("via"))
                .join(next_hops, "via")
                .drop("via")
            )
            shortest_paths = (
                pairs.unionByName(new_pairs)
                .groupBy("node", "ancestor")
                .agg(F.min("steps").alias("steps"))
            )
            pairs = staging.keep(shortest_paths)
            distance *= 2
        return materialise(pairs.drop("steps"))


def _normalise_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.filter(col("a") != col("b"))
    return valid_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbours."""

    def hash_node(column: str) -> Column:
        return xxhash64(lit(seed), column)

    min_endpoint = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer", hash_node("offer")).alias("component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = edges
    for endpoint, other in (("a", "b"), ("b", "a")):
        relabelled = lookup(
            relabelled,
            mapping.toDF(endpoint, f"new_{endpoint}"),
            endpoint,
            "inner",
            spread_by=other,
            hot=hot_keys(edges, endpoint),
        )
    return _normalise_edges(
        relabelled.select(col("new_a").alias("a"), col("new_b").alias("b"))
    )


def _compose_merges(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = lookup(
        earlier, later.toDF("component", "final"), "component", spread_by="node"
    )
    return joined.select("node", coalesce("final", "component").alias("component"))


def _jump_pointers(pending: DataFrame, known: DataFrame) -> DataFrame:
    """Run one pointer-jumping step, replacing each pending node's ``root`` with that root's own ``root``."""
    next_hops = known.select("node", "root", "depth", "settled").toDF(
        "root", "next_root", "next_depth", "next_settled"
    )
    return lookup(pending, next_hops, "root", spread_by="node").select(
        "node",
        coalesce("next_root", "root").alias("root"),
        (col("depth") + coalesce("next_depth", lit(0))).alias("depth"),
        coalesce("next_settled", lit(True)).alias("settled"),
    )
