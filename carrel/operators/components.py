"""Connected components by iterative graph contraction.

Implements the algorithm from Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.operators.joins import JoinKey, can_broadcast, lookup
from carrel.sources.scratch import keeps_only_its_result, materialize


def _select_representatives(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to its representative: whichever of itself and its neighbours hashes lowest in this step."""
    bidirectional_edges = F.array(
        *(
            F.struct(F.col(src).alias("node"), F.col(dst).alias("other"))
            for src, dst in ("ab", "ba")
        )
    )

    def hash_node(column: str) -> Column:
        return F.xxhash64(F.lit(step), column)

    min_neighbours = (
        edges.select(F.inline(bidirectional_edges))
        .groupBy("node")
        .agg(F.min_by("other", hash_node("other")).alias("other"))
    )
    representative = F.when(
        hash_node("other") < hash_node("node"), F.col("other")
    ).otherwise(F.col("node"))
    return min_neighbours.select("node", representative.alias("leader"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace each endpoint with its representative, dropping self-loops and duplicate edges."""
    relabelled = edges
    for endpoint in "ab":
        relabelled = lookup(
            relabelled,
            representatives.toDF(endpoint, f"new_{endpoint}"),
            JoinKey(edges, endpoint),
            "inner",
        )
    ordered_endpoints = F.least("new_a", "new_b").alias("a"), F.greatest(
        "new_a", "new_b"
    ).alias("b")
    return (
        relabelled.where(F.col("new_a") != F.col("new_b"))
        .select(*ordered_endpoints)
        .distinct()
    )


def _resolve_representatives(levels: list[DataFrame]) -> DataFrame:
    """Map each first-level node to its final representative, working backwards from the last level."""
    labels = levels[-1]
    for deeper_level, level in pairwise(reversed(levels)):
        final_labels = labels.toDF("leader", "final_leader")
        # final_labels has one row per node of the deeper level, so that level's size is an upper bound.
        if can_broadcast(deeper_level):
            joined = level.join(F.broadcast(final_labels), "leader", "left")
        else:
            joined = lookup(level, materialize(final_labels), "leader")
        labels = joined.select(
            "node", F.coalesce("final_leader", "leader").alias("leader")
        )
    return labels


@keeps_only_its_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node in a two-column DataFrame of undirected, non-null edges.

    Each component is identified by one of its nodes. Isolated nodes can be passed as self-loops.
    Each step shrinks the graph by a constant factor on average, so even a long chain takes a
    logarithmic number of steps and the total work is linear in the number of edges.
    """
    edges = materialize(edges.toDF("a", "b"))
    levels = []
    while not levels or not edges.isEmpty():
        levels.append(materialize(_select_representatives(edges, step=len(levels))))
        edges = materialize(_contract_edges(edges, levels[-1]))
    return _resolve_representatives(levels).toDF("node", "component")
