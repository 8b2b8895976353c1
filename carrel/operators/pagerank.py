"""PageRank on an undirected bipartite graph."""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.concurrency import run_concurrently
from carrel.operators.joins import JoinKey, lookup
from carrel.sources.scratch import keeps_only_its_result, materialize

# A node with a higher degree has its edges split into slices that are processed by different tasks.
EDGES_PER_SLICE = 20_000
EDGES_PER_PARTITION = 2_000_000
ITERATIONS_PER_CHECKPOINT = 5

_OPPOSITE_SIDE = {"left": "right", "right": "left"}


def _num_slices(degree_column: str) -> Column:
    return F.ceil(F.col(degree_column) / EDGES_PER_SLICE).cast("int")


def _build_nodes(edges: DataFrame, side: str) -> DataFrame:
    """Return one side's nodes with their degree and a numeric ID that is cheaper to shuffle than their name."""
    degrees = edges.groupBy(side).agg(F.count("*").alias(f"{side}_degree"))
    return materialize(
        degrees.withColumn(f"{side}_id", F.monotonically_increasing_id())
    )


def _partition_outgoing_edges(
    indexed_edges: DataFrame, side: str, num_partitions: int
) -> DataFrame:
    """Return one side's outgoing edges, pre-partitioned by the join keys used in every iteration."""
    target = F.col(f"{_OPPOSITE_SIDE[side]}_id")
    edge_slice = F.pmod(F.hash(target), _num_slices(f"{side}_degree"))
    edges = indexed_edges.select(
        F.col(f"{side}_id").alias("node"),
        edge_slice.alias("slice"),
        target.alias("target"),
    )
    return edges.repartition(num_partitions, "node", "slice")


def _propagate_scores(
    scores: DataFrame, outgoing_edges: DataFrame, teleport: float, damping: float
) -> DataFrame:
    """Run one iteration, computing the opposite side's scores from ``scores``."""
    contributions = scores.select(
        "node",
        F.explode(F.sequence(F.lit(0), _num_slices("degree") - 1)).alias("slice"),
        (F.col("score") / F.col("degree")).alias("share"),
    )
    by_target = outgoing_edges.join(
        contributions.hint("shuffle_hash"), ["node", "slice"]
    ).groupBy(F.col("target").alias("node"))
    return by_target.agg(
        F.count("*").alias("degree"),
        (teleport + damping * F.sum("share")).alias("score"),
    )


@keeps_only_its_result
def bipartite_pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return ``node``, ``degree`` and ``score`` for each right node, given distinct (left, right) edges.

    Scores start uniform and sum to 1 across both sides. Each side's scores depend only on the other side's
    previous scores, so each iteration computes only the side needed for the final result.
    """
    spark, edges = edges.sparkSession, materialize(edges.toDF(*_OPPOSITE_SIDE))
    nodes = dict(
        zip(
            _OPPOSITE_SIDE,
            run_concurrently(
                spark, *(partial(_build_nodes, edges, side) for side in _OPPOSITE_SIDE)
            ),
        )
    )
    indexed_edges = edges
    for side in _OPPOSITE_SIDE:
        indexed_edges = lookup(
            indexed_edges, nodes[side], JoinKey(edges, side), "inner"
        ).drop(side)
    indexed_edges, edge_count, *node_counts = run_concurrently(
        spark,
        partial(materialize, indexed_edges),
        edges.count,
        nodes["left"].count,
        nodes["right"].count,
    )
    initial_score = 1 / max(sum(node_counts), 1)
    usable_cores = min(
        spark.sparkContext.defaultParallelism, math.ceil(edge_count / EDGES_PER_SLICE)
    )
    num_partitions = max(math.ceil(edge_count / EDGES_PER_PARTITION), usable_cores, 1)

    side = "right" if iterations % 2 == 0 else "left"
    scores = (
        nodes[side]
        .select(f"{side}_id", f"{side}_degree", F.lit(initial_score))
        .toDF("node", "degree", "score")
    )
    outgoing_edges = {
        side: _partition_outgoing_edges(indexed_edges, side, num_partitions).persist()
        for side in _OPPOSITE_SIDE
    }
    try:
        for remaining in reversed(range(iterations)):
            scores, side = (
                _propagate_scores(
                    scores, outgoing_edges[side], (1 - damping) * initial_score, damping
                ),
                _OPPOSITE_SIDE[side],
            )
            if remaining % ITERATIONS_PER_CHECKPOINT == 0:
                scores = materialize(scores)
    finally:
        for cached_edges in outgoing_edges.values():
            cached_edges.unpersist()
    scored_nodes = scores.withColumnRenamed("node", "right_id").join(
        nodes["right"], "right_id"
    )
    return scored_nodes.select(F.col("right").alias("node"), "degree", "score")
