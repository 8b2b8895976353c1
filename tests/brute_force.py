"""Brute-force reference implementations for testing the distributed algorithms."""

from collections import defaultdict
from collections.abc import Iterable


def components(edges: Iterable[tuple]) -> set[frozenset]:
    groups: list[set] = []
    for edge in map(set, edges):
        groups = [
            edge.union(*(group for group in groups if group & edge)),
            *(g for g in groups if not g & edge),
        ]
    return set(map(frozenset, groups))


def right_side_pagerank(
    edges: Iterable[tuple], iterations: int, damping: float
) -> list[tuple]:
    """Return (node, degree, score) for each right node of a bipartite graph, updating both sides every iteration."""
    neighbours = defaultdict(list)
    for left, right in edges:
        neighbours["left", left].append(("right", right))
        neighbours["right", right].append(("left", left))
    scores = {node: 1 / len(neighbours) for node in neighbours}
    for _ in range(iterations):
        contribs = {
            node: sum(scores[n] / len(neighbours[n]) for n in adjacent)
            for node, adjacent in neighbours.items()
        }
        scores = {
            node: (1 - damping) / len(neighbours) + damping * contribs[node]
            for node in neighbours
        }
    return [
        (name, len(neighbours[side, name]), score)
        for (side, name), score in scores.items()
        if side == "right"
    ]
