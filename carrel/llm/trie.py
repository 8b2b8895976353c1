"""A double-array trie (Aoe, 1989) with vectorised prefix search from many text positions at once."""

from collections import deque
from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np

NO_VALUE = -1


def _find_free_base(occupied: bytearray, labels: list[int], start: int) -> int:
    """Return the first base that maps all ``labels`` (sorted ascending) to free slots at or after ``start``."""
    slot = occupied.index(0, max(start, labels[0] + 1))
    while any(occupied[slot - labels[0] + label] for label in labels):
        slot = occupied.index(0, slot + 1)
    return slot - labels[0]


class DoubleArrayTrie:
    """A trie that maps non-empty byte strings to integer ids.

    Byte ``b`` transitions from node ``n`` to node ``base[n] + b`` if ``check`` of that node equals ``n``.
    """

    def __init__(self, key_to_id: Mapping[bytes, int]) -> None:
        occupied = bytearray(1024)
        bases, parents, values = {}, {}, {}
        queue = deque([(0, 0, sorted(key_to_id))])
        # Resume each free-slot search where the last one with the same child count ended, as earlier gaps did not fit.
        search_starts: dict[int, int] = {}
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                values[node] = key_to_id[keys.pop(0)]
            children = {
                label: list(group)
                for label, group in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            bases[node] = base = _find_free_base(
                occupied, list(children), search_starts.get(len(children), 0)
            )
            search_starts[len(children)] = base + min(children)
            occupied.extend(bytes(max(base + 1024 - len(occupied), 0)))
            for label, child_keys in children.items():
                occupied[base + label], parents[base + label] = 1, node
                queue.append((base + label, depth + 1, child_keys))

        def to_array(entries: dict[int, int], default: int) -> np.ndarray:
            array = np.full(len(occupied), default, np.int32)
            array[list(entries)] = list(entries.values())
            return array

        self.base = to_array(bases, 0)
        self.check = to_array(parents, -1)
        self.value = to_array(values, NO_VALUE)

    def matches(
        self, data: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end offsets and ids of the keys found in ``data``, for each key length starting at 1.

        A key that starts at position ``i`` must end at or before ``limits[i]``.
        """
        ends = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        while len(ends):
            children = self.base[nodes] + data[ends]
            has_child = self.check[children] == nodes
            ends = ends + 1
            values = self.value[children]
            matched = np.flatnonzero(has_child & (values != NO_VALUE))
            yield ends[matched], values[matched]
            active = np.flatnonzero(has_child & (ends < limits))
            ends = ends[active]
            nodes = children[active]
            limits = limits[active]
