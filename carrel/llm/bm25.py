"""A BM25 inverted index using block-max WAND (Ding and Suel, 2011) to find all entries that meet their thresholds."""

from bisect import bisect_left
from dataclasses import dataclass
from operator import attrgetter

import numpy as np

from carrel.llm.arrays import (
    HashIndex,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
)

K1, B = 1.2, 0.75
BLOCK_POSTINGS = 32

_EXHAUSTED = 2**31
_ROUNDING_TOLERANCE = 1e-6


@dataclass(slots=True)
class _PostingCursor:
    """A cursor over one term's posting list. ``entry`` is the entry id at ``position``."""

    entry: int
    position: int
    end: int
    block: int
    end_block: int
    maximum: float


def _min_window_sums(weights: np.ndarray, sizes: np.ndarray, run: int) -> np.ndarray:
    """Return each group's minimum sum of ``run`` consecutive weights, or infinity if the group is too short."""
    prefix_sums = np.concatenate([[0], np.cumsum(weights)])
    window_counts = np.maximum(sizes - run + 1, 0)
    starts = concat_ranges(sizes_to_offsets(sizes)[:-1], window_counts)
    min_sums = np.full(len(sizes), np.inf)
    np.minimum.at(
        min_sums,
        sizes_to_group_ids(window_counts),
        prefix_sums[starts + run] - prefix_sums[starts],
    )
    return min_sums


class Bm25Index:
    """An inverted index built from concatenated term hashes, where entry ``i`` has ``sizes[i]`` terms.

    An entry's threshold is ``min_score_ratio`` times its self-match score, lowered if needed so that any ``run``
    consecutive terms retrieve it. Its weights are divided by that threshold, so all entries share a cutoff of 1.
    """

    def __init__(
        self, hashes: np.ndarray, sizes: np.ndarray, min_score_ratio: float, run: int
    ) -> None:
        self.terms = HashIndex(hashes)
        num_entries = max(len(sizes), 1)
        occurrences = self.terms.find(hashes)[1] * num_entries + sizes_to_group_ids(
            sizes
        )
        postings, posting_indices, tf = np.unique(
            occurrences, return_inverse=True, return_counts=True
        )
        term_ids, entries = np.divmod(postings, num_entries)
        doc_freqs = np.bincount(term_ids, minlength=len(self.terms))
        idf = np.log1p((num_entries - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_ratios = sizes[entries] * num_entries / max(len(hashes), 1)
        weights = (
            idf[term_ids] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * length_ratios))
        )
        min_run_scores = _min_window_sums((weights / tf)[posting_indices], sizes, run)
        self.thresholds = np.minimum(
            min_score_ratio * np.bincount(entries, weights), min_run_scores
        ) * (1 - _ROUNDING_TOLERANCE)

        self.bounds = sizes_to_offsets(doc_freqs)
        self.entries = entries.astype(np.int32)
        self.weights = weights / self.thresholds[entries]
        self.maxima = np.maximum.reduceat(self.weights, self.bounds[:-1])
        block_counts = -(-doc_freqs // BLOCK_POSTINGS)
        block_starts = np.repeat(
            self.bounds[:-1], block_counts
        ) + BLOCK_POSTINGS * concat_ranges(np.zeros_like(block_counts), block_counts)
        self._block_bounds = sizes_to_offsets(block_counts)
        self._block_maxima = np.maximum.reduceat(self.weights, block_starts)
        self._block_lasts = np.maximum.reduceat(self.entries, block_starts)

    def _cursors(self, term_ids: np.ndarray) -> list[_PostingCursor]:
        starts = self.bounds[term_ids]
        ends = self.bounds[term_ids + 1]
        block_ranges = self._block_bounds[term_ids], self._block_bounds[term_ids + 1]
        fields = (
            self.entries[starts],
            starts,
            ends,
            *block_ranges,
            self.maxima[term_ids],
        )
        return list(map(_PostingCursor, *(field.tolist() for field in fields)))

    def search(self, term_ids: np.ndarray) -> dict[int, float]:
        """Return the BM25 score of every entry that meets its threshold for a query of distinct term ids."""
        entries = memoryview(self.entries)
        weights = memoryview(self.weights)
        block_lasts = memoryview(self._block_lasts)
        block_maxima = memoryview(self._block_maxima)
        cursors, hits = self._cursors(term_ids), {}
        while (pivot := _find_pivot(cursors)) < _EXHAUSTED:
            active = [cursor for cursor in cursors if cursor.entry <= pivot]
            # The maxima of the pivot's blocks give an upper bound on the score of any entry before ``skip_to``.
            bound = 0.0
            skip_to = (
                cursors[len(active)].entry if len(active) < len(cursors) else _EXHAUSTED
            )
            for cursor in active:
                cursor.block = bisect_left(
                    block_lasts, pivot, cursor.block, cursor.end_block
                )
                if cursor.block < cursor.end_block:
                    bound = bound + block_maxima[cursor.block]
                    skip_to = min(skip_to, block_lasts[cursor.block] + 1)
            if bound < 1:
                target = skip_to
            elif active[0].entry < pivot:
                target = pivot
            else:
                target = pivot + 1
                if (score := sum(weights[cursor.position] for cursor in active)) >= 1:
                    hits[pivot] = score * float(self.thresholds[pivot])
            for cursor in active:
                cursor.position = bisect_left(
                    entries, target, cursor.position, cursor.end
                )
                cursor.entry = (
                    entries[cursor.position]
                    if cursor.position < cursor.end
                    else _EXHAUSTED
                )
        return hits


def _find_pivot(cursors: list[_PostingCursor]) -> int:
    """Sort the cursors in place and return the first entry whose cumulative upper bound meets the threshold."""
    cursors.sort(key=attrgetter("entry"))
    bound = 0.0
    for cursor in cursors:
        bound += cursor.maximum
        if bound >= 1:
            return cursor.entry
    return _EXHAUSTED
