"""Bottom-k sketches of shingle sets (Broder, 1997), their error bounds, and exact Jaccard verification."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa

from carrel.llm.arrays import sizes_to_offsets, lists, sizes_to_group_ids
from carrel.llm.words import Words

SKETCH_SCHEMA = "struct<n_shingles: long, sketch: array<long>>"

_LISTS_PER_PRODUCT = 4096


def count_pairwise_overlaps(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes via inverted lists for a small batch of sets concatenated in ``values``."""
    order = np.argsort(values)
    lengths = np.unique(values, return_counts=True)[1]
    set_ids = sizes_to_group_ids(sizes)[order][np.repeat(lengths > 1, lengths)]
    lengths = lengths[lengths > 1]
    counts = np.zeros((len(sizes), len(sizes)), np.int64)
    offsets = sizes_to_offsets(lengths)
    for start, stop in pairwise(
        [*range(0, len(lengths), _LISTS_PER_PRODUCT), len(lengths)]
    ):
        incidence = np.zeros((len(sizes), stop - start), np.float32)
        incidence[
            set_ids[offsets[start] : offsets[stop]],
            sizes_to_group_ids(lengths[start:stop]),
        ] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(counts, sizes)
    return counts


@dataclass(frozen=True)
class ShingleSimilarity:
    """Detect near-duplicates: texts whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``shingle_words`` words has
    one shingle; a text with no words has none and never matches. A sketch holds the ``sketch_size`` smallest values
    of a single hash function. Each of the two sketch-based filters has a false negative probability of at most
    ``miss_risk`` for a pair exactly at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 96
    miss_risk: float = 1e-7

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.sketch_size) < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the sizes at least 1"
            )

    @cached_property
    def _exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    @cached_property
    def values_per_list(self) -> int:
        """Number of consecutive sketch values that form the key of an inverted list.

        One is enough for five-word shingles. Shorter shingles recur in unrelated texts, so their lists would grow
        with the corpus. In that case the lists of several values are intersected, as far as the threshold allows.
        """
        target = ceil(5 / self.shingle_words)
        return max(
            (
                n
                for n in range(2, target + 1)
                if n * (1 - self._exact_threshold) <= Fraction(3, 5)
            ),
            default=1,
        )

    @cached_property
    def lists_in_common(self) -> list[int]:
        """Minimum number of inverted lists a text must share with a near-duplicate, indexed by its sketch size.

        A list is shared if its values are in both sets. A value in only one set rules out ``values_per_list`` lists,
        which gives a deterministic bound for sets that fit entirely in a sketch. For larger sets, each value in the
        union is assumed to be in both sets with probability ``threshold``.
        """
        key_length = self.values_per_list
        threshold = self._exact_threshold
        min_shared = [0]
        # State probabilities. Row: number of consecutive values in both sets. Column: number of shared lists.
        probs = np.zeros((key_length, self.sketch_size + 1))
        probs[0, 0] = 1
        for size in range(1, self.sketch_size + 1):
            p_match = probs * self.threshold
            probs = np.eye(key_length, 1) * probs.sum(axis=0) * (1 - self.threshold)
            probs[1:] += p_match[:-1]
            probs[-1, 1:] += p_match[-1, :-1]
            if size <= threshold * (self.sketch_size - 1):
                min_shared.append(ceil(size * (1 - key_length * (1 - threshold))))
            else:
                min_shared.append(
                    max(
                        int(
                            np.searchsorted(
                                probs.sum(axis=0).cumsum(), self.miss_risk, "right"
                            )
                        ),
                        1,
                    )
                )
        return min_shared

    @cached_property
    def _least_estimate(self) -> float:
        """Chernoff lower bound on a near-duplicate's estimate, with failure probability at most ``miss_risk``."""
        if self.threshold == 1:
            return 1.0
        estimate = np.linspace(0, self.threshold, 1001)[1:]
        jaccard = self.threshold
        kl_divergence = estimate * np.log(estimate / jaccard) + (1 - estimate) * np.log(
            (1 - estimate) / (1 - jaccard)
        )
        return estimate[
            np.exp(-self.sketch_size * kl_divergence) <= self.miss_risk
        ].max(initial=0.0)

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's distinct shingle count and its bottom-k hashes in ascending order."""
        hashes, counts = Words.between_spaces(texts).shingles(self.shingle_words)
        sizes = np.zeros(len(texts), np.int64)
        bottom_k = [np.zeros(0, np.int64)]
        for row, row_hashes in enumerate(
            np.split(hashes.view(np.int64), sizes_to_offsets(counts))[1:-1]
        ):
            row_hashes.sort()
            distinct = np.concatenate(
                [row_hashes[:1], row_hashes[1:][row_hashes[1:] != row_hashes[:-1]]]
            )
            sizes[row] = len(distinct)
            bottom_k.append(distinct[: self.sketch_size])
        sketches = lists(np.concatenate(bottom_k), np.minimum(sizes, self.sketch_size))
        return pa.StructArray.from_arrays([sizes, sketches], ["n_shingles", "sketch"])

    def estimates(self, texts: pa.Array) -> np.ndarray:
        """Estimate pairwise Jaccard similarity as the fraction of the union sketch present in both sketches.

        The union sketch holds the values of either sketch up to the smaller of their two cutoffs.
        """
        sketches = self.sketch(texts).field("sketch")
        values = sketches.values.to_numpy()
        sizes = np.diff(sketches.offsets)
        sketch_rows = np.split(values, sizes_to_offsets(sizes))[1:-1]
        cutoffs = np.array(
            [
                row[-1] if len(row) == self.sketch_size else np.iinfo(np.int64).max
                for row in sketch_rows
            ]
        )
        n_below_cutoff = np.array(
            [row.searchsorted(cutoffs, "right") for row in sketch_rows]
        )
        overlaps = count_pairwise_overlaps(values, sizes)
        return overlaps / np.maximum(n_below_cutoff + n_below_cutoff.T - overlaps, 1)

    def are_near_copies(self, texts: pa.Array) -> np.ndarray:
        """Return a pairwise near-duplicate mask using the exact Jaccard similarity of full, unhashed shingle sets."""
        shingle_ids, sets = {}, []
        for text in texts.cast(pa.binary()).to_pylist():
            words = text.lower().split()
            shingles = set(
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(self.shingle_words, len(words)))
                    )
                )
            )
            sets.append(
                np.array(
                    [
                        shingle_ids.setdefault(shingle, len(shingle_ids))
                        for shingle in shingles
                    ],
                    np.int64,
                )
            )
        sizes, (numerator, denominator) = (
            np.array(list(map(len, sets))),
            self._exact_threshold.as_integer_ratio(),
        )
        overlaps = count_pairwise_overlaps(np.concatenate(sets), sizes)
        return (overlaps > 0) & (
            overlaps * denominator >= (sizes[:, None] + sizes - overlaps) * numerator
        )

    def connect(self, texts: pa.Array, groups: np.ndarray) -> np.ndarray:
        """Merge ``groups`` connected by near-duplicates in a small batch of texts, keeping the smallest group id.

        Exact verification runs only on texts whose sketch matches that of a text in another group.
        """
        candidate_pairs = (self.estimates(texts) >= self._least_estimate) & (
            groups[:, None] != groups
        )
        candidates = np.flatnonzero(candidate_pairs.any(axis=0))
        groups = groups.copy()
        if len(candidates):
            for is_match in self.are_near_copies(texts.take(candidates)):
                if len(matched_groups := np.unique(groups[candidates[is_match]])) > 1:
                    groups[np.isin(groups, matched_groups)] = matched_groups[0]
        return groups
