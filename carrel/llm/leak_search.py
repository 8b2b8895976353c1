"""Benchmark leak search over batches of texts: each passage is run as a BM25 query, and each hit is verified."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carrel.llm.arrays import sizes_to_offsets, sizes_to_group_ids, concat_ranges
from carrel.llm.bm25 import Bm25Index
from carrel.llm.words import Words

# Index terms are shingles of this many words. Single words are too common to distinguish texts.
TERM_WORDS = 3
# Items are indexed in overlapping segments with a stride of at most this many terms. Passages are twice as long and
# overlap by half, so a copied span of this length always fits within a single passage.
SEGMENT_TERMS = 64
# Questions shorter than this only count as leaked together with their answer.
MIN_QUESTION_WORDS = 8

LEAKS_SCHEMA = "array<struct<item: long, bm25: double, question_overlap: double, answer_overlap: double>>"
_LEAK_ARROW_TYPE = pa.struct(
    {
        "item": pa.int64(),
        **dict.fromkeys(("bm25", "question_overlap", "answer_overlap"), pa.float64()),
    }
)


class LeakIndex:
    """A search index over benchmark items, numbered in input order."""

    def __init__(
        self,
        questions: pa.Array,
        answers: pa.Array,
        min_score: float,
        min_overlap: float,
        verbatim_words: int,
    ) -> None:
        self._min_overlap = min_overlap
        self._verbatim_terms = max(verbatim_words - TERM_WORDS + 1, 1)
        self._question_words = Words.alphanumeric(questions).counts
        words = Words.alphanumeric(pc.binary_join_element_wise(questions, answers, " "))
        self._hashes, term_counts = words.shingles(TERM_WORDS)
        self._bounds = sizes_to_offsets(term_counts)

        # Index the full item and also its question alone, so a long answer cannot mask a leaked question.
        index_question = (self._question_words >= MIN_QUESTION_WORDS) & (
            self._question_words < words.counts
        )
        lengths = np.maximum(
            np.concatenate([words.counts, self._question_words * index_question])
            - TERM_WORDS
            + 1,
            0,
        )
        num_segments = -(-lengths // SEGMENT_TERMS)
        span_ids = sizes_to_group_ids(num_segments)
        segment_idx = concat_ranges(np.zeros_like(num_segments), num_segments)
        starts, ends = (
            lengths[span_ids] * (segment_idx + step) // num_segments[span_ids]
            for step in (0, 1)
        )
        ends = np.minimum(ends + self._verbatim_terms - 1, lengths[span_ids])
        self._item_of_segment = span_ids % max(len(questions), 1)
        segment_terms = self._hashes[
            concat_ranges(self._bounds[self._item_of_segment] + starts, ends - starts)
        ]
        self._index = Bm25Index(
            segment_terms, ends - starts, min_score, self._verbatim_terms
        )

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the benchmark items leaked by each full text."""
        hashes, term_counts = Words.alphanumeric(texts).shingles(TERM_WORDS)
        bounds = sizes_to_offsets(term_counts)
        leaks = [[] for _ in range(len(texts))]
        for (text_id, item), passages in sorted(self._retrieve(hashes, bounds).items()):
            text_hashes = hashes[bounds[text_id] : bounds[text_id + 1]]
            contexts = [
                text_hashes[max(start - SEGMENT_TERMS, 0) : start + 3 * SEGMENT_TERMS]
                for start, _ in passages
            ]
            if overlaps := self._verify(item, np.concatenate(contexts)):
                leaks[text_id].append(
                    (item, max(score for _, score in passages), *overlaps)
                )
        return pa.array(leaks, pa.list_(_LEAK_ARROW_TYPE))

    def _retrieve(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> dict[tuple[int, int], list[tuple[int, float]]]:
        """Return the start offset and score of each matching passage, keyed by text and item."""
        positions, term_ids = self._index.terms.find(hashes)
        num_passages = -(-np.diff(bounds) // SEGMENT_TERMS)
        text_ids = sizes_to_group_ids(num_passages)
        offsets = SEGMENT_TERMS * concat_ranges(
            np.zeros_like(num_passages), num_passages
        )
        starts = bounds[text_ids] + offsets
        term_starts, term_ends = np.searchsorted(
            positions,
            [starts, np.minimum(starts + 2 * SEGMENT_TERMS, bounds[text_ids + 1])],
        )
        # Vectorise WAND's first step over all passages: most have no pivot because their upper bound is too low.
        prefix_sums = np.concatenate([[0], np.cumsum(self._index.maxima[term_ids])])
        hits = defaultdict(list)
        for passage in np.flatnonzero(
            prefix_sums[term_ends] - prefix_sums[term_starts] >= 1
        ):
            query = np.unique(term_ids[term_starts[passage] : term_ends[passage]])
            for segment, score in self._index.search(query).items():
                hits[
                    int(text_ids[passage]), int(self._item_of_segment[segment])
                ].append((int(offsets[passage]), score))
        return hits

    def _verify(
        self, item: int, context_hashes: np.ndarray
    ) -> tuple[float | None, float | None] | None:
        """Return the fractions of question and answer words covered by matching shingles, or None if not a leak."""
        is_match = np.isin(
            self._hashes[self._bounds[item] : self._bounds[item + 1]], context_hashes
        )
        covered = np.convolve(is_match, np.ones(TERM_WORDS)) > 0
        question_mask, answer_mask = np.split(covered, [self._question_words[item]])
        question_overlap = (
            question_mask.mean() if len(question_mask) >= MIN_QUESTION_WORDS else 0.0
        )
        meets_min_overlap = max(covered.mean(), question_overlap) >= self._min_overlap
        longest_run = (
            np.diff(np.flatnonzero(np.concatenate([[True], ~is_match, [True]]))).max()
            - 1
        )
        is_overlap_leak = meets_min_overlap and covered.sum() >= min(
            MIN_QUESTION_WORDS, len(covered)
        )
        if not is_overlap_leak and longest_run < self._verbatim_terms:
            return None
        return tuple(
            mask.mean() if len(mask) else None for mask in (question_mask, answer_mask)
        )
