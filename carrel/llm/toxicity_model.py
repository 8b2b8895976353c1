"""A sparse linear model of toxicity over words and stems, with counterfactual logit pairing (Garg et al., 2019)."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from carrel.llm.arrays import (
    GOLDEN_RATIO_64,
    HashIndex,
    sizes_to_offsets,
    hash_spans,
    sizes_to_group_ids,
    concat_ranges,
)
from carrel.llm.logistic import sigmoid
from carrel.llm.words import Words

# Word prefixes of these byte lengths act as stems, so the model generalises to word forms unseen in training.
STEM_BYTES = (4, 5, 6, 7, 8)
# A text gets its maximum passage score, so long texts neither dilute abuse nor accumulate score from harmless words.
# Passages are sliding windows with this stride in words and a length of twice the stride.
PASSAGE_STRIDE = 200

_MAX_ITERATIONS = 1500


def hash_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and stem, along with the index of its source word."""
    hashes = [words.hashes()]
    word_indices = [np.arange(len(words.starts))]
    for size in STEM_BYTES:
        eligible = np.flatnonzero(words.lengths >= size)
        hashes.append(
            hash_spans(words.data, words.starts[eligible], np.full(len(eligible), size))
            * GOLDEN_RATIO_64
        )
        word_indices.append(eligible)
    return np.concatenate(hashes), np.concatenate(word_indices)


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Select the given rows, which must be distinct, and reindex them from zero."""
        new_indices = np.full(self.height, -1)
        new_indices[rows] = np.arange(len(rows))
        mask = new_indices[self.rows] >= 0
        return SparseRows(
            len(rows),
            new_indices[self.rows[mask]],
            self.columns[mask],
            self.values[mask],
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def transposed_times(self, vector: np.ndarray, n_cols: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], n_cols)

    def curvature_bound(self, n_cols: int) -> np.ndarray:
        """Return a diagonal upper bound on the Gram matrix ``X.T @ X``, as a vector."""
        abs_matrix = self._replace(values=np.abs(self.values))
        return abs_matrix.transposed_times(abs_matrix.times(np.ones(n_cols)), n_cols)


def featurize(texts: pa.Array, vocabulary: HashIndex) -> tuple[SparseRows, np.ndarray]:
    """Return one feature row per passage and the passage count of each text. An empty text has one passage.

    The columns are a log-scaled count for each term, then a brevity feature and a constant 1 for the intercept.
    """
    words = Words.alphanumeric(texts)
    hashes, word_indices = hash_terms(words)
    positions, terms = vocabulary.find(hashes)
    order = np.argsort(word_indices[positions], kind="stable")

    counts = np.maximum(-(-words.counts // PASSAGE_STRIDE) - 1, 1)
    offsets = sizes_to_offsets(words.counts)
    starts = np.repeat(offsets[:-1], counts) + PASSAGE_STRIDE * concat_ranges(
        np.zeros_like(counts), counts
    )
    ends = np.minimum(starts + 2 * PASSAGE_STRIDE, np.repeat(offsets[1:], counts))
    lo, hi = np.searchsorted(word_indices[positions[order]], [starts, ends])

    n_features = len(vocabulary) + 2
    rows = np.arange(len(starts))
    flat_indices = (
        sizes_to_group_ids(hi - lo) * n_features
        + terms[order[concat_ranges(lo, hi - lo)]]
    )
    cells, term_counts = np.unique(flat_indices, return_counts=True)
    cells = np.concatenate(
        [cells, rows * n_features + n_features - 2, rows * n_features + n_features - 1]
    )
    values = np.concatenate(
        [
            np.log1p(term_counts),
            -np.log1p((ends - starts) / PASSAGE_STRIDE),
            np.ones(len(starts)),
        ]
    )
    row_order = np.argsort(cells, kind="stable")
    return (
        SparseRows(
            len(starts), *np.divmod(cells[row_order], n_features), values[row_order]
        ),
        counts,
    )


def fit_weights(
    features: SparseRows,
    labels: np.ndarray,
    deltas: SparseRows,
    n_features: int,
    fairness: float,
    l1_penalty: float,
) -> np.ndarray:
    """Minimise mean log loss + ``fairness`` x mean squared logit difference + ``l1_penalty`` x sum of term weights.

    Each row of ``deltas`` is the change in a text's features when identity terms are swapped. Only the intercept can
    be negative, so benign words cannot offset an insult and length alone never raises a score. Uses accelerated
    projected gradient descent with restarts.
    """
    is_term = np.arange(n_features) < n_features - 2
    lower_bounds = np.append(np.zeros(n_features - 1), -np.inf)
    ridge = 0.01

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        loss_grad = features.transposed_times(
            sigmoid(features.times(weights)) - labels, n_features
        )
        fairness_grad = (
            2 * fairness * deltas.transposed_times(deltas.times(weights), n_features)
        )
        return (
            loss_grad
            + fairness_grad
            + l1_penalty * features.height * is_term
            + ridge * weights
        )

    step_sizes = 1 / (
        features.curvature_bound(n_features) / 4
        + 2 * fairness * deltas.curvature_bound(n_features)
        + ridge
    )
    weights = lookahead = np.zeros(n_features)
    steps_since_restart = 0
    for _ in range(_MAX_ITERATIONS):
        gradient = compute_gradient(lookahead)
        new_weights = np.maximum(lookahead - step_sizes * gradient, lower_bounds)
        update, weights = new_weights - weights, new_weights
        if np.abs(update).max() < 1e-5:
            break
        steps_since_restart = 0 if gradient @ update > 0 else steps_since_restart + 1
        lookahead = weights + update * steps_since_restart / (steps_since_restart + 3)
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: HashIndex
    weights: np.ndarray

    def worst_passages(self, passages: SparseRows, counts: np.ndarray) -> np.ndarray:
        """Return the row index of each text's highest-scoring passage, given the output of ``featurize``."""
        return np.lexsort((-passages.times(self.weights), sizes_to_group_ids(counts)))[
            sizes_to_offsets(counts)[:-1]
        ]

    def scores(self, texts: pa.Array) -> pa.Array:
        passages, counts = featurize(texts, self.vocabulary)
        top_passages = passages.take(self.worst_passages(passages, counts))
        return pa.array(sigmoid(top_passages.times(self.weights)), pa.float64())
