"""Document quality scoring from text features and site-level priors, using hierarchical empirical Bayes.

A classifier gives each text a likelihood ratio. Its prior is the fraction of high-quality documents under the same
path, shrunk toward the host mean, which is in turn shrunk toward the corpus mean. Shrinkage is estimated from the
between-site variance, so the text dominates the score when a site has few documents or all sites are similar.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.llm import words as characters
from carrel.llm.arrays import to_byte_buffer, mix64, sizes_to_group_ids
from carrel.llm.corpus import select_id_and_text, sample_labelled_docs, text_or_empty
from carrel.llm.logistic import fit_logistic, probability
from carrel.llm.tasks import map_texts
from carrel.llm.words import Words, classify_bytes
from carrel.operators.joins import lookup
from carrel.sources.scratch import materialize

FEATURE_NAMES = (
    "punctuation_share",
    "symbol_share",
    "digit_share",
    "upper_case_share",
    "line_break_share",
    "log_words",
    "log_word_bytes",
    "short_word_share",
    "distinct_word_share",
    "distinct_trigram_share",
)
# Each feature has linear spline knots at these quantiles, since both low and high values can indicate poor quality.
KNOT_QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
# Lower and upper bounds on prior strength, as a pseudo-count of documents.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1e6

_SHORT_WORD_BYTES = 3
_MAX_PRIOR = 0.999


def _distinct_ratio(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the fraction of distinct hashes per text. The text index is packed into the high bits of each hash."""
    bits = len(counts).bit_length()
    packed = np.sort(
        sizes_to_group_ids(counts).astype(np.uint64) << (64 - bits)
        | mix64(hashes) >> bits
    )
    duplicate_text_ids = packed[1:][packed[1:] == packed[:-1]] >> (64 - bits)
    return 1 - np.bincount(
        duplicate_text_ids.astype(np.int64), minlength=len(counts)
    ) / np.maximum(counts, 1)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURE_NAMES`` values per full text. No feature depends on a language's vocabulary."""
    data, offsets = to_byte_buffer(texts)
    byte_classes = classify_bytes(data)
    words = Words.alphanumeric(texts)
    word_text_ids = words.texts()

    def mean_over_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets)) / np.maximum(
            np.diff(offsets), 1
        )

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(word_text_ids, values, len(texts)) / np.maximum(
            words.counts, 1
        )

    char_classes = (
        characters.PUNCTUATION,
        characters.SYMBOL,
        characters.DIGIT,
        characters.UPPER,
    )
    return np.column_stack(
        [
            *(
                mean_over_bytes(byte_classes == char_class)
                for char_class in char_classes
            ),
            mean_over_bytes(data == ord("\n")),
            np.log1p(words.counts),
            np.log1p(mean_over_words(words.lengths)),
            mean_over_words(words.lengths <= _SHORT_WORD_BYTES),
            _distinct_ratio(words.hashes(), words.counts),
            _distinct_ratio(*words.shingles(3)),
        ]
    )


@dataclass(frozen=True)
class TraitScale:
    """Expands raw features into a standardised, piecewise linear basis, clipped to the training sample's range."""

    sample_range: np.ndarray
    bends: np.ndarray
    spread: np.ndarray

    @classmethod
    def of(cls, features: np.ndarray) -> "TraitScale":
        features = features if len(features) else np.zeros((1, len(FEATURE_NAMES)))
        sample_range, knots = (
            np.quantile(features, quantiles, axis=0)
            for quantiles in ((0, 1), (0, *KNOT_QUANTILES))
        )
        return cls(sample_range, knots, np.maximum(features.std(axis=0), 1e-3))

    def features(self, raw_features: np.ndarray) -> np.ndarray:
        clipped = np.clip(raw_features, *self.sample_range)
        return np.hstack(
            [np.maximum(clipped - knot, 0) / self.spread for knot in self.bends]
        )


@dataclass(frozen=True)
class QualityModel:
    """A logistic text quality classifier. ``base_logit`` is the log odds of the positive class in the training data."""

    scale: TraitScale
    weights: np.ndarray
    intercept: float
    base_logit: float

    def logits(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.scale.features(extract_text_features(texts)) @ self.weights
            + self.intercept
        )


def _extract_features_as_arrow(texts: pa.Array) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(
        extract_text_features(texts).ravel(), len(FEATURE_NAMES)
    ).cast(pa.list_(pa.float64()))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = 20_000,
) -> QualityModel:
    """Train a classifier on at most ``max_rows`` labelled documents. With no training data, every text scores 0.5."""
    sample = sample_labelled_docs(
        select_id_and_text(docs, id_col, text_col),
        labels.select(id_col, label_col),
        max_rows,
    )
    feature_array = map_texts(
        F.col("text"), _extract_features_as_arrow, "array<double>"
    ).alias("traits")
    table = (
        sample.select(F.xxhash64("text").alias("order"), "label", feature_array)
        .toArrow()
        .sort_by("order")
    )
    features = (
        pc.list_flatten(table["traits"]).to_numpy().reshape(-1, len(FEATURE_NAMES))
    )
    y = table["label"].to_numpy()
    scaler = TraitScale.of(features)
    weights, intercept = fit_logistic(
        scaler.features(features), y, np.ones(len(y)), ridge=0.1
    )
    return QualityModel(
        scaler,
        weights,
        intercept,
        float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))),
    )


def _posterior(
    score_sum: Column, size: Column, prior: Column, strength: float
) -> Column:
    return (score_sum + prior * strength) / (size + strength)


def _estimate_prior_strength(groups: DataFrame, doc_variance: float) -> float:
    """Estimate the prior strength, as a pseudo-count of documents, by the method of moments.

    ``groups`` has ``size``, ``good`` and ``prior`` columns. Group means deviate from their priors partly through
    sampling noise, determined by the per-document variance ``doc_variance``. Only the excess counts as between-group
    variance.
    """
    size = F.col("size")
    excess = F.pow(F.col("good") / size - F.col("prior"), 2) - doc_variance / size
    # Larger groups have less sampling noise, but log weighting keeps a very large site from dominating.
    weight = F.log(size)
    between_variance = groups.agg(
        F.try_divide(F.sum(weight * excess), F.sum(weight * (1 - 1 / size)))
    ).first()[0]
    if not between_variance or between_variance < 1e-12:
        return STRONGEST_PRIOR
    return min(max(doc_variance / between_variance - 1, WEAKEST_PRIOR), STRONGEST_PRIOR)


def smooth_scores_by_site(scored: DataFrame, base_logit: float = 0.0) -> DataFrame:
    """Add ``text_score``, ``host_quality``, ``path_quality`` and ``score`` to rows with ``site`` and ``logit``.

    ``site`` is a struct of ``host`` and ``path``. Each document contributes its text score to its site as a soft
    count. Priors are leave-one-out to avoid double counting: a path's prior comes from the host's other paths, and a
    document's from the path's other documents.
    """
    scored = scored.withColumn("text_score", probability(F.col("logit")))
    text_score = F.col("text_score")
    size = F.col("size")
    score_sum = F.col("good")
    global_mean, doc_variance = (
        value or 0.0
        for value in scored.agg(F.avg(text_score), F.var_pop(text_score)).first()
    )
    paths = materialize(
        scored.groupBy("site").agg(
            F.count("*").alias("size"), F.sum(text_score).alias("good")
        )
    )
    hosts = materialize(
        paths.groupBy("site.host").agg(
            F.sum(size).alias("size"), F.sum(score_sum).alias("good")
        )
    )
    host_strength = _estimate_prior_strength(
        hosts.withColumn("prior", F.lit(global_mean)), doc_variance
    )

    host_size = F.col("host_size")
    host_score_sum = F.col("host_good")
    sites = materialize(
        lookup(
            paths.select("*", "site.host"),
            hosts.toDF("host", "host_size", "host_good"),
            "host",
        ).select(
            *paths.columns,
            _posterior(
                host_score_sum, host_size, F.lit(global_mean), host_strength
            ).alias("host_quality"),
            _posterior(
                host_score_sum - score_sum,
                host_size - size,
                F.lit(global_mean),
                host_strength,
            ).alias("prior"),
        )
    )
    path_quality = _posterior(
        score_sum - text_score,
        size - 1,
        F.col("prior"),
        _estimate_prior_strength(sites, doc_variance),
    )
    prior = F.greatest(F.least(path_quality, F.lit(_MAX_PRIOR)), F.lit(1 - _MAX_PRIOR))
    score = probability(F.col("logit") - base_logit + F.log(prior / (1 - prior)))
    smoothed = lookup(scored, sites, "site").withColumns(
        {"path_quality": prior, "score": score}
    )
    return smoothed.drop("size", "good", "prior")


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    host_col: str,
    path_col: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's id, ``score``, ``keep`` and the underlying ``text_score``, ``host_quality``, ``path_quality``.

    Null texts, hosts and paths are treated as empty strings, so rows without a host are grouped together. Null ids
    pass through, duplicate rows are each counted, and empty input returns no rows.
    """
    site = F.struct(
        text_or_empty(docs, host_col).alias("host"),
        text_or_empty(docs, path_col).alias("path"),
    ).alias("site")
    logit = map_texts(docs[text_col], model.logits, "double").alias("logit")
    smoothed = smooth_scores_by_site(
        materialize(docs.select(docs[id_col].alias("id"), site, logit)),
        model.base_logit,
    )
    keep = (F.col("score") >= threshold).alias("keep")
    return smoothed.select(
        F.col("id").alias(id_col),
        "score",
        keep,
        "text_score",
        "host_quality",
        "path_quality",
    )
