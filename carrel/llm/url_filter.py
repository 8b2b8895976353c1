"""URL filtering with allow/block rules and a classifier fallback for URLs that match no rule."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.llm.corpus import ascii_lower, text_or_empty
from carrel.llm.logistic import fit_logistic, probability
from carrel.llm.url_model import compute_log_ratios, train_models
from carrel.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# Hostname keywords that indicate gambling, drug, adult and advertising sites.
SUSPECT_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "warez",
    "xxx",
)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; empty without ``://``."""
    return ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``."""
    return F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)


def _match_longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule. Ties go to the first rule listed."""
    matches = (
        F.when(
            rule.fits(host, path),
            F.struct(
                F.lit(str(rule)).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _calibrate_log_ratio(log_ratio: Column, examples_df: DataFrame) -> Column:
    """Apply Platt scaling. The collect is small: scores are binned to 0.01 and smoothing bounds their range."""
    counts = (
        examples_df.groupBy(F.round(log_ratio, 2), F.col("rejected").cast("int"))
        .count()
        .collect()
    )
    if len({rejected for _, rejected, _ in counts}) < 2:
        return F.lit(0.5)
    scores, targets, weights = np.array(sorted(counts), float).T
    (slope,), intercept = fit_logistic(scores[:, None], targets, weights, ridge=0.01)
    return probability(log_ratio * float(slope) + intercept)


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[Rule],
    id_col: str = "page_id",
    url_col: str = "url",
    rejected_col: str | None = None,
    suspect_words: Sequence[str] = SUSPECT_HOST_WORDS,
    order: int = 4,
    min_context_count: int = 3,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``block_probability``.

    The longest matching rule sets the verdict, falling back to calibrated models trained on all distinct labeled URLs.
    Labels come from, in order of precedence: the matching rule, the boolean ``rejected_col``, and whether the host
    contains one of the ``suspect_words``, if any are given. With rule labels alone, entire domains without an allow
    rule would look rejected. URLs are split into two folds and scored out-of-fold to prevent label leakage.

    The probability is 0.5 unless the calibration data contains both classes. A null URL is treated as empty, as are
    its host and path. Null ids and duplicate rows are preserved, and empty input returns no rows.
    """
    url = text_or_empty(pages_df, url_col)
    host, path = url_host(url), url_path(url)
    label = (
        pages_df[rejected_col].cast("boolean")
        if rejected_col
        else F.lit(None).cast("boolean")
    )
    parsed_df = pages_df.select(
        F.monotonically_increasing_id().alias("row"),
        pages_df[id_col].alias("id"),
        ascii_lower(url).alias("url"),
        host.alias("host"),
        path.alias("path"),
        label.alias("rejected"),
    ).withColumn("rule", _match_longest_rule(rules, F.col("host"), F.col("path")))
    label_sources = [F.col("rule.verdict") == BLOCK, F.col("rejected")]
    if suspect_words:
        label_sources.append(
            F.col("host").rlike(
                f"(?<![a-z])(?:{'|'.join(map(re.escape, suspect_words))})(?![a-z])"
            )
        )
    urls_df = materialize(parsed_df.withColumn("rejected", F.coalesce(*label_sources)))

    fold = F.pmod(F.xxhash64("url"), F.lit(2))
    examples_df = urls_df.select("url", "rejected").dropna().distinct()
    models_df = train_models(
        examples_df.withColumn("fold", fold), order, min_context_count
    )
    scored_df = materialize(
        urls_df.join(
            compute_log_ratios(
                urls_df.withColumn("fold", 1 - fold), models_df, order, "row"
            ),
            "row",
        )
    )
    calibration_df = (
        scored_df.select("url", "rejected", "log_ratio").dropna().distinct()
    )
    block_probability = _calibrate_log_ratio(F.col("log_ratio"), calibration_df)
    model_verdict = F.when(block_probability > block_threshold, BLOCK).otherwise(ALLOW)
    return scored_df.select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", model_verdict).alias("verdict"),
        "log_ratio",
        block_probability.alias("block_probability"),
    )
