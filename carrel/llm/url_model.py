"""Character-level Markov models of accepted and rejected URLs, trained and applied with DataFrame operations.

Each model predicts a character from up to ``order`` preceding characters. Orders are interpolated with Witten-Bell
smoothing and rare contexts are pruned, so the effective order varies by position. Non-ASCII characters are treated
as their UTF-8 bytes. The models are stored as DataFrames and applied with joins, so they can be of any size.

Every URL has a ``fold`` from 0 to 9. A separate pair of models is trained per fold, so that URLs can be scored
out-of-fold.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrel.operators.joins import lookup
from carrel.sources.scratch import materialize

_MODELS = ("accepted", "rejected")
_ALPHABET_SIZE = 256
_BOUNDARY_MARKER = b"\0"


def _extract_ngrams(urls_df: DataFrame, order: int, *columns: str) -> DataFrame:
    """Emit a ``gram`` per URL character and end marker: the fold, ``order`` preceding characters, and the character."""
    padded = F.concat(
        F.lit(_BOUNDARY_MARKER * order),
        F.col("url").cast("binary"),
        F.lit(_BOUNDARY_MARKER),
    ).alias("padded")
    positions = F.explode(F.sequence(F.lit(1), F.length("padded") - order)).alias(
        "place"
    )
    characters_df = urls_df.select(
        *columns, F.col("fold").cast("string").cast("binary"), padded
    ).select("*", positions)
    return characters_df.select(
        *columns,
        F.concat("fold", F.substring("padded", F.col("place"), order + 1)).alias("gram")
    )


def _expand_contexts(ngrams_df: DataFrame, order: int) -> DataFrame:
    """Pair each n-gram's last character (``symbol``) with each fold-prefixed ``context`` of length 0 to ``order``."""
    depth = F.col("depth")
    context = F.concat(
        F.substring("gram", 1, 1), F.substring("gram", order + 2 - depth, depth)
    )
    exploded_df = ngrams_df.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.lit(order)))
    )
    return exploded_df.withColumns(
        {"context": context, "symbol": F.hex(F.substring("gram", -1, 1))}
    )


def train_models(
    examples_df: DataFrame, order: int, min_context_count: int
) -> DataFrame:
    """Train both models on rows of ``url``, ``fold`` and ``rejected``, returning one row per context.

    Under each model, P(symbol | context) = ``seen[symbol]`` + ``escape`` x P(symbol | the next shorter context).
    """
    rejected = F.col("rejected")
    ngram_counts_df = (
        _extract_ngrams(examples_df, order, "rejected")
        .groupBy("gram")
        .agg(
            F.count_if(~rejected).alias("accepted"),
            F.count_if(rejected).alias("rejected"),
        )
    )
    sums = (F.sum(model).alias(model) for model in _MODELS)
    counts_df = (
        _expand_contexts(ngram_counts_df, order).groupBy("context", "symbol").agg(*sums)
    )
    # Window partitions stay small: each context has at most 256 rows, one per symbol.
    context_window = Window.partitionBy("context")
    seen_probs, escape_probs = [], []
    for model in _MODELS:
        total = F.sum(model).over(context_window)
        num_symbols = F.count_if(F.col(model) > 0).over(context_window)
        has_min_count = total >= max(min_context_count, 1)
        seen_probs.append(
            F.when(has_min_count, F.col(model) / (total + num_symbols))
            .otherwise(0.0)
            .alias(model)
        )
        escape_probs.append(
            F.when(has_min_count, num_symbols / (total + num_symbols))
            .otherwise(1.0)
            .alias(model)
        )
    probs_df = counts_df.select(
        "context",
        "symbol",
        F.struct(*seen_probs).alias("seen"),
        F.struct(*escape_probs).alias("escape"),
    )
    frequent_contexts = probs_df.where(
        F.least("escape.accepted", "escape.rejected") < 1
    ).groupBy("context", "escape")
    return materialize(
        frequent_contexts.agg(
            F.map_from_entries(F.collect_list(F.struct("symbol", "seen"))).alias("seen")
        )
    )


def _log_probability(steps: Column, model: str) -> Column:
    def interpolate(lower_order_prob: Column, step: Column) -> Column:
        return (
            F.coalesce(step["seen"][model], F.lit(0.0))
            + F.coalesce(step["escape"][model], F.lit(1.0)) * lower_order_prob
        )

    return F.log(F.aggregate(steps, F.lit(1 / _ALPHABET_SIZE), interpolate))


def compute_log_ratios(
    urls_df: DataFrame, models_df: DataFrame, order: int, key_col: str
) -> DataFrame:
    """Compute the rejected-to-accepted log-likelihood ratio of ``url`` per ``key_col``, in nats per character.

    The models are evaluated once per distinct n-gram rather than once per occurrence.
    """
    ngrams_df = _extract_ngrams(urls_df, order, key_col)
    contexts_df = lookup(
        _expand_contexts(materialize(ngrams_df.select("gram").distinct()), order),
        models_df,
        "context",
    )
    step = F.struct(
        "depth", F.try_element_at("seen", F.col("symbol")).alias("seen"), "escape"
    )
    steps_df = contexts_df.groupBy("gram").agg(
        F.sort_array(F.collect_list(step)).alias("steps")
    )
    log_ratio = _log_probability(F.col("steps"), "rejected") - _log_probability(
        F.col("steps"), "accepted"
    )
    log_ratios_df = materialize(steps_df.select("gram", log_ratio.alias("difference")))
    # Round off floating-point differences caused by summation order, so identical URLs get identical scores.
    mean_log_ratio = F.round(F.avg("difference"), 9).alias("log_ratio")
    return (
        lookup(ngrams_df, log_ratios_df, "gram", "inner")
        .groupBy(key_col)
        .agg(mean_log_ratio)
    )
