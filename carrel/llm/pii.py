"""Weakly supervised PII detection using only DataFrame operations.

Patterns extract candidate spans, and regex, checksum, gazetteer and context labelers vote on each one. Expectation-
maximisation weights the labelers by their agreement across the corpus, and a logistic span classifier trained on the
resulting soft labels makes the final prediction. Votes and features have low cardinality, so Spark counts candidates
per combination and both models are fitted to that aggregate, whose size does not grow with the corpus.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrel.llm.corpus import select_id_and_text
from carrel.llm.label_model import fit_label_model
from carrel.llm.logistic import fit_logistic, probability
from carrel.llm.pii_kinds import (
    CERTAIN_KINDS,
    IMPERSONAL_CUES,
    IMPERSONAL_WORDS,
    LEARNED_KINDS,
    SpanKind,
    any_of,
)
from carrel.sources.scratch import materialize

KINDS = CERTAIN_KINDS + LEARNED_KINDS
# The context labelers read this many characters before a candidate.
CONTEXT_CHARS = 40

_SPAN_CLASSIFIER_RIDGE = 0.01


def _extract_candidates(texts: DataFrame) -> DataFrame:
    """Return one row per candidate, with the length and trailing text of the gap since the previous match of its kind.

    A text without candidates yields one row of nulls, which avoids joining back to the input.
    """
    trigger_cols = {
        trigger: f"trigger_{index}"
        for index, trigger in enumerate(sorted({kind.trigger for kind in KINDS}))
    }
    with_triggers = texts.withColumns(
        {name: F.col("text").rlike(trigger) for trigger, name in trigger_cols.items()}
    )
    matches = {
        kind.name: F.when(
            F.col(trigger_cols[kind.trigger]),
            F.regexp_extract_all("text", F.lit(kind.pattern), 0),
        )
        for kind in KINDS
    }

    def build_candidates(index: int, kind: SpanKind) -> Column:
        def build_struct(value: Column, gap: Column) -> Column:
            context = F.right(gap, F.lit(CONTEXT_CHARS)).alias("before")
            return F.struct(
                F.lit(index).alias("kind"),
                value.alias("value"),
                F.length(gap).alias("gap"),
                context,
            )

        gaps = F.slice(F.split("text", kind.pattern), 1, F.size(kind.name))
        return F.when(
            F.size(kind.name) > 0, F.zip_with(kind.name, gaps, build_struct)
        ).otherwise(F.array())

    all_candidates = F.concat(
        *(build_candidates(index, kind) for index, kind in enumerate(KINDS))
    )
    row_id = F.monotonically_increasing_id().alias("row")
    extracted = with_triggers.withColumns(matches).select(
        row_id, "id", all_candidates.alias("candidates")
    )
    exploded = extracted.select(
        "row", "id", F.posexplode_outer("candidates").alias("place", "candidate")
    )
    return exploded.select("row", "id", "place", "candidate.*")


def _evaluate_by_kind(build_predicate: Callable[[SpanKind], Column | None]) -> Column:
    """Evaluate the predicate for each candidate's kind, returning null if that kind has none."""
    predicates = ((index, build_predicate(kind)) for index, kind in enumerate(KINDS))
    return F.coalesce(
        *(
            F.when(F.col("kind") == index, expr)
            for index, expr in predicates
            if expr is not None
        )
    )


def _add_span_offsets(candidates: DataFrame) -> DataFrame:
    """Compute span offsets as a running sum of gap and match lengths per text. Later steps reuse this shuffle."""
    running_window = (
        Window.partitionBy("row", "kind")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.sum(F.col("gap") + F.col("length")).over(running_window)
    return candidates.repartition("row").withColumns(
        {"start": end - F.col("length"), "end": end}
    )


def _is_preceded_by(words: str) -> Column:
    """Check whether any of ``words`` is among the three words before the candidate."""
    return F.col("before").rlike(
        rf"(?iu){any_of(words)}(?:\P{{L}}+\p{{L}}+){{0,2}}\P{{L}}*$"
    )


def labeler_votes() -> dict[str, Column]:
    """Return each labeler's vote on a candidate: 1 for PII, -1 for non-PII, or 0 to abstain."""
    value = F.col("value")

    def vote(positive: Column, negative: Column) -> Column:
        return F.when(positive, 1).when(negative, -1).otherwise(0)

    in_gazetteer = _evaluate_by_kind(
        lambda kind: kind.known and value.rlike(kind.known)
    )
    has_non_pii_word = value.rlike(any_of(IMPERSONAL_WORDS)) & ~value.rlike("^[0-9]")
    is_well_formed = _evaluate_by_kind(
        lambda kind: kind.form and value.rlike(f"^(?:{kind.form})$")
    )
    is_repeated_char = value.rlike(r"^\W*+(\w)(?:\W|\1)*+$")
    has_context_cue = _evaluate_by_kind(lambda kind: _is_preceded_by(kind.cues))
    return {
        "regex": vote(is_well_formed & ~is_repeated_char, is_repeated_char),
        "checksum": vote(F.col("passes"), ~F.col("passes")),
        "gazetteer": vote(in_gazetteer & ~has_non_pii_word, has_non_pii_word),
        "context": vote(has_context_cue, _is_preceded_by(IMPERSONAL_CUES)),
    }


def _add_votes_and_features(candidates: DataFrame) -> DataFrame:
    """Add ``votes`` and ``features``. The features encode the votes, the kind and signals that no labeler uses."""
    votes = labeler_votes()
    features = [
        *(
            F.col("votes")[labeler] == sign
            for labeler in range(len(votes))
            for sign in (1, -1)
        ),
        *(F.col("kind") == index for index in range(len(KINDS))),
        F.length("value") >= 16,
        F.col("value").contains(" "),
        F.col("before").rlike(r"[:=]\W*$"),
        F.col("before").rlike(r"(?:^|[.!?\n])\s*$"),
    ]
    passes_check = _evaluate_by_kind(
        lambda kind: kind.check and kind.check(F.col("value"))
    )
    validated = candidates.withColumns(
        {"passes": passes_check, "length": F.length("value")}
    )
    with_votes = validated.withColumn("votes", F.array(*votes.values()))
    return with_votes.withColumn(
        "features", F.array(*features).cast("array<int>")
    ).drop("value", "before")


def _train_span_classifier(candidates: DataFrame) -> Column:
    """Train the span classifier from the votes on ``candidates`` and return its PII probability expression."""
    combinations = sorted(candidates.groupBy("votes", "features").count().collect())
    if not combinations:
        return F.lit(0.0)
    votes, features, counts = (np.array(column, float) for column in zip(*combinations))
    soft_labels = fit_label_model(votes, counts).posteriors
    weights, intercept = fit_logistic(
        features, soft_labels, counts, _SPAN_CLASSIFIER_RIDGE
    )
    terms = F.zip_with(
        "features", F.lit(weights.tolist()), lambda feature, weight: feature * weight
    )
    return probability(
        F.aggregate(terms, F.lit(intercept), lambda acc, term: acc + term)
    )


def _overlaps_certain_span() -> Column:
    def build_running_window(direction: Callable[[str], Column]) -> Window:
        window = Window.partitionBy("row").orderBy(
            direction("start"), direction("kind")
        )
        return window.rowsBetween(Window.unboundedPreceding, 0)

    latest_end = F.max(F.when(F.col("certain"), F.col("end"))).over(
        build_running_window(F.asc)
    )
    next_start = F.min(F.when(F.col("certain"), F.col("start"))).over(
        build_running_window(F.desc)
    )
    return F.coalesce(
        (latest_end > F.col("start")) | (next_start < F.col("end")), F.lit(False)
    )


def find_personal_data(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's id and PII ``spans``, with ``start``, ``end``, ``kind``, ``certain`` and ``probability``.

    Offsets are zero-based code point positions with exclusive ends. Spans are sorted by start, then in ``KINDS``
    order. Rule-based (``certain``) spans are always included; learned spans must score at least ``threshold`` and not
    overlap a rule-based span. Null and empty texts have no spans. Null ids and duplicate rows pass through, and empty
    input returns no rows.
    """
    # Materialize before any shuffle so that row ids stay stable across task retries.
    candidates = materialize(
        _add_votes_and_features(
            _extract_candidates(select_id_and_text(docs, id_col, text_col))
        )
    )
    is_learned = F.col("kind") >= len(CERTAIN_KINDS)
    is_certain = ~is_learned & F.coalesce("passes", F.lit(True))
    score = _train_span_classifier(candidates.where(is_certain | is_learned))
    scored = _add_span_offsets(
        candidates.withColumns({"certain": is_certain, "probability": score}).drop(
            "votes", "features"
        )
    )
    is_accepted = F.col("certain") | (
        is_learned & (F.col("probability") >= threshold) & ~_overlaps_certain_span()
    )
    span = F.when(
        is_accepted, F.struct("start", "kind", "end", "certain", "probability")
    ).alias("span")
    sorted_spans = F.sort_array(F.collect_list("span"))
    kind_names = F.lit([kind.name for kind in KINDS])
    spans = F.transform(
        sorted_spans, lambda span: span.withField("kind", kind_names[span["kind"]])
    ).alias("spans")
    return (
        scored.select("row", "id", span)
        .groupBy("row", "id")
        .agg(spans)
        .select(F.col("id").alias(id_col), "spans")
    )
