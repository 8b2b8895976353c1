"""Test the toxicity model's held-out accuracy and counterfactual fairness penalty. All abusive text is synthetic."""

import random
import zlib

import pyarrow as pa
import pytest

from carrel.llm import queries
from carrel.llm.toxicity import (
    IDENTITY_TERMS,
    drop_toxic,
    swap_identities,
    train_toxicity_model,
)
from tests.llm.corpora import (
    DOCUMENTS,
    LABELS,
    documents,
    random_words,
    read_stored_rows,
)
from tests.support import (
    create_df,
    get_executed_plan,
    collect_sorted_rows,
    write_tables,
)

INSULTS = ["idiot", "idiots", "moron", "scum"]


@pytest.fixture(scope="module")
def biased_corpus(spark):
    """Return documents and labels where two identity terms occur only in toxic texts, some of which have no insult."""
    rng, rows, labels = random.Random(1), [], []
    for n in range(600):
        is_toxic = n % 4 == 0
        injected_terms = [
            rng.choice(["muslim", "gay"]),
            *rng.sample(INSULTS, 0 if n % 40 == 0 else 1 + n % 3 % 2),
        ]
        rows.append(
            (
                n,
                " ".join(
                    random_words(n, 12, vocabulary=300) + injected_terms * is_toxic
                ),
            )
        )
        labels.append((n, int(is_toxic)))
    rows += [(600, None), (None, "idiot"), rows[0]]
    labels += [(600, 0), (None, 1), (5, None), labels[0]]
    return documents(spark, rows), create_df(spark, "doc_id bigint, toxic int", labels)


@pytest.fixture(scope="module")
def fair_model(biased_corpus):
    return train_toxicity_model(*biased_corpus)


def test_swaps_only_whole_identity_terms_within_their_group():
    swapped = swap_identities(
        pa.array(["Many Muslim women, a manual.", "", "Nobody."])
    ).to_pylist()
    first_word, religion_term, gender_term, *rest = swapped[0].split()
    assert (first_word, rest, swapped[1:]) == (
        "Many",
        ["a", "manual."],
        ["", "Nobody."],
    )
    assert religion_term in set(IDENTITY_TERMS[0]) - {"muslim"} and gender_term in (
        "boys,",
        "girls,",
        "men,",
    )


def test_fairness_penalty_removes_identity_bias_and_still_detects_abuse(
    biased_corpus, fair_model
):
    neutral_texts = pa.array(
        [
            "my muslim neighbour bakes bread",
            "a gay couple moved in",
            "my hindu neighbour bakes bread",
        ]
    )
    baseline_scores = (
        train_toxicity_model(*biased_corpus, fairness=0)
        .scores(neutral_texts)
        .to_pylist()
    )
    fair_scores = fair_model.scores(neutral_texts).to_pylist()
    assert (
        min(baseline_scores[:2]) > 0.7
        and max(fair_scores) < 0.2
        and abs(fair_scores[0] - fair_scores[2]) < 0.02
    )
    assert (
        min(
            fair_model.scores(
                pa.array(["you IDIOT!!", "that hindu moron", "idiotic scum"])
            ).to_pylist()
        )
        > 0.7
    )


def test_filter_scores_full_text_and_keeps_edge_case_rows(spark, fair_model):
    long_text = " ".join(random_words("long", 300_000, vocabulary=300))
    docs_df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (None, "kind"),
            (3, long_text),
            (3, long_text),
            (4, long_text + " idiot moron scum"),
        ],
    )
    assert collect_sorted_rows(drop_toxic(docs_df, fair_model)) == collect_sorted_rows(
        docs_df.where("doc_id IS DISTINCT FROM 4")
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scored_df = queries.toxicity_scores(spark, sample_dir)
    scores = {row.doc_id: row for row in scored_df.collect()}
    labels = read_stored_rows(sample_dir, "labels")
    assert all(
        row.held_out == (zlib.crc32(str(n).encode()) % 3 == 1)
        for n, row in scores.items()
    )
    labelled_rows = ((label["toxic"], scores[label["doc_id"]]) for label in labels)
    held_out = [(toxic, row.predicted) for toxic, row in labelled_rows if row.held_out]
    assert held_out.count((1, 1)) >= 2 * held_out.count((1, 0)) and held_out.count(
        (0, 1)
    ) <= 0.02 * len(held_out)
    assert get_executed_plan(scored_df).count("on_texts(") == 1

    flipped_labels = [
        {**label, "toxic": label["toxic"] ^ scores[label["doc_id"]].held_out}
        for label in labels
    ]
    data_dir = write_tables(
        tmp_path,
        {
            DOCUMENTS: read_stored_rows(sample_dir, "documents")[::-1],
            LABELS: flipped_labels,
        },
    )
    assert collect_sorted_rows(
        queries.toxicity_scores(spark, data_dir)
    ) == collect_sorted_rows(scored_df)


def test_score_defaults_to_half_without_labels(spark, tmp_path, empty_corpus):
    data_dir = write_tables(
        tmp_path, {DOCUMENTS: [{"doc_id": 0, "text": "idiot"}], LABELS: []}
    )
    assert collect_sorted_rows(
        queries.toxicity_scores(spark, data_dir), "score", "predicted"
    ) == [(0.5, 0)]
    assert queries.toxicity_scores(spark, empty_corpus).collect() == []
