"""Test the quality model's held-out accuracy, and per-site smoothing on synthetic scores."""

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carrel.llm import queries
from carrel.llm.quality import (
    FEATURE_NAMES,
    smooth_scores_by_site,
    score_quality,
    extract_text_features,
    train_quality_model,
)
from tests.llm.corpora import documents, random_words, read_stored_rows
from tests.support import create_df, in_order


def compute_pooled_scores(spark, logits_by_site):
    """Return the smoothed score of one zero-logit document per site, given the logits of the site's other documents."""
    rows = [
        (*site, float(logit))
        for site, logits in logits_by_site.items()
        for logit in [*logits, 0]
    ]
    logits_df = create_df(spark, "host string, path string, logit double", rows)
    logits_df = logits_df.select(F.struct("host", "path").alias("site"), "logit")
    return {
        tuple(row.site): row.score
        for row in smooth_scores_by_site(logits_df).where("logit = 0").collect()
    }


def test_text_features_match_hand_computed_values():
    empty_features, features = extract_text_features(
        pa.array(["", "Go go GO go,\n$1 éléphant"])
    ).tolist()
    expected = [
        1 / 26,
        1 / 26,
        1 / 26,
        3 / 26,
        1 / 26,
        math.log(7),
        math.log(1 + 19 / 6),
        5 / 6,
        3 / 6,
        3 / 4,
    ]
    assert dict(zip(FEATURE_NAMES, features)) == pytest.approx(
        dict(zip(FEATURE_NAMES, expected))
    )
    assert empty_features == [0] * 8 + [1, 1]


def test_site_prior_weight_increases_with_document_count(spark, no_broadcast):
    good_logits = [3] * 40 + [-3] * 10
    bad_logits = [3] * 10 + [-3] * 40
    sites = {
        ("good", "/a"): good_logits,
        ("good", "/b"): good_logits,
        ("good", "/spam"): bad_logits,
        ("good", "/new"): [],
    }
    sites |= {
        ("bad", "/a"): bad_logits,
        ("bad", "/b"): bad_logits,
        ("bad", "/gems"): good_logits,
        ("bad", "/new"): [],
    }
    sites |= {("sparse", "/"): [-3], ("unknown", "/"): []}
    scores = compute_pooled_scores(spark, sites)
    ranking = [
        ("bad", "/a"),
        ("good", "/spam"),
        ("bad", "/new"),
        ("unknown", "/"),
        ("good", "/new"),
        ("good", "/a"),
    ]
    assert sorted(ranking, key=scores.get) == ranking
    assert (
        scores["bad", "/a"]
        < scores["sparse", "/"]
        < scores["unknown", "/"]
        == pytest.approx(0.5, abs=0.01)
    )


def test_smoothing_ignores_random_variation_between_sites(spark):
    rng = random.Random(1)
    sites = {
        (f"host{n // 3}", f"/{n % 3}"): rng.choices([3, -3], k=8) for n in range(150)
    }
    assert all(
        abs(score - 0.5) < 0.05
        for score in compute_pooled_scores(spark, sites).values()
    )


def test_held_out_predictions_match_labels(spark, sample_dir):
    scored_df = queries.quality_scores(spark, sample_dir).withColumn(
        "held_out", queries.is_held_out(F.col("doc_id"))
    )
    rows_by_id = {row.doc_id: row for row in scored_df.collect()}
    labels = {
        row["doc_id"]: row["quality"] for row in read_stored_rows(sample_dir, "labels")
    }
    correct = [
        rows_by_id[doc_id].keep == quality
        for doc_id, quality in labels.items()
        if rows_by_id[doc_id].held_out
    ]
    assert len(rows_by_id) == len(read_stored_rows(sample_dir, "documents")) and sum(
        correct
    ) >= 0.97 * len(correct)


def test_handles_nulls_duplicates_and_long_texts(spark, empty_corpus):
    rows = [
        (n, (" " if n % 2 else "$$$ ").join(random_words(n, 30 + n))) for n in range(40)
    ]
    edge_cases = [
        (None, rows[1][1]),
        rows[1],
        (41, " ".join(random_words(1, 200_000, vocabulary=10**6))),
        (50, None),
        (51, ""),
    ]
    docs_df = documents(spark, rows + edge_cases).withColumn(
        "host", F.when(F.col("doc_id") < 20, "a")
    )
    labels_df = create_df(
        spark,
        "doc_id bigint, quality int",
        [(n, n % 2) for n in range(40)] + [(50, None), (None, 1)],
    )
    scored_rows = score_quality(
        docs_df, train_quality_model(docs_df, labels_df), "host", "path"
    ).collect()
    assert all(0 <= row.score <= 1 for row in scored_rows)
    predictions = in_order((row.doc_id, row.keep, row.score) for row in scored_rows)
    assert [row[:2] for row in predictions[:-2]] == in_order(
        (n, n is None or n % 2 == 1) for n, _ in rows + edge_cases[:3]
    )
    assert predictions[-2][1:] == predictions[-1][1:]
    assert queries.quality_scores(spark, empty_corpus).collect() == []
