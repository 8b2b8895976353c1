"""Test near-duplicate detection against a brute-force reference implementation."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from carrel.llm import near_dedup, queries, sql
from carrel.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from carrel.llm.sketches import ShingleSimilarity
from tests import brute_force
from tests.llm.corpora import documents, random_words
from tests.support import assert_matches_sql, in_order, collect_sorted_rows


def shingle_set(text, width):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_near_dedup(rows, width):
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in rows}
    pairs = combinations(filter(shingles.get, shingles), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    component_ids = {
        doc_id: min(component)
        for component in brute_force.components(edges)
        for doc_id in component
    }
    return sorted(
        (n, len(shingles[n]), component_ids.get(n, n), component_ids.get(n, n) == n)
        for n in shingles
    )


def apply_random_edits(words, num_edits, seed):
    positions = set(random.Random(seed).sample(range(len(words)), num_edits))
    return [
        f"edit{seed}x{position}" if position in positions else word
        for position, word in enumerate(words)
    ]


def make_near_duplicate_corpus():
    """Build clusters near the threshold, a long chain, short texts, and unrelated texts that share boilerplate."""
    texts = [
        apply_random_edits(random_words("large", 150), n % 14, n) for n in range(120)
    ]
    texts += [
        apply_random_edits(
            random_words(n % 20, 20 + 25 * (n % 20)),
            1 + n % 20 * (n % 3) // 2,
            1000 + n,
        )
        for n in range(100)
    ]
    texts += [random_words("chain", 500)[9 * n : 9 * n + 100] for n in range(40)]
    texts += [
        random_words("boilerplate", 80) + random_words(f"own{n}", 2 + n)
        for n in range(60)
    ]
    texts += [random_words("short", 14)[:n] for n in range(15)] + [
        random_words(f"few{n}", 12, vocabulary=3) for n in range(40)
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


def test_job_matches_reference_sql(spark, sample_dir, empty_corpus):
    for data_dir in (sample_dir, empty_corpus):
        assert_matches_sql(
            queries.near_dedup(spark, data_dir), data_dir, sql.NEAR_DUPLICATES
        )


@pytest.mark.parametrize(("width", "plan"), [(2, "no_broadcast"), (5, "spark")])
def test_matches_brute_force_when_clusters_span_many_blocks(
    spark, request, monkeypatch, width, plan
):
    request.getfixturevalue(plan)
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 6)
    rows = make_near_duplicate_corpus()
    assert collect_sorted_rows(
        find_near_duplicates(documents(spark, rows), ShingleSimilarity(width))
    ) == brute_force_near_dedup(rows, width)


def test_handles_nulls_duplicates_threshold_ties_and_long_texts(spark):
    long_doc = random_words("long", 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t"),
        (4, "Word"),
        (5, "\vword\r\n"),
        (6, "É"),
        (7, "é"),
        (8, "a\u00a0b"),
    ]
    # Sharing 4 of 5 shingles is exactly at the threshold; 3 of 4 is below it.
    rows += [
        (9, "a b c d e"),
        (10, "A B C D E F"),
        (11, "a b c d"),
        (12, " ".join(long_doc)),
        (13, " ".join(long_doc[9:])),
    ]
    result = find_near_duplicates(
        documents(spark, [*rows, (5, "\vword\r\n"), (None, "word")]),
        ShingleSimilarity(2),
    )
    assert collect_sorted_rows(result) == in_order(
        [*brute_force_near_dedup(rows, 2), (5, 1, 4, False), (None, 1, None, True)]
    )
    assert collect_sorted_rows(
        result.where("not kept").distinct(), "doc_id", "component_id"
    ) == [(5, 4), (10, 9), (13, 12)]


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    texts = [
        random_words(1, 200),
        apply_random_edits(random_words(1, 200), 2, 0),
        random_words(2, 200),
        [],
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    assert collect_sorted_rows(drop_near_duplicates(docs)) == collect_sorted_rows(
        docs.where("doc_id <> 1")
    )


def test_union_sketch_estimates_jaccard_similarity():
    similarity = ShingleSimilarity(shingle_words=1)
    estimates = []
    for trial in range(100):
        words = [f"t{trial}w{n}" for n in range(1000)]
        estimates.append(
            similarity.estimates(
                pa.array([" ".join(words[:900]), " ".join(words[100:])])
            )[0, 1]
        )
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.015)
    assert np.std(estimates) == pytest.approx(0.04, abs=0.01)


def test_sketch_parameters_depend_on_shingle_width_and_threshold():
    assert [ShingleSimilarity(width).values_per_list for width in (2, 3, 5, 9)] == [
        3,
        2,
        1,
        1,
    ]
    assert ShingleSimilarity(2, threshold=0.5).values_per_list == 1
    assert ShingleSimilarity(threshold=1).lists_in_common == list(range(97))
    with pytest.raises(ValueError, match="threshold"):
        ShingleSimilarity(threshold=0)
