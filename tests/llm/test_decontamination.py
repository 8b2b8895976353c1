"""Test block-max WAND against exhaustive scoring, and benchmark leak detection on synthetic documents."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from carrel.llm import bm25, queries
from carrel.llm.arrays import mix64
from carrel.llm.decontamination import Benchmark, drop_contaminated, flag_contamination
from carrel.llm.leak_search import LeakIndex
from tests.llm.corpora import (
    documents,
    random_words,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import create_df, in_order, collect_sorted_rows

QUESTION = (
    "Which river flows through the old town of Heidelberg before it joins the Rhine?"
)
ANSWER = "The Neckar, which rises in the Black Forest."
LONG_ITEM = random_words("item", 700)


def benchmark(spark, **options):
    items = [(1, QUESTION, ANSWER)] * 2 + [
        (2, " ".join(LONG_ITEM), None),
        (3, None, None),
        (4, "ba", ""),
    ]
    items += [(5, "图书馆的阅览室在哪一层楼", "三楼")]
    items_df = create_df(spark, "item_id int, question string, answer string", items)
    return Benchmark(with_clashing_columns(items_df), **options)


def padded(text, words=300):
    return " ".join([*random_words("before", words), text, *random_words("after", 50)])


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.6])
def test_wand_matches_exhaustive_scoring(monkeypatch, threshold):
    monkeypatch.setattr(bm25, "BLOCK_POSTINGS", 4)
    rng = np.random.default_rng(1)
    entries = [
        mix64(rng.zipf(1.3, size).astype(np.uint64) % 200)
        for size in rng.integers(1, 30, 200)
    ]
    index = bm25.Bm25Index(
        np.concatenate(entries), np.array(list(map(len, entries))), threshold, run=30
    )
    doc_freq = Counter(term for entry in entries for term in set(entry))
    avg_length = np.mean(list(map(len, entries)))

    def bm25_weight(term, tf, length):
        idf = math.log(1 + (200 - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
        return idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * length / avg_length))

    weights = [
        {term: bm25_weight(term, tf, len(entry)) for term, tf in Counter(entry).items()}
        for entry in entries
    ]
    for size in range(0, 100, 3):
        term_ids = rng.choice(len(index.terms), size, replace=False)
        query_terms = set(index.terms.hashes[term_ids])
        scores = [
            sum(entry[term] for term in entry.keys() & query_terms) for entry in weights
        ]
        expected = {
            n: score
            for n, score in enumerate(scores)
            if score >= threshold * sum(weights[n].values())
        }
        assert index.search(term_ids) == pytest.approx(expected)


def test_verbatim_leak_requires_thirteen_consecutive_words():
    index = LeakIndex(
        pa.array([" ".join(LONG_ITEM), QUESTION]),
        pa.array(["", ANSWER]),
        0.25,
        0.5,
        verbatim_words=13,
    )
    for num_words in (12, 13):
        texts = [
            "x " * start + " ".join(LONG_ITEM[start : start + num_words]) + " x"
            for start in range(701 - num_words)
        ]
        assert {len(leaks) for leaks in index.leaks(pa.array(texts))} == {
            num_words - 12
        }


@pytest.mark.parametrize("shard_bytes", [2**20, 3000])
def test_detects_exact_partial_and_modified_leaks(spark, shard_bytes):
    texts = {
        "whole": padded(f"{QUESTION}\nAnswer in full. {ANSWER}"),
        "shouted": padded(
            f"{QUESTION} {ANSWER}".upper().replace(" ", "!! "), words=200_000
        ),
        "question": padded(QUESTION),
        "reworded": padded(QUESTION.replace("old", "historic") + " " + ANSWER),
        "long item": padded(" ".join(LONG_ITEM[100:660])),
        "unspaced": "请问：图书馆的阅览室在哪一层楼？三楼。",
        "answer only": padded(ANSWER),
        "same words": padded(" ".join(sorted(f"{QUESTION} {ANSWER}".split()))),
        "clean": padded("ba"),
    }
    result = flag_contamination(
        documents(spark, enumerate(texts.values())),
        benchmark(spark, shard_bytes=shard_bytes),
    )
    leaks = {
        list(texts)[row.doc_id]: row.leaks
        for row in result.collect()
        if row.contaminated
    }
    assert {
        name: (leak.item_id, leak.question_overlap, leak.answer_overlap)
        for name, (leak,) in leaks.items()
    } == {
        "whole": (1, 1, 1),
        "shouted": (1, 1, 1),
        "question": (1, 1, 0),
        "reworded": (1, 13 / 14, 1),
        "long item": (2, 0.8, None),
        "unspaced": (5, 1, 1),
    }


def test_handles_nulls_and_duplicates(spark, no_broadcast):
    rows = [
        (1, None),
        (2, ""),
        (None, "clean"),
        (None, QUESTION),
        (3, QUESTION),
        (3, QUESTION),
        (4, "a"),
        (4, "a"),
    ]
    docs = documents(spark, rows)
    flags = collect_sorted_rows(
        flag_contamination(docs, benchmark(spark)), "doc_id", "contaminated"
    )
    assert flags == in_order((doc_id, text == QUESTION) for doc_id, text in rows)
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark(spark))
    ) == collect_sorted_rows(docs.where(~docs.text.eqNullSafe(QUESTION)))


def test_job_matches_substring_search(spark, sample_dir, empty_corpus):
    def normalize_text(row):
        return " ".join(re.findall(r"[^\W_]+", row["text"].lower()))

    items = list(map(normalize_text, read_stored_rows(sample_dir, "benchmark")))
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_stored_rows(sample_dir, "documents")
    }
    expected = sorted(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    )
    assert (
        collect_sorted_rows(
            queries.benchmark_leaks(spark, sample_dir), "doc_id", "contaminated"
        )
        == expected
    )
    assert any(flag for _, flag in expected)
    assert queries.benchmark_leaks(spark, empty_corpus).collect() == []
