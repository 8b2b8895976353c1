"""Test URL rules against hand-written cases and Markov models against a reference implementation, on synthetic URLs."""

import math
from collections import Counter, defaultdict

import pytest

from carrel.llm import queries
from carrel.llm.url_filter import classify_urls
from carrel.llm.url_model import compute_log_ratios, train_models
from tests.llm.corpora import random_words, read_stored_rows, with_clashing_columns
from tests.support import create_df, in_order, collect_sorted_rows

CASES = {
    "https://WWW.Example.ORG/es/1?x=/en/": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/19#/es/": (
        "example.org",
        "/en/19",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://org/": ("org", "/", "org/", "allow"),
    "x://É.com/fr/a\nb?to=http://a.com/de/": ("É.com", "/fr/a\nb", "com/fr/", "allow"),
    "http://a.com/de/"
    + "long/" * 20_000: ("a.com", "/de/" + "long/" * 20_000, "com/de/", "block"),
    "http://a.org": ("a.org", "", None, None),
    "http://a.org?/": ("a.org", "", None, None),
    "http://a.org:80/": ("a.org:80", "/", None, None),
    **dict.fromkeys(["a.org/es/", "", None], ("", "", None, None)),
}


def build_witten_bell_scorer(urls, order, min_count):
    counts_by_context = defaultdict(Counter)

    def extract_ngrams(url):
        padded = b"\0" * order + url.encode() + b"\0"
        return [
            (padded[end - order : end], padded[end])
            for end in range(order, len(padded))
        ]

    for context, symbol in (ngram for url in urls for ngram in extract_ngrams(url)):
        for depth in range(order + 1):
            counts_by_context[context[order - depth :]][symbol] += 1

    def estimate_prob(context, symbol):
        lower_order_prob = estimate_prob(context[1:], symbol) if context else 1 / 256
        counts = counts_by_context[context]
        if counts.total() < min_count:
            return lower_order_prob
        return (counts[symbol] + len(counts) * lower_order_prob) / (
            counts.total() + len(counts)
        )

    return lambda url: sum(
        math.log(estimate_prob(*ngram)) for ngram in extract_ngrams(url)
    ) / len(extract_ngrams(url))


def test_applies_longest_matching_rule_and_keeps_edge_case_rows(spark):
    rows = [*enumerate(CASES), (0, next(iter(CASES))), (None, "http://org/")]
    pages_df = with_clashing_columns(
        create_df(spark, "page_id bigint, url string", rows)
    )
    classified_rows = classify_urls(pages_df, queries.URL_RULES).collect()
    assert {row.verdict for row in classified_rows} == {"allow", "block"}
    actual = (
        (row.page_id, row.host, row.path, row.rule, row.rule and row.verdict)
        for row in classified_rows
    )
    assert in_order(actual) == in_order((page_id, *CASES[url]) for page_id, url in rows)


def test_scores_match_reference_implementation_without_broadcast(spark, no_broadcast):
    accepted = ["a.org/news", "b.org/new", "a.org/né"]
    rejected = ["win.biz/win", "a.biz/now"]
    rows = [(url, url in rejected, 0) for url in accepted + rejected] + [
        ("win.org/of/another/fold", False, 1)
    ]
    train_df = create_df(spark, "url string, rejected boolean, fold int", rows)
    test_urls = [*accepted, *rejected, "", "win.org/🎲", "zzz"]
    test_df = create_df(
        spark,
        "n int, url string, fold int",
        [(n, url, 0) for n, url in enumerate(test_urls)],
    )
    accepted_scorer = build_witten_bell_scorer(accepted, 3, 2)
    rejected_scorer = build_witten_bell_scorer(rejected, 3, 2)
    scores = dict(
        compute_log_ratios(test_df, train_models(train_df, 3, 2), 3, "n").collect()
    )
    assert scores == pytest.approx(
        {
            n: rejected_scorer(url) - accepted_scorer(url)
            for n, url in enumerate(test_urls)
        },
        abs=1e-8,
    )


def test_unlabelled_hosts_that_resemble_rejected_ones_are_blocked(spark):
    def make_url(n):
        name = random_words(n, 1)[0]
        return (
            f"http://{name}-jackpot{n}.biz/win?bonus={n}"
            if n % 4 == 0
            else f"https://{name}.net/articles/{n}"
        )

    rows = [(n, make_url(n), n % 4 == 0 if n < 720 else None) for n in range(800)]
    pages_df = create_df(spark, "page_id bigint, url string, bad boolean", rows)
    unlabelled_df = classify_urls(
        pages_df, [], rejected_col="bad", suspect_words=()
    ).where("page_id >= 720")
    assert collect_sorted_rows(unlabelled_df, "page_id", "verdict") == [
        (n, "allow" if n % 4 else "block") for n in range(720, 800)
    ]


def test_url_verdicts_allows_most_benign_sites(spark, sample_dir, empty_corpus):
    classified_rows = queries.url_verdicts(spark, sample_dir).collect()
    assert sorted(row.page_id for row in classified_rows) == sorted(
        row["page_id"] for row in read_stored_rows(sample_dir, "pages")
    )
    benign_verdicts = [
        row.verdict
        for row in classified_rows
        if row.rule is None and "-" not in row.host
    ]
    assert benign_verdicts.count("allow") > 0.9 * len(benign_verdicts)
    assert queries.url_verdicts(spark, empty_corpus).collect() == []
