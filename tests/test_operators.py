"""Tests for the generic operators against brute-force results, including code paths for large or skewed tables."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from carrel.operators import cooccurrence, pagerank, replays
from carrel.operators.components import connected_components
from carrel.operators.crosstab import crosstab, deduplicate_column_names
from carrel.operators.frames import computed_once
from carrel.operators.joins import lookup
from carrel.operators.numbering import add_row_numbers
from carrel.operators.spans import merge_intervals
from carrel.sources.folders import Folder
from carrel.sources.scratch import get_application_dir
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_df,
    get_executed_plan,
    collect_sorted_rows,
    settings,
)


@pytest.fixture
def skewed(spark):
    """Return 90,000 rows: a third with hot key 7, a third with a null key and the rest spread over 300 keys."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 7).when(row_id % 3 == 1, F.floor(row_id / 3) % 300)
    return spark.range(0, 90_000, numPartitions=32).select(key.alias("key"))


@pytest.fixture
def names(spark):
    return spark.range(5, 250).select(
        F.col("id").alias("key"), F.col("id").cast("string").alias("name")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(no_broadcast, skewed, names, how):
    salted_df = lookup(skewed, names, "key", how)
    expected_df = skewed.join(names, "key", how)
    assert salted_df.columns == expected_df.columns
    assert collect_sorted_rows(
        salted_df.groupBy(salted_df.columns).count()
    ) == collect_sorted_rows(expected_df.groupBy(expected_df.columns).count())


def test_shuffle_lookup_distributes_hot_and_null_keys(no_broadcast, skewed, names):
    joined_df = lookup(skewed, names, "key").select(
        "key", "name", F.spark_partition_id().alias("partition")
    )
    partition_counts = joined_df.groupBy("key", "name", "partition").count().collect()
    assert max(row["count"] for row in partition_counts) < 20_000


def test_lookup_distributes_hot_key_from_single_partition(spark, no_broadcast, names):
    df = spark.range(0, 50_000, numPartitions=1).withColumn(
        "key", F.lit(7).cast("bigint")
    )
    partition_counts = (
        lookup(df, names, "key")
        .groupBy(F.spark_partition_id(), "name")
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_counts) < 20_000


def test_lookup_broadcasts_small_table_without_shuffle(skewed, names):
    plan = get_executed_plan(lookup(skewed, names, "key"))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_rows_are_numbered_in_code_point_order_across_partitions(spark, no_broadcast):
    texts = [
        f"{prefix}{n}" for prefix in ("a", "Z", "É", "Ｚ", "𝒮", " ") for n in range(200)
    ]
    numbered = add_row_numbers(
        create_df(spark, "text string", zip(texts)).repartition(5),
        ["text"],
        "n",
        after=10,
    )
    assert numbered.size == len(texts)
    assert collect_sorted_rows(numbered.rows, "n", "text") == list(
        enumerate(sorted(texts), start=11)
    )
    assert "SinglePartition" not in get_executed_plan(numbered.rows)


def test_add_row_numbers_handles_empty_input(spark):
    numbered = add_row_numbers(create_df(spark, "text string", []), ["text"], "n")
    assert (numbered.size, numbered.rows.columns, numbered.rows.count()) == (
        0,
        ["text", "n"],
        0,
    )


def test_computed_once_prevents_recomputation_in_filter(spark):
    digests_df = spark.range(5).select(
        F.md5(F.col("id").cast("string")).alias("digest")
    )
    assert (
        get_executed_plan(computed_once(digests_df).where(F.col("digest") > "8")).count(
            "md5("
        )
        == 1
    )


def test_crosstab_sorts_zero_fills_and_drops_null_labels(spark):
    rows = [
        ("b", "law", 1),
        ("a", "Law", 2),
        ("a", "Law", 3),
        ("a", "x.y", -4),
        (None, "Art", 5),
        ("c", None, 6),
    ]
    pivot = crosstab(
        create_df(spark, "down string, across string, n bigint", rows),
        "down",
        "across",
        "n",
    )
    assert pivot.wide.columns == ["down", "Law", "law (2)", "x.y"]
    assert [tuple(row) for row in pivot.wide.collect()] == [
        ("a", 5, 0, -4),
        ("b", 0, 1, 0),
    ]
    assert collect_sorted_rows(pivot.summary()) == [(2, 3, 3, 2, 5)]


def test_crosstab_rejects_too_many_pivot_values(spark):
    df = spark.range(5).selectExpr("'all' AS down", "id AS across", "id AS n")
    with settings(spark, {"spark.sql.pivotMaxValues": "4"}), pytest.raises(
        ValueError, match="more than 4"
    ):
        crosstab(df, "down", "across", "n")


def test_deduplicate_column_names_avoids_suffix_collisions():
    assert deduplicate_column_names(["a", "a (2)", "A", "", 2024]) == [
        "a",
        "a (2)",
        "A (3)",
        " (2)",
        "2024",
    ]


def find_components(spark, edges):
    groups = defaultdict(list)
    for node, component in connected_components(
        create_df(spark, "a bigint, b bigint", edges)
    ).collect():
        groups[component].append(node)
    assert all(
        component in nodes and len(nodes) == len(set(nodes))
        for component, nodes in groups.items()
    )
    return set(map(frozenset, groups.values()))


def test_components_match_brute_force_on_chain_hub_loops_and_random_graph(spark):
    rng = random.Random(1)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(5000, 5000), (1, 0)]
    )
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(160)
    ]
    assert find_components(spark, edges) == brute_force.components(edges)


def test_components_clean_up_intermediate_tables(spark):
    scratch_dir = Folder(spark, get_application_dir(spark))
    initial_count = len(scratch_dir.names())
    find_components(spark, [(n, n + 1) for n in range(20)])
    assert len(scratch_dir.names()) == initial_count + 1


@pytest.mark.parametrize(
    "edges", [[], [(1, 2), (2, 3), (3, 4), (4, 5), (7, 8), (9, 9)]]
)
def test_components_without_broadcasts(spark, no_broadcast, edges):
    assert find_components(spark, edges) == brute_force.components(edges)


@pytest.mark.parametrize("iterations", [1, 6])
def test_pagerank_matches_brute_force_when_high_degree_nodes_are_split(
    spark, monkeypatch, iterations
):
    monkeypatch.setattr(pagerank, "EDGES_PER_SLICE", 7)
    rng = random.Random(2)
    edges = {(0, n) for n in range(40)} | {(n, 0) for n in range(30)}
    edges |= {(rng.randrange(50), rng.randrange(60)) for _ in range(80)}
    scores_df = pagerank.bipartite_pagerank(
        create_df(spark, "a bigint, b bigint", edges), iterations, 0.85
    )
    assert_same_rows(
        scores_df.collect(), brute_force.right_side_pagerank(edges, iterations, 0.85)
    )


@pytest.mark.parametrize(
    "small_basket", [3, 7, 64], ids=["many large baskets", "one", "none"]
)
def test_frequent_pairs_match_brute_force(spark, monkeypatch, small_basket):
    monkeypatch.setattr(cooccurrence, "SMALL_BASKET", small_basket)
    monkeypatch.setattr(cooccurrence, "ITEMS_PER_TILE", 4)
    monkeypatch.setattr(cooccurrence, "BASKETS_PER_TILE", 16)
    rng = random.Random(3)
    baskets = [
        range(30),
        *(rng.sample(range(14), rng.randrange(1, 8)) for _ in range(50)),
    ]
    basket_items = [
        (basket, item) for basket, items in enumerate(baskets) for item in items
    ]
    item_counts = Counter(item for _, item in basket_items)
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    expected = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= 5
    ]

    pairs_df = cooccurrence.find_frequent_pairs(
        create_df(spark, "basket int, item int", basket_items), min_shared=5
    )
    assert expected and collect_sorted_rows(pairs_df) == sorted(expected)


def test_basket_with_all_items_adds_no_extra_pairs(spark):
    basket_items = [(-1, item) for item in range(3000)] + [
        (n, n // 4 * 2 + step) for n in range(6000) for step in (0, 1)
    ]
    counts_df = cooccurrence._count_shared_baskets(
        create_df(spark, "basket int, number bigint", basket_items), 3000, min_shared=5
    )
    assert collect_sorted_rows(counts_df) == [
        (item, item + 1, 5) for item in range(0, 3000, 2)
    ]


def test_intervals_merge_when_nested_or_exactly_max_gap_apart(spark):
    def make_intervals(*rows):
        base_time = datetime(2025, 3, 30)
        return [
            (key, base_time + timedelta(minutes=a), base_time + timedelta(minutes=b), n)
            for key, a, b, n in rows
        ]

    intervals = make_intervals(
        ("a", 0, 0, 1),
        ("a", 30, 30, 1),
        ("a", 61, 61, 1),
        ("b", 0, 500, 2),
        ("b", 100, 101, 1),
    )
    intervals += make_intervals(
        ("b", 530, 530, 1), ("c", 119, 119, 1), ("c", 180, 180, 1)
    )
    df = create_df(
        spark, "key string, a timestamp_ntz, b timestamp_ntz, n bigint", intervals
    )
    assert collect_sorted_rows(
        merge_intervals(df, "key", "a", "b", "n", timedelta(minutes=30))
    ) == make_intervals(
        ("a", 0, 30, 2),
        ("a", 61, 61, 1),
        ("b", 0, 530, 4),
        ("c", 119, 119, 1),
        ("c", 180, 180, 1),
    )


@pytest.mark.parametrize("all_hashes_collide", [False, True])
def test_duplicate_batch_detection_is_exact_despite_hash_collisions(
    spark, monkeypatch, all_hashes_collide
):
    if all_hashes_collide:
        monkeypatch.setattr(replays, "row_hash", lambda columns: F.lit(0))
    x, y, swapped = (1, None), (2, 2), (None, 1)
    batches = {
        1: [x, x, y],
        2: [x, y, y],
        3: [y, x, x],
        4: [y, y, x],
        5: [x, y],
        6: [swapped, x, y],
        7: [x, y, x],
    }
    df = create_df(
        spark,
        "batch int, a int, b int",
        [(n, *row) for n, rows in batches.items() for row in rows],
    )
    assert collect_sorted_rows(replays.find_duplicate_batches(df, "batch")) == [
        (3, 1),
        (4, 2),
        (7, 1),
    ]
