"""Count item co-occurrences across baskets without enumerating the pairs in large baskets.

Nearly all baskets are small, and their pairs are enumerated directly. Large baskets, such as shared accounts, are
usually too few to make a pair frequent on their own, so they are checked only for pairs close to the minimum support.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.operators.joins import lookup, materialize_if_large
from carrel.operators.numbering import add_row_numbers
from carrel.sources.scratch import materialize

# Maximum number of frequent items in a small basket.
SMALL_BASKET = 64
# Limit on the number of large baskets collected into per-item lists.
MAX_LISTED_BASKETS = 256
# Approximate dimensions of the two binary matrices that a task multiplies (32 MiB each).
BASKETS_PER_TILE = 8192
ITEMS_PER_TILE = 1024


def _count_pairs_by_matrix_product(
    entries: DataFrame, num_baskets: int, num_items: int
) -> DataFrame:
    """Count co-occurrences of item indices ``a < b`` by multiplying the basket-item matrix with its transpose.

    The matrix is split into tiles of bounded size. A basket takes one row of a tile regardless of its size,
    so a basket containing every item costs no more than any other.
    """
    tile_width = max(min(ITEMS_PER_TILE, num_items), 1)

    def multiply_tiles(
        tile_key: tuple[pa.Scalar, ...], tile_entries: pa.Table
    ) -> pa.Table:
        row_indices = (
            tile_entries["basket"]
            .combine_chunks()
            .dictionary_encode()
            .indices.to_numpy()
        )
        block_ids, column_indices = np.divmod(
            tile_entries["number"].to_numpy(), tile_width
        )
        low_block = tile_key[0].as_py()
        high_block = tile_key[1].as_py()
        matrices = {
            block_id: np.zeros((row_indices.max() + 1, tile_width), np.float32)
            for block_id in (low_block, high_block)
        }
        for block_id, matrix in matrices.items():
            matrix[
                row_indices[block_ids == block_id],
                column_indices[block_ids == block_id],
            ] = 1
        product = matrices[low_block].T @ matrices[high_block]
        a, b = np.nonzero(np.triu(product, 1) if low_block == high_block else product)
        return pa.table(
            {
                "a": a + low_block * tile_width,
                "b": b + high_block * tile_width,
                "shared": product[a, b].astype(np.int64),
            }
        )

    item_block = F.floor(F.col("number") / tile_width)
    tiles = entries.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit((num_items - 1) // tile_width)))
    ).select(
        F.least(item_block, "block").alias("low"),
        F.greatest(item_block, "block").alias("high"),
        F.pmod(
            F.xxhash64("basket"), F.lit(math.ceil(num_baskets / BASKETS_PER_TILE) or 1)
        ).alias("band"),
        "basket",
        "number",
    )
    return tiles.groupBy("low", "high", "band").applyInArrow(
        multiply_tiles, "a bigint, b bigint, shared bigint"
    )


def _count_small_basket_pairs(small_entries: DataFrame) -> DataFrame:
    """Count co-occurrences of item indices ``a < b`` in the small baskets."""
    baskets = small_entries.groupBy("basket").agg(
        F.sort_array(F.collect_list("number")).alias("items")
    )
    exploded = baskets.select("items", F.posexplode("items").alias("place", "a"))
    second_item = F.explode(
        F.slice("items", F.col("place") + 2, F.size("items"))
    ).alias("b")
    return (
        exploded.select("a", second_item)
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared"))
    )


def _add_large_basket_counts(pairs: DataFrame, large_entries: DataFrame) -> DataFrame:
    """Add the co-occurrences from a small number of large baskets to each pair's count."""
    baskets_by_item = materialize_if_large(
        large_entries.groupBy("number").agg(F.collect_list("basket").alias("baskets"))
    )
    pairs = materialize(pairs)
    for side in "ab":
        pairs = lookup(pairs, baskets_by_item.toDF(side, f"holding_{side}"), side)
    shared_large_count = F.coalesce(
        F.array_size(F.array_intersect("holding_a", "holding_b")), F.lit(0)
    )
    return pairs.select(
        "a", "b", (F.col("shared") + shared_large_count).alias("shared")
    )


def _count_shared_baskets(
    entries: DataFrame, num_items: int, min_shared: int
) -> DataFrame:
    """Return ``a``, ``b`` and ``shared`` for all pairs that reach ``min_shared``, and possibly some that do not."""
    large_baskets = materialize(
        entries.groupBy("basket")
        .count()
        .where(F.col("count") > SMALL_BASKET)
        .select("basket")
    )
    small_entries, large_entries = (
        lookup(entries, large_baskets, "basket", how)
        for how in ("left_anti", "left_semi")
    )
    pairs = _count_small_basket_pairs(small_entries)
    num_large_baskets = large_baskets.count()
    if num_large_baskets < min(min_shared, MAX_LISTED_BASKETS):
        return _add_large_basket_counts(
            pairs.where(F.col("shared") >= min_shared - num_large_baskets),
            large_entries,
        )
    partial_counts = pairs.unionByName(
        _count_pairs_by_matrix_product(large_entries, num_large_baskets, num_items)
    )
    return partial_counts.groupBy("a", "b").agg(F.sum("shared").alias("shared"))


def find_frequent_pairs(basket_items: DataFrame, min_shared: int) -> DataFrame:
    """Find the item pairs that co-occur in at least ``min_shared`` baskets, with exact counts.

    ``basket_items`` must contain distinct (basket, item) rows.
    Returns ``item_a < item_b``, ``shared``, and each item's basket count as ``baskets_a`` and ``baskets_b``.
    Items in fewer than ``min_shared`` baskets cannot be part of a frequent pair and are pruned first.
    """
    basket_items = basket_items.toDF("basket", "item")
    frequent_items = (
        basket_items.groupBy("item").count().where(F.col("count") >= min_shared)
    )
    numbered = add_row_numbers(frequent_items, ["item"], "number", after=-1)
    items = materialize(numbered.rows)
    entries = lookup(basket_items, items.select("item", "number"), "item", "inner")
    pairs = _count_shared_baskets(entries, numbered.size, min_shared).where(
        F.col("shared") >= min_shared
    )
    for side in "ab":
        pairs = pairs.join(items.toDF(f"item_{side}", f"baskets_{side}", side), side)
    return pairs.select("item_a", "item_b", "shared", "baskets_a", "baskets_b")
