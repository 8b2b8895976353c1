"""Near-duplicate detection with bottom-k MinHash sketches.

1. Sketch each document and add it to the posting lists of its sketch values. Near-duplicates share many lists, so
   prefix filtering can drop a document's longest ones (boilerplate) and still find the match on a shorter one.
2. Compare each document with its anchor (the ``home`` column: the most typical document on most of its lists) and
   with a block of other documents that share that anchor. This connects a cluster of any size with linear work.
3. For each posting list that still spans several groups, compare the blocks outside the main group with all blocks
   on the list. Every pair of documents on a list is then either connected or compared, and no list is truncated.

A comparison estimates similarity from the sketch of the union, then verifies it on the full shingle sets. A task
processes about two blocks at a time and emits one edge per document rather than every matching pair.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.llm.corpus import select_id_and_text, exclude_keys
from carrel.llm.sketches import SKETCH_SCHEMA, ShingleSimilarity
from carrel.llm.tasks import map_texts
from carrel.operators.components import connected_components
from carrel.operators.joins import broadcast_if_small, lookup
from carrel.sources.scratch import (
    keeps_only_its_result,
    materialize,
    short_lived_shuffles,
)

# Target number of documents per block. A document larger than DOCUMENT_BYTES counts as several.
BLOCK_DOCUMENTS = 128
DOCUMENT_BYTES = 16_384

DEFAULT_SIMILARITY = ShingleSimilarity()


def _compute_sketches(texts: DataFrame, resemblance: ShingleSimilarity) -> DataFrame:
    text = F.col("text")
    return texts.select(
        "id",
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.greatest(F.octet_length(text) / DOCUMENT_BYTES, F.lit(1.0)).alias("weight"),
        map_texts(text, resemblance.sketch, SKETCH_SCHEMA).alias("sketched"),
    ).select("id", "digest", "weight", "sketched.*")


def _find_identical_texts(sketches: DataFrame) -> DataFrame:
    """Map each exact duplicate's ``id`` to the smallest id with the same text, as ``group``.

    Only that representative takes part in the similarity search. Texts without shingles are ignored.
    """
    digests = sketches.where("n_shingles > 0").select("id", "digest")
    id_ranges = digests.groupBy("digest").agg(
        F.min("id").alias("group"), F.max("id").alias("last")
    )
    canonical = materialize(
        id_ranges.where(F.col("group") != F.col("last")).drop("last")
    )
    return (
        lookup(digests, canonical, "digest", "inner")
        .where(F.col("id") != F.col("group"))
        .select("id", "group")
    )


def _build_postings(sketches: DataFrame, resemblance: ShingleSimilarity) -> DataFrame:
    """Emit one posting per sketch value, keyed by a hash of that value and its successors (wrapping around)."""
    values = sketches.select(
        "id", "sketch", F.posexplode("sketch").alias("place", "value")
    )
    offsets = range(1, resemblance.values_per_list)
    next_values = (
        F.col("sketch")[(F.col("place") + offset) % F.size("sketch")]
        for offset in offsets
    )
    return values.select("id", F.xxhash64("value", *next_values).alias("list"))


def _prefix_filter_candidates(
    sketches: DataFrame, duplicates: DataFrame, resemblance: ShingleSimilarity
) -> DataFrame:
    """Return near-duplicate candidates with their prefix-filtered posting ``lists`` and ``typicality``.

    All documents sort lists in the same order. If two documents share ``n`` lists and each drops its ``n - 1``
    longest, both still keep the shortest shared list.
    """
    postings = _build_postings(sketches, resemblance)
    list_lengths = materialize(
        postings.groupBy("list").agg(F.count("*").alias("length")).where("length > 1")
    )
    sorted_lists = F.sort_array(F.collect_set(F.struct("length", "list"))).alias(
        "shared"
    )
    shared = (
        lookup(postings, list_lengths, "list", "inner").groupBy("id").agg(sorted_lists)
    )
    sizes = sketches.groupBy("id").agg(
        F.min("n_shingles").alias("size"), F.max("weight").alias("weight")
    )
    min_overlap = F.lit(resemblance.lists_in_common)[
        F.least("size", F.lit(resemblance.sketch_size)).cast("int")
    ]
    candidates = (
        shared.join(duplicates, "id", "left_anti")
        .join(sizes, "id")
        .where(F.size("shared") >= min_overlap)
    )
    return candidates.select(
        "id",
        "weight",
        F.slice("shared.list", 1, F.size("shared") - min_overlap + 1).alias("lists"),
        F.aggregate(
            "shared.length", F.lit(0).cast("long"), lambda acc, length: acc + length
        ).alias("typicality"),
    )


def _max_by_typicality(column: str) -> Column:
    return F.max_by(column, F.struct("typicality", "id"))


def _explode_posting_lists(candidates: DataFrame) -> DataFrame:
    return candidates.withColumn("list", F.explode("lists")).drop("lists")


def _collect_posting_lists() -> Column:
    return F.array_distinct(F.flatten(F.collect_list("lists"))).alias("lists")


def _assign_anchors(candidates: DataFrame) -> DataFrame:
    """Add each document's anchor as ``home``, dropping singleton posting lists and documents left without a list."""
    postings = _explode_posting_lists(candidates)
    list_heads = postings.groupBy("list").agg(
        _max_by_typicality("id").alias("head"), F.count("*").alias("length")
    )
    shared_postings = lookup(
        postings,
        materialize(list_heads.where("length > 1").drop("length")),
        "list",
        "inner",
    )
    anchor = F.mode("head", deterministic=True).alias("home")
    return shared_postings.groupBy("id", "weight", "typicality").agg(
        F.collect_list("list").alias("lists"), anchor
    )


def _assign_blocks(candidates: DataFrame, blocking_key: Column) -> DataFrame:
    """Add a ``block`` column that splits rows with the same blocking key into blocks of bounded size."""
    keyed = candidates.withColumn("family", blocking_key)
    block_counts = keyed.groupBy("family").agg(
        F.ceil(F.sum("weight") / BLOCK_DOCUMENTS).alias("parts")
    )
    with_counts = lookup(keyed, materialize(block_counts.where("parts > 1")), "family")
    block_id = F.xxhash64(
        "family", F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1)))
    )
    return with_counts.withColumn("block", block_id).drop("family", "parts")


def _compare_within_tiles(
    tile_rows: DataFrame, texts: DataFrame, resemblance: ShingleSimilarity
) -> DataFrame:
    """Compare the documents in each ``tile`` and map each row's ``group`` to its ``merged`` group.

    A merged group takes the id of its member flagged ``leads``, if there is one.
    """

    def merge_groups(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by(
            [("leads", "descending"), ("group", "ascending")]
        ).combine_chunks()
        groups = tile["group"].chunk(0).dictionary_encode()
        merged = resemblance.connect(tile["text"].chunk(0), groups.indices.to_numpy())
        return tile.select(["group", "leads"]).append_column(
            "merged", groups.dictionary.take(merged)
        )

    id_type = tile_rows.schema["group"].dataType.simpleString()
    # Tile sizes are skewed. Range partitioning balances rows per task; hashing could give one task several large tiles.
    partitioned = (
        tile_rows.join(texts, "id")
        .select("tile", "group", "leads", "text")
        .repartitionByRange("tile")
    )
    return partitioned.groupBy("tile").applyInArrow(
        merge_groups, f"group {id_type}, leads boolean, merged {id_type}"
    )


def _link_within_blocks(
    blocks: DataFrame, texts: DataFrame, resemblance: ShingleSimilarity
) -> DataFrame:
    """Add each document's ``group`` to ``blocks`` by clustering every block together with its anchor."""
    members = blocks.select(
        F.col("block").alias("tile"), "id", F.lit(False).alias("leads")
    )
    anchors = blocks.select(
        F.col("block").alias("tile"),
        F.col("home").alias("id"),
        F.lit(True).alias("leads"),
    )
    tile_rows = members.unionByName(anchors.distinct()).withColumn("group", F.col("id"))
    merged = _compare_within_tiles(tile_rows, texts, resemblance).where("not leads")
    return blocks.join(
        merged.select(
            F.col("group").alias("id"), F.col("merged").alias("group")
        ).distinct(),
        "id",
    )


def _subgroup_key() -> Column:
    """Return the key of a subgroup: one group's documents in one block, treated as a unit with all their lists."""
    return F.xxhash64("block", "group")


def _find_unresolved_subgroups(grouped: DataFrame) -> DataFrame:
    """Return the subgroups on posting lists that span multiple groups and blocks.

    Each entry in ``lists`` flags whether the subgroup is ``outside`` that list's main group.
    """
    subgroups = grouped.groupBy(
        _subgroup_key().alias("id"), "home", "block", "group"
    ).agg(
        F.sum("weight").alias("weight"),
        F.max("typicality").alias("typicality"),
        _collect_posting_lists(),
    )
    postings = _explode_posting_lists(materialize(subgroups))
    is_unresolved = (F.min("group") != F.max("group")) & (
        F.min("block") != F.max("block")
    )
    list_stats = postings.groupBy("list").agg(
        _max_by_typicality("group").alias("main"), is_unresolved.alias("varied")
    )
    unresolved = lookup(
        postings,
        materialize(list_stats.where("varied").drop("varied")),
        "list",
        "inner",
    )
    entry = F.struct("list", (F.col("group") != F.col("main")).alias("outside"))
    return unresolved.groupBy("id", "weight", "home", "group").agg(
        F.collect_list(entry).alias("lists")
    )


def _assign_comparison_tiles(blocks: DataFrame) -> DataFrame:
    """Return ``tile`` and ``block`` assignments for cross-block comparison.

    A block with a member outside a list's main group shares a tile with every block on that list. Block pairs are
    grouped by the larger block, and the smaller blocks are batched into about one block's worth per tile.
    """
    block_stats = blocks.groupBy("block").agg(
        F.sum("weight").alias("weight"), _collect_posting_lists()
    )
    postings = block_stats.select(
        F.struct("weight", "block").alias("one"), F.inline("lists")
    )
    pairs = (
        postings.where("outside")
        .select("list", F.col("one").alias("other"))
        .join(postings, "list")
    )
    smaller = F.least("one", "other")
    larger_id = F.greatest("one", "other")["block"]
    distinct_pairs = (
        pairs.select(smaller["block"], smaller["weight"], larger_id)
        .toDF("id", "weight", "host")
        .distinct()
    )
    tiles = _assign_blocks(
        materialize(distinct_pairs), F.col("host")
    ).withColumnRenamed("block", "tile")
    return tiles.select(
        "tile", F.explode(F.array("id", "host")).alias("block")
    ).distinct()


def _link_across_blocks(
    subgroups: DataFrame,
    grouped: DataFrame,
    texts: DataFrame,
    resemblance: ShingleSimilarity,
) -> DataFrame:
    """Return edges between the groups of unresolved ``subgroups``.

    Subgroups that did not match their anchor are combined into new blocks by anchor.
    """
    blocking_key = F.when(F.col("group") == F.col("home"), F.col("id")).otherwise(
        F.xxhash64("home")
    )
    blocks = materialize(_assign_blocks(subgroups, blocking_key))
    members = grouped.select(
        _subgroup_key().alias("party"), "id", "group", F.lit(False).alias("leads")
    )
    tile_rows = members.join(
        blocks.select(F.col("id").alias("party"), "block"), "party"
    ).join(_assign_comparison_tiles(blocks), "block")
    return (
        _compare_within_tiles(tile_rows, texts, resemblance)
        .select("group", "merged")
        .distinct()
    )


def _find_duplicate_components(
    texts: DataFrame, sketches: DataFrame, resemblance: ShingleSimilarity
) -> DataFrame:
    """Return ``id`` and ``component_id`` for each document that has a near-duplicate."""
    exact_duplicates = materialize(_find_identical_texts(sketches))
    candidates = materialize(
        _assign_anchors(
            materialize(
                _prefix_filter_candidates(sketches, exact_duplicates, resemblance)
            )
        )
    )
    filtered_texts = texts.join(
        broadcast_if_small(materialize(candidates.select("id"))), "id", "left_semi"
    )
    candidate_texts = materialize(
        filtered_texts.distinct().withColumn("text", F.make_valid_utf8("text"))
    )
    grouped = materialize(
        _link_within_blocks(
            _assign_blocks(candidates, F.xxhash64("home")), candidate_texts, resemblance
        )
    )
    edges = exact_duplicates.union(grouped.select("id", "group"))
    if not (unresolved := materialize(_find_unresolved_subgroups(grouped))).isEmpty():
        edges = edges.union(
            _link_across_blocks(unresolved, grouped, candidate_texts, resemblance)
        )
    members = connected_components(
        edges.where(F.col("id") != F.col("group"))
    ).withColumnRenamed("node", "id")
    component_ids = materialize(
        members.groupBy("component").agg(F.min("id").alias("component_id"))
    )
    return lookup(members, component_ids, "component").drop("component")


@keeps_only_its_result
def _mark_duplicates(texts: DataFrame, resemblance: ShingleSimilarity) -> DataFrame:
    sketches = materialize(_compute_sketches(texts, resemblance))
    components = _find_duplicate_components(
        texts, sketches.where(F.col("id").isNotNull()), resemblance
    )
    component_id = F.coalesce("component_id", "id")
    return sketches.join(components, "id", "left").select(
        "id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def find_near_duplicates(
    docs: DataFrame,
    resemblance: ShingleSimilarity = DEFAULT_SIMILARITY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` flag for every row.

    ``component_id`` is the smallest id in a connected component of near-duplicates, and that document is ``kept``.
    Null texts are treated as empty and never match. Rows that share an id count as one document and get the same
    result. Rows with a null id never match and are always kept. Empty input returns no rows.
    """
    with short_lived_shuffles(docs.sparkSession):
        return _mark_duplicates(
            select_id_and_text(docs, id_col, text_col), resemblance
        ).withColumnRenamed("id", id_col)


def drop_near_duplicates(
    docs: DataFrame,
    resemblance: ShingleSimilarity = DEFAULT_SIMILARITY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the original rows that ``find_near_duplicates`` marks as kept: one document per component."""
    marked = find_near_duplicates(
        select_id_and_text(docs, id_col, text_col), resemblance, "id", "text"
    )
    return exclude_keys(docs, docs[id_col], marked.where("not kept").select("id"))
