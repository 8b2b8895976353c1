"""Detection of training documents contaminated with benchmark items.

The items are indexed and the index is shipped to the executors, so documents are scanned without a shuffle. Benchmarks
larger than ``shard_bytes`` are sharded, with one document scan per shard, so each index fits in executor memory.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.llm.corpus import row_key, text_or_empty, exclude_keys
from carrel.llm.leak_search import LEAKS_SCHEMA, LeakIndex
from carrel.llm.tasks import map_texts
from carrel.operators.frames import union_all
from carrel.operators.joins import broadcast_if_small
from carrel.sources.scratch import materialize

_BYTES_PER_ITEM = 64


@dataclass(frozen=True)
class Benchmark:
    """Benchmark items and the thresholds at which a document counts as leaking one.

    A passage retrieves an item if it reaches ``min_score`` times the item's self-match BM25 score. The hit is a leak
    if nearby word trigrams cover ``min_overlap`` of the whole item or of its question, and at least eight words.
    A match of ``verbatim_words`` consecutive words is always retrieved and is a leak regardless of item length.

    Case and punctuation are ignored. Null questions and answers are treated as empty, items with fewer than three
    words never match, and duplicate items count once.
    """

    items: DataFrame
    id_col: str = "item_id"
    question_col: str = "question"
    answer_col: str | None = "answer"
    min_score: float = 0.25
    min_overlap: float = 0.5
    verbatim_words: int = 13
    shard_bytes: int = 8 * 2**20

    def shards(self) -> Iterator[tuple[DataFrame, LeakIndex]]:
        """Yield each shard's lookup table (shard-local ``item`` number to ``item_id``) and its search index."""
        question = text_or_empty(self.items, self.question_col)
        answer = (
            text_or_empty(self.items, self.answer_col) if self.answer_col else F.lit("")
        )
        text_cols = F.make_valid_utf8(question).alias("question"), F.make_valid_utf8(
            answer
        ).alias("answer")
        items = self.items.select(
            self.items[self.id_col].alias("item_id"), *text_cols
        ).distinct()
        num_bytes = items.agg(
            F.sum(
                F.octet_length("question") + F.octet_length("answer") + _BYTES_PER_ITEM
            )
        ).first()[0]
        num_shards = (num_bytes or 0) // self.shard_bytes + 1
        for shard in range(num_shards):
            table = items.where(
                F.pmod(F.xxhash64(*items.columns), num_shards) == shard
            ).toArrow()
            item_ids = table.select(["item_id"]).append_column(
                "item", [range(len(table))]
            )
            schema = items.select("item_id", F.lit(0).cast("long").alias("item")).schema
            questions, answers = (
                table[name].combine_chunks() for name in ("question", "answer")
            )
            index = LeakIndex(
                questions,
                answers,
                self.min_score,
                self.min_overlap,
                self.verbatim_words,
            )
            yield items.sparkSession.createDataFrame(item_ids, schema), index


def _find_leaks(
    docs: DataFrame, benchmark: Benchmark, key: Column, text_col: str
) -> DataFrame:
    def search_shard(item_ids: DataFrame, index: LeakIndex) -> DataFrame:
        leaks = map_texts(docs[text_col], index.leaks, LEAKS_SCHEMA).alias("leaks")
        # With a non-outer generator, Spark would add a filter that runs the search a second time.
        matches = docs.select(key.alias("row"), leaks).select(
            "row", F.inline_outer("leaks")
        )
        return matches.join(F.broadcast(item_ids), "item").drop("item")

    return union_all(search_shard(*shard) for shard in benchmark.shards())


def flag_contamination(
    docs: DataFrame,
    benchmark: Benchmark,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``contaminated`` flag and ``leaks`` (``item_id``, ``bm25``, question and answer overlap).

    Overlap is null for a question or answer with no words. Null and empty texts are never flagged, and an empty
    benchmark flags nothing. Null ids and duplicate rows are preserved, and empty input returns no rows.
    """
    key = row_key(docs, id_col, text_col)
    leak = F.struct("item_id", "bm25", "question_overlap", "answer_overlap")
    leaks_by_row = (
        _find_leaks(docs, benchmark, key, text_col)
        .groupBy("row")
        .agg(F.sort_array(F.collect_set(leak)).alias("leaks"))
    )
    flagged = docs.select(key.alias("row")).join(
        broadcast_if_small(materialize(leaks_by_row)), "row", "left"
    )
    return flagged.select(
        F.col("row.id").alias(id_col),
        F.col("leaks").isNotNull().alias("contaminated"),
        F.coalesce("leaks", F.array()).alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: Benchmark,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, leaving the rest unchanged."""
    key = row_key(docs, id_col, text_col)
    return exclude_keys(
        docs, key, _find_leaks(docs, benchmark, key, text_col).select("row")
    )
