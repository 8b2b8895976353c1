"""Sort-based exact deduplication that compares full texts, so equality never depends on a hash.

Spark range-partitions the normalised bytes on sampled boundaries, its external sort makes equal texts adjacent, and
each row is compared in full with its neighbour. The partition key ends with the id, so a heavily duplicated text is
spread over many partitions. The few runs of equal texts that may cross a boundary are then merged by their first rows.
"""

import uuid
from collections.abc import Callable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrel.llm.arrays import sizes_to_group_ids
from carrel.llm.corpus import ascii_lower, row_key, text_or_empty
from carrel.llm.tasks import ship_package
from carrel.operators.joins import broadcast_if_small
from carrel.sources.scratch import materialize

# The partition key uses a prefix of this length plus a hash, so the boundary sample stays small even for long texts.
SPLITTER_BYTES = 32

type Keep = Literal["smallest", "largest"]


def _keep_sort_order(column: str, keep: Keep) -> Column:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    return F.asc_nulls_last(column) if keep == "smallest" else F.desc_nulls_last(column)


def _boundary_run_mask(first_rows: pa.RecordBatch) -> np.ndarray:
    """Flag the runs that may continue outside a sorted batch: the first and last in sort or partition key order."""
    prefixes = first_rows["head"]
    hashes = first_rows["tail"].to_numpy()
    first_hashes, last_hashes = (
        hashes[pc.equal(prefixes, prefixes[i]).to_numpy(zero_copy_only=False)]
        for i in (0, -1)
    )
    return np.isin(
        hashes, [hashes[0], hashes[-1], first_hashes.min(), last_hashes.max()]
    )


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark runs of equal adjacent texts. Only the first row of each boundary run retains its ``content``."""
    run_offset = 0
    for batch in filter(len, batches):
        content = batch["content"]
        is_run_start = np.append(
            True, pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        )
        run_starts = np.flatnonzero(is_run_start)
        run_sizes = np.diff(run_starts, append=len(batch))
        run_ids = sizes_to_group_ids(run_sizes)
        in_boundary_run = _boundary_run_mask(
            batch.select(["head", "tail"]).take(run_starts)
        )[run_ids]
        yield pa.record_batch(
            {
                "row": batch["row"],
                "text_sha256": batch["text_sha256"],
                "keep_id": batch["row"].field("id").take(run_starts[run_ids]),
                "group_size": run_sizes[run_ids],
                "kept": is_run_start,
                "open_run": pa.array(run_offset + run_ids, mask=~in_boundary_run),
                "content": content.take(
                    pa.array(
                        np.arange(len(batch)), mask=~(is_run_start & in_boundary_run)
                    )
                ),
            }
        )
        run_offset += len(run_starts)


def _build_sorted_runs(df: DataFrame, keep: Keep) -> DataFrame:
    keyed = df.withColumns(
        {
            "head": F.substring("content", 1, SPLITTER_BYTES),
            "tail": F.xxhash64("content"),
        }
    )
    partitioned = keyed.repartitionByRange("head", "tail", "row.id")
    ordered = partitioned.sortWithinPartitions(
        "content", _keep_sort_order("row.id", keep), "row.text_hash"
    )
    row_type = df.schema["row"].dataType
    schema = (
        f"row {row_type.simpleString()}, text_sha256 string, keep_id {row_type['id'].dataType.simpleString()}, "
        "group_size long, kept boolean, open_run long, content binary"
    )
    ship_package(df.sparkSession)
    runs = ordered.withColumn("text_sha256", F.sha2("content", 256)).mapInArrow(
        _mark_runs, schema
    )
    return materialize(runs.withColumn("range", F.spark_partition_id()))


def _merge_boundary_runs(runs: DataFrame, keep: Keep) -> DataFrame:
    """Merge runs of equal texts split across partitions or batches. The windows process only one row per run."""
    content_window = Window.partitionBy("content")
    rank_window = content_window.orderBy(
        _keep_sort_order("keep_id", keep), "row.text_hash", "range", "open_run"
    )
    totals = runs.where(F.col("content").isNotNull()).select(
        "range",
        "open_run",
        F.first("keep_id").over(rank_window).alias("keep_id"),
        F.sum("group_size").over(content_window).alias("group_size"),
        (F.row_number().over(rank_window) == 1).alias("best_run"),
    )
    boundary_rows = runs.where(F.col("open_run").isNotNull()).drop(
        "keep_id", "group_size"
    )
    joined = boundary_rows.join(
        broadcast_if_small(materialize(totals)), ["range", "open_run"]
    )
    merged = joined.withColumn("kept", F.col("kept") & F.col("best_run")).drop(
        "best_run"
    )
    return runs.where(F.col("open_run").isNull()).unionByName(merged)


def _mark_duplicates(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    keep: Keep,
    normalize: Callable[[Column], Column],
) -> DataFrame:
    content = F.coalesce(normalize(text_or_empty(docs, text_col)), F.lit("")).cast(
        "binary"
    )
    normalized = docs.select(
        row_key(docs, id_col, text_col).alias("row"), content.alias("content")
    )
    return _merge_boundary_runs(_build_sorted_runs(normalized, keep), keep)


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: Keep = "smallest",
    normalize: Callable[[Column], Column] = ascii_lower,
) -> DataFrame:
    """Return each row's id, ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256`` of its normalised text.

    In each group of equal normalised texts, exactly one row with the smallest or largest id is ``kept``, even if
    that row is duplicated. Null text is treated as empty, null ids rank last, and empty input returns no rows.
    """
    marked = _mark_duplicates(docs, id_col, text_col, keep, normalize)
    return marked.select(
        F.col("row.id").alias(id_col), "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: Keep = "smallest",
    normalize: Callable[[Column], Column] = ascii_lower,
) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all their columns. Identical rows appear once."""
    key_col, row_num_col = (f"{name}_{uuid.uuid4().hex}" for name in ("key", "repeat"))
    kept_keys = (
        _mark_duplicates(docs, id_col, text_col, keep, normalize)
        .where("kept")
        .select(F.col("row").alias(key_col))
    )
    keyed = docs.withColumn(
        key_col,
        row_key(docs, id_col, text_col).cast(kept_keys.schema[key_col].dataType),
    )
    # Spark also applies this window group limit before the shuffle, and the join reuses that shuffle.
    deduplicated = keyed.withColumn(
        row_num_col, F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    ).where(F.col(row_num_col) == 1)
    return deduplicated.join(kept_keys, key_col, "left_semi").drop(key_col, row_num_col)
