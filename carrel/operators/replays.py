"""Detect batches that were fully or partially appended more than once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrel.operators.frames import union_all
from carrel.operators.joins import JoinKey, lookup
from carrel.operators.numbering import add_row_numbers
from carrel.sources.scratch import materialize
from carrel.sources.splits import small_splits


def row_hash(columns: list[str]) -> Column:
    """Return a row hash truncated to 20 bits, so that trillions can be summed without overflow."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 44)


def _find_mismatched_batches(
    rows: DataFrame, key: JoinKey, candidates: DataFrame
) -> DataFrame:
    """Return the candidate batches in which some row's count differs from its count in their ``original``.

    A candidate is the same size as its original, so comparing in one direction is sufficient.
    Duplicate rows are aggregated first, so each window partition has at most one row per batch.
    """
    data_columns = [column for column in rows.columns if column != key.name]
    row_counts = (
        lookup(rows, candidates, key, "inner")
        .groupBy("original", key.name, *data_columns)
        .count()
    )
    is_original = F.col(key.name) == F.col("original")
    original_count = F.max(F.when(is_original, F.col("count"))).over(
        Window.partitionBy("original", *data_columns)
    )
    compared = row_counts.withColumn(
        "matches", F.col("count").eqNullSafe(original_count)
    )
    return compared.where(~F.col("matches")).select(key.name).distinct()


def find_duplicate_batches(rows: DataFrame, batch_column: str) -> DataFrame:
    """Find batches that contain the same multiset of rows as a batch with a lower ID.

    Returns ``batch_column`` and ``replay_of``, the lowest matching batch ID. Row counts and sums of row hashes
    identify candidates in one scan, so only their rows are shuffled for an exact comparison. Candidates that
    turn out to be checksum collisions are then compared with each other in the next iteration.
    """
    data_columns = [column for column in rows.columns if column != batch_column]
    checksum = F.struct(
        F.count("*").alias("size"), F.sum(row_hash(data_columns)).alias("hashes")
    )
    unresolved = rows.groupBy(batch_column).agg(checksum.alias("checksum"))
    checksum_window = Window.partitionBy("checksum")
    key = JoinKey(rows, batch_column)
    resolved = []
    while True:
        grouped = unresolved.withColumns(
            {
                "original": F.min(batch_column).over(checksum_window),
                "size": F.count("*").over(checksum_window),
            }
        )
        # Each task aggregates its row counts in memory, and an entire split may belong to a candidate batch.
        with small_splits(rows.sparkSession):
            candidates = materialize(grouped.where(F.col("size") > 1))
            mismatched = materialize(
                _find_mismatched_batches(
                    rows, key, candidates.select(batch_column, "original")
                )
            )
        resolved.append(candidates.join(mismatched, batch_column, "left_anti"))
        if mismatched.isEmpty():
            break
        unresolved = candidates.join(mismatched, batch_column).select(
            batch_column, "checksum"
        )
    duplicates = union_all(resolved).where(F.col(batch_column) != F.col("original"))
    return duplicates.select(batch_column, F.col("original").alias("replay_of"))


def _find_contained_batches(
    rows: DataFrame, key: JoinKey, candidates: DataFrame, columns: list[str]
) -> DataFrame:
    """Return the candidates in which no combination of ``columns`` occurs more often than in their ``successor``."""
    candidate_id = F.col(key.name).alias("suspect")
    roles = candidates.select(
        key.name, F.struct(candidate_id, F.lit(1).alias("sign")).alias("role")
    ).union(
        candidates.select("successor", F.struct(candidate_id, F.lit(-1).alias("sign")))
    )
    # A batch has at most two roles: candidate, and successor of another candidate.
    roles = roles.groupBy(key.name).agg(F.collect_list("role").alias("roles"))
    signed_rows = lookup(rows, roles, key, "inner").select(*columns, F.inline("roles"))
    unmatched = (
        signed_rows.groupBy("suspect", *columns)
        .agg(F.sum("sign").alias("surplus"))
        .where(F.col("surplus") > 0)
    )
    return candidates.join(
        unmatched.select(F.col("suspect").alias(key.name)).distinct(),
        key.name,
        "left_anti",
    )


def find_partial_batches(
    rows: DataFrame, batch_column: str, screen_by: str
) -> DataFrame:
    """Find batches whose rows, counting duplicates, are a strict subset of the next batch's rows.

    Returns ``batch_column``, ``size`` and ``successor``. Comparing counts on the ``screen_by`` column
    first rules out most batches without shuffling their rows.
    """
    key = JoinKey(rows, batch_column)
    position = F.col("place")
    batches = add_row_numbers(
        rows.groupBy(batch_column).agg(F.count("*").alias("size")),
        [batch_column],
        "place",
    ).rows
    successors = batches.select(batch_column, "size", position - 1).toDF(
        "successor", "next_size", "place"
    )
    candidates = (
        batches.join(successors, "place")
        .where(F.col("size") < F.col("next_size"))
        .drop("place", "next_size")
    )
    for columns in (
        [screen_by],
        [column for column in rows.columns if column != batch_column],
    ):
        candidates = _find_contained_batches(
            rows, key, materialize(candidates), columns
        )
    return candidates
