"""Column expressions and joins shared by the corpus operators.

Each operator first selects the columns it needs under its own aliases, so other input columns
never collide with its intermediate column names.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.operators.joins import broadcast_if_small
from carrel.sources.scratch import materialize


def text_or_empty(df: DataFrame, column: str) -> Column:
    """Cast ``column`` to string, replacing nulls with the empty string."""
    return F.coalesce(df[column].cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the given columns as ``id`` and ``text``, replacing null text with the empty string."""
    return docs.select(
        docs[id_col].alias("id"), text_or_empty(docs, text_col).alias("text")
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def row_key(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """Build a composite key of id and text hash. Only duplicate rows share a key, even with null or non-unique ids."""
    return F.struct(
        docs[id_col].alias("id"),
        F.xxhash64(text_or_empty(docs, text_col)).alias("text_hash"),
    )


def exclude_keys(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` on ``key`` against the single-column DataFrame ``excluded_keys``."""
    keys = broadcast_if_small(materialize(excluded_keys.distinct()))
    return docs.join(keys, key == keys[0], "left_anti")


def sample_labelled_docs(
    texts: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``text`` and ``label`` for a deterministic sample of at most ``max_rows`` labelled documents.

    ``texts`` has ``id`` and ``text``; ``labels`` has two columns, an id and a 0/1 label. Null ids and labels are
    ignored. Texts are deduplicated so that frequent duplicates cannot bias training; conflicting labels resolve to 1.
    """
    id_labels = (
        labels.toDF("id", "label")
        .dropna()
        .groupBy("id")
        .agg(F.max(F.col("label").cast("int")).alias("label"))
    )
    # Downsample first so the task applying the limit gets a bounded number of rows regardless of the label count.
    sample_key = F.xxhash64("id") / 2.0**64 + 0.5
    fraction = (2 * max_rows + 100) / max(id_labels.count(), 1)
    sampled_labels = (
        id_labels.where(sample_key <= fraction)
        .orderBy(sample_key, "id")
        .limit(max_rows)
    )
    return (
        texts.join(F.broadcast(sampled_labels), "id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )
