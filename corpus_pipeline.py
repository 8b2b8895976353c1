"""Corpus pipeline: toxicity filtering, exact and near deduplication, decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` tables. The four filters return retained rows unchanged, with all columns. Null text is treated as
empty, so one row without text is retained and has no tokens. Duplicate rows are reduced to one, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from carrel.llm import pieces
from carrel.llm.decontamination import drop_contaminated
from carrel.llm.exact_dedup import drop_exact_duplicates
from carrel.llm.near_dedup import drop_near_duplicates
from carrel.llm.queries import default_piece_model_path, read_benchmark
from carrel.llm.toxicity import drop_toxic, train_toxicity_model
from carrel.sources.parquet import read_parquet, write_table
from carrel.sources.scratch import resolve_output_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents in ``sf_dir`` and drop the documents it flags."""
    model = train_toxicity_model(
        read_parquet(spark, sf_dir, "documents"), read_parquet(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the lowest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak an item from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip``."""
    return pieces.tokenize(docs, pieces.load_model(default_piece_model_path()))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each writes a table under ``output`` for the next to read."""
    output_dir = resolve_output_dir(spark, output)
    docs = read_parquet(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output_dir, name)
    return docs
