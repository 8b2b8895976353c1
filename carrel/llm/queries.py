"""Predefined jobs over a directory of corpus tables. Each applies one operator to a whole table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.llm import pieces
from carrel.llm.decontamination import Benchmark, flag_contamination
from carrel.llm.exact_dedup import find_exact_duplicates
from carrel.llm.near_dedup import find_near_duplicates
from carrel.llm.pii import find_personal_data
from carrel.llm.pii_kinds import CERTAIN_KINDS
from carrel.llm.quality import score_quality, train_quality_model
from carrel.llm.quotations import format_chats, link_replies
from carrel.llm.sketches import ShingleSimilarity
from carrel.llm.toxicity import REJECTION_SCORE, toxicity_score, train_toxicity_model
from carrel.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from carrel.llm.warc import read_warc
from carrel.llm.web_archive import archive_pages, list_captures
from carrel.sources.parquet import read_parquet
from carrel.sources.scratch import resolve_output_dir

PIECE_MODEL_FILE = "piece_bpe_32k.model"
URL_RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def default_piece_model_path() -> str:
    """Return the path of the default SentencePiece model under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)


def read_benchmark(spark: SparkSession, data_dir: str) -> Benchmark:
    """Read the benchmark items. If an item's text has multiple sentences, the last one is treated as the answer."""
    items = read_parquet(spark, data_dir, "benchmark")
    leading_sentences = F.regexp_extract("text", r"(?s)^.*[.?!:]\s(?=\s*+\S)", 0)
    question = F.coalesce(F.nullif(leading_sentences, F.lit("")), "text")
    answer = F.substr("text", F.length(question) + 1)
    return Benchmark(
        items.select("item_id", question.alias("question"), answer.alias("answer"))
    )


def is_held_out(doc_id: Column) -> Column:
    """Check whether a document is in the one-third holdout split used to evaluate the classifiers."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, data_dir, "labels").where(~is_held_out(F.col("doc_id")))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its retained exact duplicate (the newest), ignoring ASCII case."""
    return find_exact_duplicates(
        read_parquet(spark, data_dir, "documents"), keep="largest"
    )


def sentencepiece_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's piece ids and whether they decode back to its text."""
    model = pieces.load_model(model_path or default_piece_model_path())
    return pieces.tokenize(read_parquet(spark, data_dir, "documents"), model)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_RULES``, falling back to models trained from those rules."""
    return classify_urls(read_parquet(spark, data_dir, "pages"), URL_RULES)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's rule-based PII spans, plus all spans as ``kind:start:end``."""
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_parquet(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind.name) for kind in CERTAIN_KINDS),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def warc_captures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive all pages, export the records as WARC files, and list the captures in those files."""
    output_dir = resolve_output_dir(spark, output)
    archive_pages(
        read_parquet(spark, data_dir, "pages"), f"{output_dir}/archive"
    ).export(f"{output_dir}/warc")
    return list_captures(read_warc(spark, f"{output_dir}/warc"))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate component, transitively linking pairs at 80% word-bigram similarity."""
    return find_near_duplicates(
        read_parquet(spark, data_dir, "documents"),
        ShingleSimilarity(shingle_words=2, threshold=0.8),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_parquet(spark, data_dir, "documents")
    score = toxicity_score(
        docs["text"], train_toxicity_model(docs, _read_training_labels(spark, data_dir))
    )
    scored = docs.select(
        "doc_id", is_held_out(docs["doc_id"]).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= REJECTION_SCORE).cast("int")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using its source as the host and its language as the path."""
    docs = read_parquet(spark, data_dir, "documents")
    model = train_quality_model(docs, _read_training_labels(spark, data_dir))
    return score_quality(docs, model, host_col="source", path_col="lang")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination, listing the items that each document leaks."""
    return flag_contamination(
        read_parquet(spark, data_dir, "documents"), read_benchmark(spark, data_dir)
    )


def thread_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build chats from email or forum threads, linking each reply to the message it quotes."""
    return format_chats(link_replies(read_parquet(spark, data_dir, "conversations")))
