"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.schema import INT, LONG, TEXT, define_table
from tests.support import create_df

DOCUMENTS = define_table(
    "documents", doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG
)
LABELS = define_table("labels", doc_id=LONG, quality=INT, toxic=INT)
PAGES = define_table("pages", page_id=LONG, url=TEXT, html=TEXT)
BENCHMARK = define_table("benchmark", item_id=LONG, text=TEXT)
CONVERSATIONS = define_table(
    "conversations", conv_id=LONG, turn=LONG, role=TEXT, text=TEXT
)
TABLES = (DOCUMENTS, LABELS, PAGES, BENCHMARK, CONVERSATIONS)

# Names that the operators use for their intermediate and output columns.
CLASHING_NAMES = """
    id row kept keep_id content digest group list home score label site host path rule spans kind leaks item
    message thread lines payload header sha256 size salt spread tokens token_ids component_id
""".split()


def random_words(seed: object, num_words: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return [
        "".join(
            "bcdfghklmn"[int(digit)] + "a" for digit in str(rng.randrange(vocabulary))
        )
        for _ in range(num_words)
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, with extra columns to expose name collisions in operators."""
    return with_clashing_columns(create_df(spark, "doc_id bigint, text string", rows))


def read_stored_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()
