"""SentencePiece encoding and decoding of text columns. Nothing is shuffled; only the vocabulary is sent to tasks."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.llm.tasks import map_texts, ship_package, iter_slices
from carrel.llm.unigram import UnigramModel


def to_log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Convert stored piece scores, ordered by piece id, to log probabilities.

    Unigram scores are already log probabilities. BPE scores are integer merge ranks with the most frequent piece
    first, so their probabilities are estimated from rank using Zipf's law.
    """
    if not np.array_equal(scores, np.round(scores)):
        return scores
    weights = 1 / np.arange(1, len(scores) + 1)
    return np.log(weights / weights.sum())


@lru_cache(maxsize=4)
def load_model(path: str) -> UnigramModel:
    """Load the vocabulary of a SentencePiece ``.model`` file with byte fallback. Normalisation rules are ignored."""
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    byte_ids = [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    if not all(map(processor.is_byte, byte_ids)):
        raise ValueError(f"{path} has no byte pieces to fall back on")
    all_ids = range(processor.get_piece_size())
    special_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    ids = [
        piece_id
        for piece_id in all_ids
        if not any(is_special(piece_id) for is_special in special_checks)
    ]
    scores = to_log_probabilities(
        np.array([processor.get_score(piece_id) for piece_id in ids])
    )
    pieces = {
        piece_id: (processor.id_to_piece(piece_id), score)
        for piece_id, score in zip(ids, scores.tolist())
    }
    return UnigramModel(pieces, byte_ids, list(filter(processor.is_control, all_ids)))


def encode(text: Column, model: UnigramModel) -> Column:
    """Encode each text as piece ids, without truncation. Null or empty text yields an empty array."""
    return map_texts(text, model.encode, "array<int>")


def decode(ids: Column, model: UnigramModel) -> Column:
    """Decode each id array to text. Null yields an empty string; unknown ids and invalid UTF-8 yield U+FFFD."""
    ship_package(SparkSession.active())

    @F.arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                model.decode(id_lists[rows])
                for rows in iter_slices(pc.list_value_length(id_lists))
            ]
        )

    return F.make_valid_utf8(decode_batch(ids).cast("string"))


def tokenize(
    docs: DataFrame, model: UnigramModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's id, ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the input text).

    Rows are processed independently, so null ids and duplicate rows pass through. Null texts are treated as empty
    and have no tokens.
    """

    def encode_and_verify(texts: pa.Array) -> pa.Array:
        ids = model.encode(texts)
        round_trip_ok = pc.equal(model.decode(ids), texts.cast(pa.binary()))
        return pa.StructArray.from_arrays(
            [ids, round_trip_ok], ["token_ids", "round_trip"]
        )

    tokens = map_texts(
        docs[text_col],
        encode_and_verify,
        "struct<token_ids: array<int>, round_trip: boolean>",
    )
    return docs.select(docs[id_col].alias("id"), tokens.alias("tokens")).select(
        F.col("id").alias(id_col),
        "tokens.token_ids",
        F.size("tokens.token_ids").cast("long").alias("n_tokens"),
        "tokens.round_trip",
    )
