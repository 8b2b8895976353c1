"""Test tokenization against exhaustive search and SentencePiece's unigram encoder, and check round trips."""

import random
import struct

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carrel.llm import pieces, queries
from carrel.llm.trie import DoubleArrayTrie
from carrel.llm.unigram import UnigramModel
from tests.llm.corpora import documents, read_stored_rows
from tests.support import create_df, get_executed_plan, collect_sorted_rows

NORMAL, UNKNOWN, BYTE = 1, 2, 6


@pytest.fixture(scope="module")
def model():
    return pieces.load_model(queries.default_piece_model_path())


def write_unigram_model(path, piece_scores, byte_fallback=True):
    """Write a unigram ``.model`` protobuf file with normalization disabled."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = [
        ("<unk>", 0, UNKNOWN),
        *((f"<0x{value:02X}>", 0, BYTE) for value in range(256 * byte_fallback)),
    ]
    entries += [(piece, score, NORMAL) for piece, score in piece_scores.items()]
    vocabulary = (
        encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for text, score, piece_type in entries
    )
    trainer_spec = encode_field(2, b"\x18\x01\x98\x02" + bytes([byte_fallback]))
    path.write_bytes(
        b"".join(vocabulary)
        + trainer_spec
        + encode_field(3, encode_field(1, b"identity") + b"\x18\x01\x20\x00")
    )
    return str(path)


def test_trie_finds_every_key_at_every_position():
    rng = random.Random(1)
    keys = {
        bytes(rng.choices(b"\x00ab\xff", k=rng.randint(1, 6))): n for n in range(300)
    }
    data = bytes(rng.choices(b"\x00ab\xffc", k=500))
    hits_by_length = DoubleArrayTrie(keys).matches(
        np.frombuffer(data, np.uint8), np.full(500, 500)
    )
    matches = {
        (end - length, end, n)
        for length, hits in enumerate(hits_by_length, 1)
        for end, n in zip(*hits)
    }
    spans = (
        (start, end) for end in range(501) for start in range(max(end - 6, 0), end)
    )
    assert matches == {
        (start, end, keys[data[start:end]])
        for start, end in spans
        if data[start:end] in keys
    }


def test_encoder_chooses_optimal_over_greedy_segmentation():
    vocabulary = {
        256: ("▁", -1),
        257: ("▁ab", -2),
        258: ("▁a", -2),
        259: ("bc", -2),
        260: ("c", -9),
        261: ("b", -1),
    }
    tiny_model = UnigramModel(vocabulary, byte_ids=range(256))
    assert tiny_model.encode(pa.array(["abc", "ab é", ""])).to_pylist() == [
        [258, 259],
        [257, 256, 0xC3, 0xA9],
        [],
    ]


def test_unigram_token_ids_match_sentencepiece(tmp_path):
    rng = random.Random(2)
    vocabulary = {
        "▁",
        "a",
        "b",
        "é",
        *("".join(rng.choices("▁abé語", k=rng.randint(2, 6))) for _ in range(400)),
    }
    path = write_unigram_model(
        tmp_path / "tiny.model",
        {piece: -rng.uniform(2, 12) for piece in sorted(vocabulary)},
    )
    texts = [
        "".join(rng.choices(" aabbé語🎲\n", k=rng.randrange(40))) for _ in range(500)
    ]
    reference = sentencepiece.SentencePieceProcessor(model_file=path)
    actual = pieces.load_model(path).encode(pa.array(texts)).to_pylist()
    # Permutations of the same pieces have equal scores, so floating-point rounding may break the tie either way.
    assert list(map(sorted, actual)) == list(
        map(sorted, reference.encode(texts, num_threads=1))
    )
    assert [reference.decode(ids) for ids in actual] == texts


def test_rejects_vocabulary_without_byte_pieces(tmp_path):
    with pytest.raises(ValueError, match="byte pieces"):
        pieces.load_model(
            write_unigram_model(
                tmp_path / "plain.model", {"a": -1.5}, byte_fallback=False
            )
        )


@given(st.lists(st.text() | st.text(" ▁\t\n\0a<s>")))
@settings(deadline=None, database=None)
def test_encode_decode_round_trip(model, texts):
    assert model.decode(model.encode(pa.array(texts, pa.string()))).to_pylist() == [
        text.encode() for text in texts
    ]


def test_job_output_decodes_with_sentencepiece_and_has_similar_token_count(
    spark, sample_dir
):
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(sample_dir, "documents")
    }
    reference = sentencepiece.SentencePieceProcessor(
        model_file=queries.default_piece_model_path()
    )
    tokens_df = queries.sentencepiece_tokens(spark, sample_dir)
    rows = tokens_df.collect()
    assert {
        row.doc_id: reference.decode(row.token_ids) for row in rows if row.round_trip
    } == texts
    assert sum(row.n_tokens for row in rows) < 1.03 * sum(
        map(len, reference.encode(list(texts.values())))
    )
    assert get_executed_plan(tokens_df).count("on_texts(") == 1


def test_handles_nulls_duplicates_and_long_texts(spark, model, empty_corpus):
    rows = [
        (1, None),
        (2, ""),
        (None, "the"),
        (3, "the"),
        (3, "the"),
        (4, "the " * 700_000 + "the"),
        (5, "a" * 20_000),
    ]
    tokens_df = pieces.tokenize(documents(spark, rows), model).where("round_trip")
    assert collect_sorted_rows(tokens_df, "doc_id", "n_tokens")[:-1] == [
        (None, 1),
        (1, 0),
        (2, 0),
        (3, 1),
        (3, 1),
        (4, 700_001),
    ]
    assert queries.sentencepiece_tokens(spark, empty_corpus).collect() == []


def test_decode_handles_null_special_and_invalid_token_ids(spark, model):
    (token_id,) = model.encode(pa.array(["the"]))[0].as_py()
    lone_lead_byte = 3 + 0xC3
    ids_df = create_df(
        spark,
        "ids array<int>",
        zip(
            [
                None,
                [],
                [1, token_id, token_id, 2],
                [-1, 0, None, 99_999],
                [lone_lead_byte],
            ]
        ),
    )
    round_trip = pieces.decode(pieces.encode(F.lit(" a▁b "), model), model)
    decoded = ids_df.select(pieces.decode(F.col("ids"), model), round_trip)
    assert decoded.collect() == [
        (text, " a▁b ") for text in ("", "", "the the", "\ufffd" * 4, "\ufffd")
    ]
