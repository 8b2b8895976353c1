"""Vectorized word tokenization and hashing for batches of texts, without creating a Python object per word."""

import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carrel.llm.arrays import (
    GOLDEN_RATIO_64,
    to_byte_buffer,
    hash_spans,
    mix64,
    sizes_to_group_ids,
    concat_ranges,
)

SPACE, PUNCTUATION, SYMBOL, DIGIT, UPPER, LETTER, IDEOGRAPH = range(7)

# Common sentence punctuation. Any other non-word, non-whitespace character is classified as a symbol.
_SENTENCE_MARKS = ".,;:?!'\"()-¿¡«»‘’“”„–—…、。，？！"
# Kana and CJK ideographs are written without spaces, so each character counts as a word.
_UNSPACED_SCRIPTS = range(0x3040, 0xA000)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return (
            UPPER
            if category == "Lu"
            else IDEOGRAPH if ord(character) in _UNSPACED_SCRIPTS else LETTER
        )
    if category[0] == "N":
        return DIGIT
    return (
        SPACE
        if character.isspace()
        else PUNCTUATION if character in _SENTENCE_MARKS else SYMBOL
    )


@cache
def _build_character_class_table() -> np.ndarray:
    return np.array(
        [_classify_character(chr(code_point)) for code_point in range(0x10000)],
        np.uint8,
    )


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the character class of each UTF-8 byte. Emoji and all other characters above U+FFFF are symbols."""
    table = _build_character_class_table()
    classes = np.frombuffer(bytearray(data).translate(table[:256].tobytes()), np.uint8)
    lead_offsets = np.flatnonzero(data >= 0xC0)
    first, second, third = (
        data.take(lead_offsets + i, mode="clip").astype(np.int32) for i in range(3)
    )
    widths = 2 + (first >= 0xE0) + (first >= 0xF0)
    two_byte_codes = (first & 0x1F) << 6 | second & 0x3F
    code_points = np.select(
        [widths == 2, widths == 3],
        [two_byte_codes, two_byte_codes << 6 | third & 0x3F],
        0xFFFF,
    )
    classes[concat_ranges(lead_offsets, widths)] = np.repeat(table[code_points], widths)
    return classes


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, as ordered spans of ``data``. ``counts[i]`` is the word count of text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace, lowercasing A-Z."""
        data, offsets = to_byte_buffer(pc.ascii_lower(texts))
        return cls._runs(
            data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
        )

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> "Words":
        """Tokenize into lowercased runs of letters and digits in any script."""
        data, offsets = to_byte_buffer(pc.utf8_lower(texts))
        classes = classify_bytes(data)
        ideograph_starts = np.flatnonzero((classes == IDEOGRAPH) & (data >= 0xC0))
        return cls._runs(
            data,
            offsets,
            classes >= DIGIT,
            np.concatenate([offsets, ideograph_starts, ideograph_starts + 3]),
        )

    @classmethod
    def _runs(
        cls,
        data: np.ndarray,
        offsets: np.ndarray,
        in_word: np.ndarray,
        breaks: np.ndarray,
    ) -> "Words":
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[breaks] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
        return cls(
            data,
            starts,
            inclusive_ends - starts + 1,
            np.diff(np.searchsorted(starts, offsets)),
        )

    def texts(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return sizes_to_group_ids(self.counts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles, in order, and the shingle count of each text.

        A text shorter than ``width`` yields one shingle of all its words; a text with no words yields none.
        """
        # Zero-pad each text so that shingles do not cross text boundaries.
        padded_lengths = self.counts + width - 1
        text_starts = np.cumsum(padded_lengths) - padded_lengths
        padded_hashes = np.zeros(padded_lengths.sum() + width - 1, np.uint64)
        padded_hashes[concat_ranges(text_starts, self.counts)] = self.hashes()
        shingle_hashes = padded_hashes[: padded_lengths.sum()].copy()
        for offset in range(1, width):
            shingle_hashes *= GOLDEN_RATIO_64
            shingle_hashes += padded_hashes[offset : offset + len(shingle_hashes)]
        shingle_counts = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        return (
            mix64(shingle_hashes[concat_ranges(text_starts, shingle_counts)]),
            shingle_counts,
        )
