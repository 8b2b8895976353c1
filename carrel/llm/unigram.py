"""The SentencePiece unigram model (Kudo, 2018): Viterbi segmentation of text into pieces, and decoding."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carrel.llm.arrays import from_byte_buffer, sizes_to_offsets, to_byte_buffer, lists
from carrel.llm.trie import NO_VALUE, DoubleArrayTrie

WHITESPACE_MARKER = "▁"
# A character encoded with byte fallback scores this much lower than the rarest piece.
FALLBACK_PENALTY = 10.0
UNKNOWN_TEXT = "\N{REPLACEMENT CHARACTER}"

_CONTINUATION_BYTES = slice(0x80, 0xC0)


class UnigramModel:
    """A unigram tokenizer. ``pieces`` maps ids to (text, log score), and ``byte_ids`` maps byte values to ids.

    Text is prefixed with one space and otherwise not normalised. The whitespace marker in a piece matches only a space.
    Literal marker characters in the input use byte fallback, so every text round-trips losslessly.
    """

    def __init__(
        self,
        pieces: Mapping[int, tuple[str, float]],
        byte_ids: Sequence[int],
        control_ids: Sequence[int] = (),
    ) -> None:
        id_to_bytes = {
            idx: text.replace(WHITESPACE_MARKER, " ").encode()
            for idx, (text, _) in pieces.items()
        }
        self.size = max([*pieces, *byte_ids, *control_ids]) + 1
        self._trie = DoubleArrayTrie({piece: idx for idx, piece in id_to_bytes.items()})
        self._byte_ids = np.array(byte_ids, np.int32)

        # The extra trailing entry is a sentinel, selected when indexing with NO_VALUE.
        self._scores = np.full(self.size + 1, -np.inf)
        self._scores[list(pieces)] = scores = [score for _, score in pieces.values()]
        self._scores[self._byte_ids] = min(scores, default=0.0) - FALLBACK_PENALTY
        self._scores[self._byte_ids[_CONTINUATION_BYTES]] = 0.0

        self._inseparable = np.zeros((256, 256), bool)
        self._inseparable[:, _CONTINUATION_BYTES] = True
        for pair in {
            pair for piece in id_to_bytes.values() for pair in zip(piece, piece[1:])
        }:
            self._inseparable[pair] = True

        id_to_bytes |= {
            idx: bytes([value]) for value, idx in enumerate(byte_ids)
        } | dict.fromkeys(control_ids, b"")
        surfaces = [
            id_to_bytes.get(idx, UNKNOWN_TEXT.encode()) for idx in range(self.size + 1)
        ]
        self._surfaces = pa.array(surfaces, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text's highest-scoring segmentation. An empty text has no tokens.

        Two bytes that are never adjacent in any piece force a token boundary. Texts are split there into segments,
        mostly words, which are deduplicated and encoded independently.
        """
        data, offsets = to_byte_buffer(texts)
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], ord(" "))
        offsets = offsets + sizes_to_offsets(non_empty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._inseparable.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = from_byte_buffer(data, boundaries).dictionary_encode()
        pieces = self._viterbi(*to_byte_buffer(segments.dictionary)).take(
            segments.indices
        )
        return lists(
            pieces.values,
            np.diff(pieces.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]),
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode id lists to UTF-8 bytes. Control ids are skipped; null, unknown and out-of-range ids become U+FFFD."""
        ids = id_lists.flatten().fill_null(self.size).to_numpy()
        data, piece_offsets = to_byte_buffer(
            self._surfaces.take(np.where((ids < 0) | (ids > self.size), self.size, ids))
        )
        offsets = piece_offsets[
            sizes_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        decoded = from_byte_buffer(data, offsets).cast(pa.binary())
        return pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, b""),
            decoded,
        )

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build a lattice where ``[end, length - 1]`` is the id of the piece of that length ending there, if any."""
        matches = list(
            self._trie.matches(data, np.repeat(offsets[1:], np.diff(offsets)))
        )
        lattice = np.full((len(data) + 1, max(len(matches), 1)), NO_VALUE, np.int32)
        lattice[1:, 0] = self._byte_ids[data]
        for column, (ends, piece_ids) in enumerate(matches):
            lattice[ends, column] = piece_ids
        return lattice

    def _viterbi(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return the best piece ids for non-empty segments, processed in lockstep. Ties favour a longer last piece."""
        lattice = self._lattice(data, offsets)
        sizes = np.diff(offsets)
        sorted_starts = offsets[:-1][np.argsort(-sizes, kind="stable")]
        active_counts = len(sizes) - np.cumsum(np.bincount(sizes))
        best_scores = np.zeros(len(lattice))
        best_lengths = np.zeros(len(lattice), np.int64)
        for prefix_length, n_active in enumerate(active_counts[:-1].tolist(), 1):
            ends = sorted_starts[:n_active] + prefix_length
            lengths = np.arange(min(prefix_length, lattice.shape[1]), 0, -1)
            path_scores = best_scores[ends[:, None] - lengths]
            if lengths[0] == prefix_length:
                # Reset the start score, since this entry holds the final score of the previous segment.
                path_scores[:, 0] = 0.0
            path_scores += self._scores[lattice[ends, lengths[0] - 1 :: -1]]
            best_index = path_scores.argmax(axis=1)
            best_scores[ends], best_lengths[ends] = (
                path_scores[np.arange(n_active), best_index],
                lengths[best_index],
            )

        on_path = np.zeros(len(lattice), bool)
        starts, ends = offsets[:-1], offsets[1:]
        while len(ends):
            on_path[ends] = True
            ends = ends - best_lengths[ends]
            starts, ends = starts[ends > starts], ends[ends > starts]
        piece_ends = np.flatnonzero(on_path)
        counts = np.diff(np.searchsorted(piece_ends, offsets, "right"))
        return lists(lattice[piece_ends, best_lengths[piece_ends] - 1], counts)
