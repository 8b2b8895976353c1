"""NumPy helpers for ragged arrays and 64-bit hashing, used for vectorised processing of text batches."""

import numpy as np
import pyarrow as pa

# SplitMix64 constants: the finaliser multipliers and the generator increment.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert an array of non-null texts to a contiguous byte buffer and the texts' offsets into it."""
    _, offset_buffer, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets. This is the inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lists(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` into consecutive groups of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span of ``data``, reading the full span in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_block(start: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (uint64_view[start] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_block(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_blocks)
    offsets = 8 * concat_ranges(np.ones_like(extra_blocks), extra_blocks)
    np.add.at(
        hashes,
        span_ids,
        hash_block(starts[span_ids] + offsets, lengths[span_ids] - offsets),
    )
    return hashes


class HashIndex:
    """A sorted set of hashes, optimised for bulk lookups that mostly miss."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = np.unique(hashes)
        prefix_bits = min(len(self.hashes).bit_length() + 5, 24)
        self._shift = 64 - prefix_bits
        self._possible = np.zeros(1 << prefix_bits, bool)
        self._possible[self.hashes >> self._shift] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the matches in ``values`` and their indices in the sorted set."""
        positions = np.flatnonzero(
            self._possible[(values >> self._shift).view(np.int64)]
        )
        indices = np.minimum(
            np.searchsorted(self.hashes, values[positions]), len(self) - 1
        )
        is_match = self.hashes[indices] == values[positions]
        return positions[is_match], indices[is_match]
