"""Vectorised word splitting and hashing for batches of texts, without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# The mask at index n keeps the low n bytes of a little-endian 64-bit integer.
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, MIX_1, MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
# Maximum word length for vectorised hashing. Longer words are rare and are hashed individually.
SHORT_WORD_BYTES = 32


def make_byte_class(members: bytes) -> bytes:
    """Build a 256-entry membership lookup table for ``match_byte_class``."""
    return bytes(value in members for value in range(256))


WHITESPACE_BYTES = b" \t\n\v\f\r"
NON_WHITESPACE_BYTE_CLASS = make_byte_class(
    bytes(value for value in range(256) if value not in WHITESPACE_BYTES)
)


@dataclass(frozen=True)
class Words:
    """Word spans in the UTF-8 ``data`` of a batch of texts. Text i has the spans ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, byte_class: bytes = NON_WHITESPACE_BYTE_CLASS
    ) -> "Words":
        """Split texts into maximal runs of bytes in ``byte_class``. By default, split on ASCII whitespace."""
        data, offsets = buffers(texts)
        is_word_byte = match_byte_class(data, byte_class)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        words_and_separators = from_buffers(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that depends only on the word's bytes."""
        lengths = self.ends - self.starts
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        hashes = mix_bits(
            lengths.astype(np.uint64) * GOLDEN
            ^ uint64_view[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        pending_indices = np.flatnonzero(lengths > 8)
        for offset in range(8, SHORT_WORD_BYTES, 8):
            remaining_bytes = lengths[pending_indices] - offset
            next_block = (
                uint64_view[self.starts[pending_indices] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending_indices] = mix_bits(hashes[pending_indices] ^ next_block)
            pending_indices = pending_indices[remaining_bytes > 8]
        spans = zip(self.starts[pending_indices], self.ends[pending_indices])
        hashes[pending_indices] = np.fromiter(
            (xxh3_64_intdigest(self.data[start:end]) for start, end in spans), np.uint64
        )
        return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``width`` hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows]
    for shift in range(1, width):
        combined = combined * GOLDEN + hashes[shift : shift + num_windows]
    return mix_bits(combined)


def mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(30)) * MIX_1
    values = (values ^ values >> np.uint64(27)) * MIX_2
    return values ^ values >> np.uint64(31)


def match_byte_class(data: np.ndarray, byte_class: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to ``byte_class``, a table from ``make_byte_class``."""
    return np.frombuffer(data.tobytes().translate(byte_class), bool)


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets, including the end offset, of a string array with no nulls."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from a data buffer and offsets. The inverse of ``buffers``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the last group's end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sum_by_group(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values in each group as int64 or float64. Empty groups sum to 0."""
    totals = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty_groups = np.flatnonzero(np.diff(bounds))
    totals[non_empty_groups] = np.add.reduceat(
        values, bounds[non_empty_groups], dtype=totals.dtype
    )
    return totals


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
