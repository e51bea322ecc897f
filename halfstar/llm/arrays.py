"""Flat NumPy representations of text and list batches, so that kernels can be vectorized."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

BYTE_PREFIX_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to well-distributed 64-bit hashes with the SplitMix64 finalizer."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `values[..., indices]` for valid indices. Bounds checks would double the runtime."""
    return values.take(indices, axis=-1, mode="wrap")


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable `np.argsort` of non-negative integers.

    When both fit in an int64, each key is sorted with its index packed into the low bits, which is
    several times faster.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64, copy=False) << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= 2**index_bits - 1
    return packed


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of first occurrence, and each value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def find_representative_rows(*columns: np.ndarray, attempt: int = 1) -> np.ndarray:
    """Map each row of 64-bit integers to the index of a representative shared by all equal rows.

    Each row writes its index to a hash table slot. Rows that collide and read back an unequal row
    are retried with another hash. This is several times faster than sorting or `factorize`.
    """
    n_rows = len(columns[0])
    multiplier = np.uint64(pow(int(GOLDEN_RATIO_64), attempt, 2**64))
    slot_bits = n_rows.bit_length() + 1
    hashes = np.zeros(n_rows, np.uint64)
    for column in columns:
        hashes += column.view(np.uint64)
        hashes *= multiplier
    hashes >>= 64 - slot_bits
    slots = hashes.view(np.int64)
    hash_table = np.empty(2**slot_bits, np.min_scalar_type(n_rows))
    hash_table[slots] = np.arange(n_rows, dtype=hash_table.dtype)
    representatives = take_unchecked(hash_table, slots).astype(np.int64)
    is_collision = np.zeros(n_rows, bool)
    for column in columns:
        is_collision |= take_unchecked(column, representatives) != column
    if len(retry_idx := np.flatnonzero(is_collision)):
        resolved = find_representative_rows(
            *(take_unchecked(column, retry_idx) for column in columns),
            attempt=attempt + 1,
        )
        representatives[retry_idx] = take_unchecked(retry_idx, resolved)
    return representatives


def find_duplicate_values(values: np.ndarray) -> np.ndarray:
    """Return the sorted, distinct values that occur more than once."""
    sorted_values = np.sort(values)
    duplicates = sorted_values[~run_start_mask(sorted_values)]
    return duplicates[run_start_mask(duplicates)]


def hash_isin(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Test membership like `np.isin`, using hashing instead of sorting."""
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length lists stored contiguously: list `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build from Arrow numeric lists, treating null lists as empty."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(
            pc.list_flatten(lists).to_numpy(zero_copy_only=False),
            lengths_to_bounds(lengths),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by `mask` in each list."""
        counts = np.zeros(len(self), np.int64)
        is_nonempty = self.lengths > 0
        counts[is_nonempty] = np.add.reduceat(
            mask, self.bounds[:-1][is_nonempty], dtype=np.uint32
        )
        return counts

    def where(self, mask: np.ndarray) -> RaggedArray:
        return RaggedArray(self.values[mask], lengths_to_bounds(self.count(mask)))

    def distinct(self) -> RaggedArray:
        """Return a copy with each list sorted and deduplicated."""
        sorted_values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            sorted_values[start:end].sort()
        is_run_start = run_start_mask(sorted_values)
        is_run_start[self.bounds[:-1][self.lengths > 0]] = True
        return RaggedArray(sorted_values, self.bounds).where(is_run_start)

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)


@dataclass(frozen=True)
class ByteSpans:
    """Byte ranges in a `TextArray`. The spans of text `i` start at index `bounds[i]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class TextArray(RaggedArray):
    """Texts stored as a ragged array of UTF-8 bytes."""

    @classmethod
    def of(cls, texts: pa.Array) -> TextArray:
        """Build from an Arrow string or binary array, treating nulls as empty."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int64)),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def translated(self, table: bytes) -> np.ndarray:
        """Map each byte through a 256-byte lookup table."""
        return np.frombuffer(bytearray(self.values).translate(table), np.uint8)

    def lowered(self) -> TextArray:
        """Return a copy with ASCII letters lowercased."""
        return TextArray(
            self.values + (self.values - 65 < 26) * np.uint8(32), self.bounds
        )

    def blanks(self) -> np.ndarray:
        """Return a mask of ASCII whitespace bytes (space, tab, LF, VT, FF and CR)."""
        return (self.values == 32) | (self.values - 9 < 5)

    def runs(self, mask: np.ndarray) -> ByteSpans:
        """Return the maximal runs of bytes selected by `mask`, split at text boundaries."""
        padded = np.concatenate([[False], mask, [False]])
        before, after = padded[:-1], padded[1:]
        is_boundary = before != after
        is_boundary[self.bounds] = True
        starts = np.flatnonzero(is_boundary & after)
        return ByteSpans(
            starts,
            np.flatnonzero(is_boundary & before),
            np.searchsorted(starts, self.bounds),
        )

    def term_bytes(self) -> np.ndarray:
        """Return a mask of ASCII letters, digits and non-ASCII bytes."""
        data = self.values
        return ((data | 32) - ord("a") < 26) | (data - ord("0") < 10) | (data > 127)

    def terms(self) -> ByteSpans:
        return self.runs(self.term_bytes())

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the given byte ranges, which may overlap, as Arrow strings."""
        lengths = ends - starts
        substrings = TextArray(
            self.values[concat_ranges(starts, lengths)], lengths_to_bounds(lengths)
        )
        return substrings.to_arrow().view(pa.string())

    def word_hashes(self) -> RaggedArray:
        """Hash each whitespace-delimited word."""
        return self.hashes(self.runs(~self.blanks()))

    def hashes(self, spans: ByteSpans) -> RaggedArray:
        """Compute a 64-bit hash of each span, reading it in 8-byte chunks."""
        padded = np.concatenate([self.values, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.values) + 1, "<u8", padded, strides=(1,))

        def hash_chunks(offsets: np.ndarray, ends: np.ndarray) -> np.ndarray:
            n_remaining = ends - offsets
            chunks = (
                uint64_view[offsets] & BYTE_PREFIX_MASKS[np.minimum(n_remaining, 8)]
            )
            return mix64(chunks + n_remaining.view(np.uint64) * GOLDEN_RATIO_64)

        hashes = hash_chunks(spans.starts, spans.ends)
        long_span_idx = np.flatnonzero(spans.ends - spans.starts > 8)
        starts = spans.starts[long_span_idx]
        ends = spans.ends[long_span_idx]
        n_extra_chunks = (ends - starts - 1) // 8
        offsets = np.repeat(starts, n_extra_chunks) + 8 * concat_ranges(
            1, n_extra_chunks
        )
        extra_hashes = hash_chunks(offsets, np.repeat(ends, n_extra_chunks))
        hashes[long_span_idx] += np.add.reduceat(
            extra_hashes, lengths_to_bounds(n_extra_chunks)[:-1]
        )
        return RaggedArray(mix64(hashes), spans.bounds)


def window_hashes(
    words: RaggedArray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of the `window_size` words starting at each word, and a mask of full windows.

    Windows are truncated at the end of their text.
    """
    n_words = len(words.values)
    n_remaining = np.repeat(words.bounds[1:], words.lengths) - np.arange(n_words)
    padded = np.concatenate([words.values, np.zeros(window_size, np.uint64)])
    hashes = words.values
    for offset in range(1, window_size):
        hashes = hashes * GOLDEN_RATIO_64 + padded[offset : offset + n_words] * (
            n_remaining > offset
        )
    return mix64(hashes), n_remaining >= window_size
