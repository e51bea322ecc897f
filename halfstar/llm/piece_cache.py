"""Cache the token IDs of pre-tokenised pieces across batches to avoid repeating BPE merges."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa

from halfstar.llm.arrays import MIX_MULTIPLIERS, TextArray, take_unchecked

# The cache is cleared when it reaches this many pieces or this many bytes of token IDs.
MAX_PIECES = 2**20
MAX_ID_BYTES = 2**24
SLOT_BITS = 21

# Key layout: piece bytes, zero padding, then a length byte. Pieces that do not fit are not cached.
KEY_BYTES = 16
KEY_MASKS = (255 * np.tri(KEY_BYTES + 1, KEY_BYTES, -1, np.uint8)).view(np.uint64)


class PieceCache:
    """Hash table mapping pieces to token IDs, with entries indexed in insertion order.

    A piece that collides with an occupied slot is simply re-encoded. Each cache is valid for only
    one vocabulary and one ID dtype.
    """

    def __init__(self) -> None:
        self._clear()

    def ids_of(
        self, parts: list[TextArray], encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return token IDs for all pieces in `parts`, passing deduplicated misses to `encode`."""
        if len(self._ids) >= MAX_PIECES or self._ids.nbytes >= MAX_ID_BYTES:
            self._clear()
        indices, part_misses = zip(*map(self._find, parts))
        indices = np.concatenate(indices)
        misses = pa.concat_arrays(part_misses).dictionary_encode()
        indices[np.flatnonzero(indices == 0)] = (
            len(self._ids) + misses.indices.to_numpy()
        )
        self._add(TextArray.of(misses.dictionary), encode(misses.dictionary))
        return self._ids.take(indices)

    def _clear(self) -> None:
        # Empty slots point to entry 0, a sentinel whose key matches no piece.
        self._slots = np.zeros(2**SLOT_BITS, np.int32)
        self._keys, self._ids = np.zeros((MAX_PIECES, 2), np.uint64), pa.array([b""])

    def _find(self, pieces: TextArray) -> tuple[np.ndarray, pa.Array]:
        """Return each piece's entry index (0 on a cache miss) and the pieces that missed."""
        keys = _compute_cache_keys(pieces)
        indices = take_unchecked(self._slots, _homes(keys))
        mismatches = self._keys.take(indices, axis=0, mode="wrap") != keys
        miss_idx = np.flatnonzero(mismatches.view(np.uint16) != 0)
        indices[miss_idx] = 0
        return indices, pieces.to_arrow().take(miss_idx)

    def _add(self, pieces: TextArray, ids: pa.Array) -> None:
        start = len(self._ids)
        keys = _compute_cache_keys(pieces)[: MAX_PIECES - start]
        slots = _homes(keys)
        is_cacheable = pieces.lengths[: len(keys)] < KEY_BYTES
        insert_idx = np.flatnonzero(
            is_cacheable & (take_unchecked(self._slots, slots) == 0)
        )
        # Write in reverse so the earliest piece wins a collision; frequent pieces tend to come first.
        self._slots[take_unchecked(slots, insert_idx)[::-1]] = start + insert_idx[::-1]
        self._keys[start : start + len(keys)] = keys
        self._ids = pa.concat_arrays([self._ids, ids])


@lru_cache(maxsize=1)
def cache_for(job: str) -> PieceCache:
    """Return the cache shared by a Python worker's tasks. Only the latest job's cache is kept."""
    return PieceCache()


def _compute_cache_keys(pieces: TextArray) -> np.ndarray:
    """Return each piece's cache key as a pair of uint64 values."""
    padded = np.concatenate([pieces.values, np.zeros(KEY_BYTES, np.uint8)])
    windows = np.ndarray(len(pieces.values) + 1, f"V{KEY_BYTES}", padded, strides=(1,))
    keys = windows[pieces.bounds[:-1]].view(np.uint64).reshape(-1, 2)
    lengths = np.minimum(pieces.lengths, KEY_BYTES)
    keys &= KEY_MASKS.take(lengths, axis=0, mode="wrap")
    keys.view(np.uint8)[:, -1] = lengths
    return keys


def _homes(keys: np.ndarray) -> np.ndarray:
    hashes = keys[:, 0] * MIX_MULTIPLIERS[0] + keys[:, 1] * MIX_MULTIPLIERS[1]
    return (hashes >> (64 - SLOT_BITS)).view(np.int64)
