"""Compute search term hashes directly from token ids, without detokenizing.

Terms use a polynomial hash over their bytes. Each token's contribution is precomputed, and a term
gets the same hash regardless of how the tokenizer split it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from halfstar.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    TextArray,
    mix64,
    take_unchecked,
    concat_ranges,
)

GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))

# Hash powers for inputs of up to this many bytes are cached per process.
N_POWERS = 2**19

# Bit flags: the token starts with, ends with, or contains a term byte.
BEGINS, ENDS, HOLDS = 1, 2, 4


@dataclass(frozen=True)
class TokenTerms:
    """Lookup arrays indexed by token id: bit flags, and the hash and count of its term bytes."""

    flags: np.ndarray
    hashes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array) -> TokenTerms:
        token_texts = TextArray.of(tokens).lowered()
        in_term = token_texts.term_bytes()
        term_bytes = token_texts.where(in_term)
        byte_hashes = mix64(term_bytes.values) * GOLDEN_RATIO_64 ** concat_ranges(
            0, term_bytes.lengths
        ).astype(np.uint64)
        hashes = np.diff(
            np.append(np.uint64(0), np.cumsum(byte_hashes))[term_bytes.bounds]
        )
        starts_in_term, ends_in_term = in_term.take(
            [token_texts.bounds[:-1], token_texts.bounds[1:] - 1], mode="clip"
        )
        flags = (BEGINS * starts_in_term + ENDS * ends_in_term + HOLDS) * (
            term_bytes.lengths > 0
        )
        lengths = term_bytes.lengths.astype(
            np.min_scalar_type(term_bytes.lengths.max())
        )
        return cls(flags.astype(np.uint8), hashes, lengths)

    def terms(self, token_ids: RaggedArray) -> RaggedArray:
        """Hash each term that `TextArray.terms` would find in the decoded, ASCII-lowercased text."""
        tokens = token_ids.values.astype(np.intp)
        flags = take_unchecked(self.flags, tokens)
        follows_term = np.append(False, flags & ENDS > 0)
        follows_term[token_ids.bounds] = False
        starts = np.flatnonzero(
            (flags >= HOLDS) & ~(follows_term[:-1] & (flags & BEGINS > 0))
        )

        # Separator tokens contribute zero, so each term's sum can extend to the start of the next.
        offsets = np.zeros(len(tokens) + 1, np.intp)
        prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
        offsets[1:] = take_unchecked(self.lengths, tokens)
        np.cumsum(offsets, out=offsets)
        powers, inverse_powers = (
            _default_hash_powers()
            if offsets[-1] < N_POWERS
            else _compute_hash_powers(offsets[-1] + 1)
        )
        np.cumsum(
            take_unchecked(self.hashes, tokens) * take_unchecked(powers, offsets[:-1]),
            out=prefix_sums[1:],
        )
        hashes = np.diff(take_unchecked(prefix_sums, starts), append=prefix_sums[-1])
        hashes *= take_unchecked(inverse_powers, take_unchecked(offsets, starts))
        return RaggedArray(hashes, np.searchsorted(starts, token_ids.bounds))


def _compute_hash_powers(n: int) -> np.ndarray:
    """Return powers 0 to `n - 1` of the hash base and its modular inverse, for shifting hashes."""
    factors = np.repeat([[GOLDEN_RATIO_64], [GOLDEN_RATIO_64_INVERSE]], n, axis=1)
    factors[:, 0] = 1
    return np.cumprod(factors, axis=1, out=factors)


@cache
def _default_hash_powers() -> np.ndarray:
    return _compute_hash_powers(N_POWERS)
