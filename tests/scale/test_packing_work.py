"""Packing optimisations must reduce work without changing results."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm import bpe, token_terms
from halfstar.llm.arrays import stable_argsort
from halfstar.llm.bpe import PairRanks, Vocabulary


def make_tiny_vocabulary(first_merge_id: int) -> Vocabulary:
    token_ids = {bytes([byte]): byte for byte in range(256)} | {
        b"ab": first_merge_id,
        b"abab": first_merge_id + 1,
    }
    return Vocabulary._of(
        token_ids, [(b"a", b"b", 0), (b"ab", b"ab", 1)], whole_pieces=False
    )


def test_only_pairs_adjacent_to_a_merge_are_hashed(monkeypatch):
    vocabulary = make_tiny_vocabulary(256)
    original_lookup = PairRanks.lookup
    pair_counts = []

    def spy_lookup(self, left, right):
        pair_counts.append(len(left))
        return original_lookup(self, left, right)

    monkeypatch.setattr(PairRanks, "lookup", spy_lookup)
    assert vocabulary.encode(pa.array(["xxxxabxxxx"])).values.tolist() == [
        *b"xxxx",
        256,
        *b"xxxx",
    ]
    assert sum(pair_counts) == 2


@pytest.mark.parametrize("ab", [256, 2**16 - 3, 2**16 - 2, 200_000])
def test_merges_are_independent_of_token_id_width(monkeypatch, ab):
    monkeypatch.setattr(bpe, "CELLS_AT_ONCE", 256)
    texts = ["ab" * n + "c" for n in range(140)] + ["ab" * 128, "\0", "", None]
    expected = [[ab + 1] * (n // 2) + [ab] * (n % 2) + [*b"c"] for n in range(140)]
    actual = make_tiny_vocabulary(ab).encode(pa.array(texts)).to_arrow().to_pylist()
    assert actual == [*expected, [ab + 1] * 64, [0], [], []]


def test_term_hashes_are_consistent_beyond_precomputed_powers():
    vocabulary = make_tiny_vocabulary(256)
    hasher = token_terms.TokenTerms.of(vocabulary.tokens)
    short_text_terms, long_text_terms = (
        hasher.terms(vocabulary.encode(pa.array(["abc cabab " * n]))).values
        for n in (1, token_terms.N_POWERS // 8)
    )
    np.testing.assert_array_equal(
        long_text_terms, np.tile(short_text_terms, token_terms.N_POWERS // 8)
    )


@pytest.mark.parametrize("unit", [1, 2**59])
def test_stable_argsort_preserves_order_of_equal_keys(unit):
    keys = np.random.default_rng(1).integers(9, size=500) * unit
    np.testing.assert_array_equal(stable_argsort(keys), np.argsort(keys, kind="stable"))
