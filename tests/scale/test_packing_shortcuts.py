"""Caching across batches during packing must reduce work without changing results."""

from __future__ import annotations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm import piece_cache
from halfstar.llm.arrays import find_representative_rows
from halfstar.llm.bpe import Vocabulary
from halfstar.llm.packing import pack_documents
from halfstar.llm.products import find_top_candidates
from halfstar.session import temporary_settings
from tests.llm.corpora import DOC_SCHEMA, make_edge_case_rows
from tests.llm.test_packing import END, make_topic_docs
from tests.scale.test_packing_work import make_tiny_vocabulary
from tests.support import create_df, collect_stage_metrics


def test_cached_pieces_are_not_reencoded_in_later_batches(monkeypatch):
    vocabulary = make_tiny_vocabulary(256)
    original_encode_pieces = Vocabulary._encode_pieces
    encoded_batches = []

    def spy_encode_pieces(self, pieces, kind):
        encoded_batches.append(pieces.to_pylist())
        return original_encode_pieces(self, pieces, kind)

    monkeypatch.setattr(Vocabulary, "_encode_pieces", spy_encode_pieces)
    for job_id, text in [
        ("a", " ab cab ab"),
        ("a", " cab dab ab"),
        ("a", " dab"),
        ("b", " ab"),
    ]:
        vocabulary.encode(pa.array([text]), cache=piece_cache.cache_for(job_id))
    assert encoded_batches == [[b" ab", b" cab"], [b" dab"], [], [b" ab"]]


@pytest.mark.parametrize(
    "limits",
    [{}, {"SLOT_BITS": 2}, {"MAX_PIECES": 30}, {"MAX_ID_BYTES": 2000}],
    ids=str,
)
def test_cached_encoding_matches_uncached_encoding(monkeypatch, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(piece_cache, name, limit)
    vocabulary = make_tiny_vocabulary(256)
    cache = piece_cache.PieceCache()
    rng = Random(1)
    # Synthetic pieces that differ only in their last byte or in trailing null bytes.
    texts = [("ab" * 10)[:n] + suffix for n in range(20) for suffix in "abé"]
    texts += ["\0" * n for n in range(20)] + [
        text and text[:500] for _, text in make_edge_case_rows()
    ]
    for batch in [[""], [None], *(rng.sample(texts, 20) for _ in range(30))]:
        batch = pa.array(batch, pa.string())
        actual = vocabulary.encode(batch, cache=cache)
        assert actual.to_arrow() == vocabulary.encode(batch).to_arrow()


@pytest.mark.parametrize("n_rows", [0, 1, 255, 256, 70_000])
@pytest.mark.parametrize("unit", [1, -(2**56)])
def test_rows_share_a_representative_iff_equal(n_rows, unit):
    left, right = np.random.default_rng(1).integers(-127, 129, size=(2, n_rows)) * unit
    representatives = find_representative_rows(left, right)
    np.testing.assert_array_equal(
        [left[representatives], right[representatives]], [left, right]
    )
    assert len(set(representatives)) == len(set(zip(left, right)))


@pytest.mark.parametrize("n_docs", [1, 4, 59, 1000])
def test_candidates_include_top_k_positive_scores_and_ties(n_docs):
    scores = (
        np.random.default_rng(1)
        .integers(-300, 300, (50, n_docs))
        .clip(0)
        .astype(np.float32)
    )
    scores[0] = 0
    thresholds = np.sort(scores)[:, [-min(5, n_docs)]]
    candidates = set(find_top_candidates(scores, 5))
    assert set(np.flatnonzero((scores >= thresholds) & (scores > 0))) <= candidates
    assert candidates <= set(np.flatnonzero(scores)) and len(candidates) < 50 * 8


def test_limits_stages_with_one_task_per_small_file(spark):
    n_files = 4 * max(spark.sparkContext.defaultParallelism, 8) + 1
    docs = create_df(
        spark, make_topic_docs(8 * n_files), DOC_SCHEMA
    ).repartitionByRange(n_files, "doc_id")
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        stages = collect_stage_metrics(
            spark,
            lambda: pack_documents(docs, make_tiny_vocabulary(256), END).collect(),
        )
    # Only encoding, summing token counts and splitting into pieces may run one task per file.
    assert sum(stage.numCompleteTasks() == n_files for stage in stages) <= 3
