from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm import lexical, queries
from halfstar.llm.lexical import LexicalIndex, build_lexical_index
from halfstar.llm.maxscore import find_top_k_documents
from halfstar.llm.postings import PostingReader, build_posting_lists
from halfstar.storage.tables import Table
from tests.llm.corpora import (
    DOC_SCHEMA,
    bag_of,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_table, data_folder, create_df, rows_of, run_sql

QUERY_SCHEMA = "query_id BIGINT, text STRING"


def bm25_by_brute_force(
    docs: list[tuple], query_texts: dict[int, str], k: int
) -> list[tuple]:
    """Return the top-k BM25 matches for each query, using k1 = 1.2 and b = 0.75."""
    bags = [(key, bag) for key, text in docs if (bag := bag_of(text))]
    n_terms = sum(bag.total() for _, bag in bags)
    doc_freq = Counter(term for _, bag in bags for term in bag)

    def score(terms: Counter, bag: Counter) -> int:
        length_norm = 12 * (25 + 75 * bag.total() * len(bags) // n_terms)
        return sum(
            math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * bag[term] // (1000 * bag[term] + length_norm))
            for term in terms.keys() & bag.keys()
        )

    expected = []
    for qid, terms in sorted((qid, bag_of(text)) for qid, text in query_texts.items()):
        top_k = sorted((-score(terms, bag), key is None, key) for key, bag in bags)[:k]
        expected += [
            (qid, rank, key, -neg_score)
            for rank, (neg_score, _, key) in enumerate(top_k, 1)
            if neg_score
        ]
    return expected


def build_index_shard(bags: list[list[str]]) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return a shard's posting lists, length norms, and brute-force term-document impact matrix."""
    norms = np.array([300 + 20 * len(bag) for bag in bags])
    postings = build_posting_lists(pa.array(bags, pa.list_(pa.string())), norms)
    counters = [Counter(bag) for bag in bags]
    tf = np.array(
        [[bag[term] for bag in counters] for term in postings["term"].to_pylist()]
    )
    return postings, norms, 10**9 * tf // (1000 * tf + norms)


@pytest.fixture(scope="module")
def shard():
    rng = Random(1)
    terms = [f"t{n}" for n in range(200)]
    zipf_weights = [1 / (n + 1) ** 1.3 for n in range(200)]
    bags = [
        rng.choices(terms, zipf_weights, k=rng.randint(0, 40)) for _ in range(12_000)
    ]
    return build_index_shard(bags + bags[:1] * 300)


def test_posting_blocks_round_trip_large_gaps_and_high_frequencies():
    bags = [
        ["rare", "often"] * 200,
        *[["usual"]] * 20_000,
        ["rare", *["often"] * 70_000],
    ]
    postings, norms, impacts = build_index_shard(bags)
    reader = PostingReader(postings, norms)
    for term_id, expected in enumerate(impacts):
        docs, actual = reader.read(
            reader.blocks_within(np.array([term_id]), 0, len(bags)).values
        )
        np.testing.assert_array_equal(
            np.bincount(docs.ravel(), actual.ravel(), len(bags)), expected
        )


@pytest.mark.parametrize("k", [1, 10, 500, 20_000])
def test_shard_search_returns_top_k_with_stable_tie_breaking(shard, k):
    (postings, norms, impacts), rng = shard, np.random.default_rng(k)
    reader = PostingReader(postings, norms)
    for n_terms in (1, 2, 3, 5, 8, 30, 200):
        term_ids = rng.permutation(200)[:n_terms]
        weights = rng.integers(0, 4, n_terms)
        scores = weights @ impacts[term_ids]
        expected = [
            doc for doc in np.argsort(-scores, kind="stable")[:k] if scores[doc]
        ]
        actual = find_top_k_documents(reader, term_ids, weights, k)
        np.testing.assert_array_equal(actual, [expected, scores[expected]])


def test_block_max_pruning_decompresses_fewer_blocks_than_list_bounds(shard):
    postings, norms, _ = shard
    by_doc_freq = np.argsort(postings["n_holders"].to_numpy())
    term_ids = by_doc_freq[[150, -1, -2, -3, -4]]
    weights = (
        1000 * np.log(len(norms) / postings["n_holders"].to_numpy()[term_ids])
    ).astype(int)
    reader = PostingReader(postings, norms)
    baseline = PostingReader(postings, norms)
    n_blocks = [len(maxima) for maxima in postings["maxima"].to_pylist()]
    baseline.block_maxima[:-1] = np.repeat(baseline.list_maxima, n_blocks)
    actual, expected = (
        find_top_k_documents(r, term_ids, weights, 3) for r in (reader, baseline)
    )
    np.testing.assert_array_equal(actual, expected)
    n_read = reader.is_decompressed.sum()
    n_read_baseline = baseline.is_decompressed.sum()
    assert n_read < n_read_baseline < 0.3 * np.take(n_blocks, term_ids).sum()


def test_search_matches_brute_force_on_edge_cases_across_shards_and_batches(
    spark, monkeypatch, tmp_path, either_join
):
    monkeypatch.setattr(lexical, "TERMS_PER_BATCH", 5000)
    rng = Random(2)
    duplicate_text = make_edge_case_rows()[4][1]
    docs = make_edge_case_rows() + [(100 + n, prose(rng, 40)) for n in range(300)]
    docs += [
        (key, duplicate_text) for key in (None, -(2**63), 2**63 - 1, *range(500, 520))
    ]
    query_texts = {
        1: duplicate_text,
        2: "Café, NAÏVE it's",
        3: None,
        4: "...",
        5: "unknown",
        6: make_edge_case_rows()[7][1],
    }
    docs_df = with_conflicting_columns(
        create_df(spark, docs, DOC_SCHEMA), "term", "shard", "score"
    )
    index = build_lexical_index(docs_df, shard_bytes=4000)
    index.save(Table(spark, tmp_path))
    assert index.rows.select("shard").distinct().count() > 8

    query_rows = [
        *query_texts.items(),
        (2, "one"),
        (1, duplicate_text),
        (None, duplicate_text),
    ]
    loaded = LexicalIndex.load(Table(spark, tmp_path))
    result = loaded.search(
        with_conflicting_columns(
            create_df(spark, query_rows, QUERY_SCHEMA), "query", "rank"
        ),
        k=30,
    )
    assert rows_of(result) == bm25_by_brute_force(
        docs, query_texts | {2: f"{query_texts[2]} one"}, k=30
    )


@pytest.mark.parametrize(
    ("docs", "asked"),
    [([], [(1, "a")]), ([(1, None), (2, "?")], [(1, "a")]), ([(1, "a")], [])],
    ids=["no documents", "no terms", "no queries"],
)
def test_empty_input(spark, docs, asked):
    index = build_lexical_index(create_df(spark, docs, DOC_SCHEMA))
    assert index.search(create_df(spark, asked, QUERY_SCHEMA)).collect() == []


def test_query_matches_reference_sql(spark):
    data_dir = data_folder("sf0.01")
    expected = run_sql(queries.BENCHMARK_MATCHES_SQL, data_dir)
    assert len(expected) > 1000
    assert_same_table(queries.benchmark_matches(spark, data_dir).toArrow(), expected)
