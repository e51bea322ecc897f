from __future__ import annotations

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import collocations, queries
from halfstar.llm.chunks import ChunkWords, build_chunk_dictionary, parse_chunks
from halfstar.llm.collocations import PhraseCounts, count_phrases, find_collocations
from tests.llm.corpora import (
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    make_words,
)
from tests.support import assert_same_table, data_folder, create_df, rows_of, run_sql

TEXT_SCHEMA = "lang STRING, text STRING"


def phrases_in(text: str | None) -> Counter:
    clauses = re.split(r"[.,;:!?\n-\r]", (text or "").encode().lower().decode())
    return Counter(
        tuple(words[start : start + n])
        for words in (re.findall(r"[^ \t]+", clause) for clause in clauses)
        for n in range(1, 5)
        for start in range(len(words) - n + 1)
    )


def collocations_by_brute_force(
    rows: list[tuple], min_count: int, top: int
) -> list[tuple]:
    expected = []
    for lang in sorted({lang or "und" for lang, _ in rows}):
        freq = sum(
            (phrases_in(text) for label, text in rows if (label or "und") == lang),
            Counter(),
        )
        n_words = sum(count for phrase, count in freq.items() if len(phrase) == 1)
        candidates = {
            phrase for phrase, n in freq.items() if len(phrase) > 1 and n >= min_count
        }
        subsumed = {
            phrase[start:end]
            for phrase in candidates
            for start, end in combinations(range(len(phrase) + 1), 2)
            if end - start < len(phrase)
            and 100 * freq[phrase] >= 80 * freq[phrase[start:end]]
        }
        scored = []
        for phrase in candidates - subsumed:
            split_counts = [
                (freq[phrase[:k]], freq[phrase[k:]]) for k in range(1, len(phrase))
            ]
            scores = [
                2_000_000 * freq[phrase] // sum(counts) for counts in split_counts
            ]
            weakest_split = split_counts[scores.index(min(scores))]
            scored.append(
                (-min(scores), -freq[phrase], " ".join(phrase).encode(), *weakest_split)
            )
        expected += [
            (lang, rank, phrase.decode(), -neg_count, *split, n_words, -neg_score)
            for rank, (neg_score, neg_count, phrase, *split) in enumerate(
                sorted(scored)[:top], 1
            )
        ]
    return expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("aAbÉ\x00  \t.\n\x0b", max_size=60), max_size=4), st.integers(1, 4)
)
def test_every_phrase_belongs_to_exactly_one_chunk(texts, period):
    _, chunks, n_owned = parse_chunks(pa.array(texts, pa.string()), 3, period)
    actual, words = Counter(), ChunkWords.of(chunks)
    for n in range(1, 5):
        _, starts = words.own_phrases(n_owned, n)
        actual.update(
            tuple(phrase.split(" ")) for phrase in words.spelled(starts, n).to_pylist()
        )
    assert actual == sum(map(phrases_in, texts), Counter())


def test_chunk_dictionary_deduplicates_shared_passage_at_any_offset(spark):
    rng, passage = Random(1), prose(Random(2), 2000)
    rows = [("aa", " ".join([*make_words(rng, n), passage])) for n in range(50)]
    chunks = build_chunk_dictionary(
        create_df(spark, rows, TEXT_SCHEMA), overlap=3, period=16
    ).toPandas()
    assert np.dot(chunks.n_own, chunks.frequency) == 50 * 2000 + sum(range(50))
    assert chunks.n_own[chunks.frequency == 50].sum() > 0.95 * 2000


@pytest.mark.parametrize(("chunk_words", "filter_bits"), [(2, 2**28), (32, 64)])
def test_collocations_match_brute_force_on_edge_cases(
    spark, monkeypatch, chunk_words, filter_bits
):
    monkeypatch.setattr(collocations, "MAX_FILTER_BITS", filter_bits)
    rng = Random(3)
    fragments = [
        "New York",
        "new york city",
        "Ünï",
        "ünï ",
        "a\ta",
        "a",
        "x y z w",
        *"😀ｚ,\r",
    ]
    rows = [
        (rng.choice(["aa", "bb", "und", None]), " ".join(rng.choices(fragments, k=30)))
        for _ in range(80)
    ]
    rows += (
        rows[:5]
        + [("cc", text) for _, text in make_edge_case_rows()]
        + [("dd", "ha " * 5000)]
    )
    docs = with_conflicting_columns(
        create_df(spark, rows, TEXT_SCHEMA), "phrase", "chunk", "a", "score", "rank"
    )
    result = find_collocations(docs, top=150, min_count=4, chunk_words=chunk_words)
    assert rows_of(result) == collocations_by_brute_force(rows, min_count=4, top=150)


def test_thresholds_and_ties_are_exact_when_products_overflow_int64(spark, monkeypatch):
    scale = 5 * 10**16
    counts = {
        "a": 10,
        "b": 10,
        "c": 9,
        "a b": 5,
        "b c": 4,
        "a b c": 4,
        "d": 20,
        "e": 20,
    }
    rows = [("aa", phrase, n * scale) for phrase, n in counts.items()]
    rows += [
        ("aa", "d e", 5 * scale + 1),
        ("aa", "e d", 4 * scale),
        ("aa", "d e d", 4 * scale),
    ]
    phrases = create_df(spark, rows, "lang STRING, phrase STRING, n BIGINT")
    totals = create_df(spark, [("aa", 69 * scale)], "lang STRING, n BIGINT")
    monkeypatch.setattr(
        collocations, "count_phrases", lambda _: PhraseCounts(phrases, totals)
    )
    assert rows_of(find_collocations(phrases)) == [
        ("aa", 1, "a b c", 4 * scale, 10 * scale, 4 * scale, 69 * scale, 571_428),
        ("aa", 2, "d e d", 4 * scale, 5 * scale + 1, 20 * scale, 69 * scale, 319_999),
        ("aa", 3, "d e", 5 * scale + 1, 20 * scale, 20 * scale, 69 * scale, 250_000),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("aa", " .")]], ids=["empty", "wordless"]
)
def test_input_without_words(spark, rows):
    docs = create_df(spark, rows, TEXT_SCHEMA)
    assert find_collocations(docs, max_words=2).collect() == []
    with pytest.raises(ValueError, match="max_words"):
        count_phrases(docs, max_words=1)


def test_query_matches_reference_sql(spark):
    data_dir = data_folder("sf0.01")
    expected = run_sql(queries.PHRASE_COLLOCATIONS_SQL, data_dir)
    assert len(expected) > 100
    assert_same_table(queries.phrase_collocations(spark, data_dir).toArrow(), expected)
