from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from halfstar.llm import queries
from halfstar.llm.arrays import RaggedArray, TextArray
from halfstar.llm.bpe import Vocabulary, vocabulary_path
from halfstar.llm.corpus import read_corpus
from halfstar.llm.packing import pack_documents, assemble_sequences
from halfstar.llm.token_terms import TokenTerms
from halfstar.session import temporary_settings
from tests.llm.corpora import DOC_SCHEMA, bag_of, make_edge_case_rows, make_words
from tests.support import NO_BROADCAST, data_folder, create_df, rows_of

END = 1
N_TOPICS = 6
SEARCH_INPUT_SCHEMA = "item BIGINT, is_seed BOOLEAN, doc_tokens BIGINT, content STRING"


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_json(vocabulary_path(queries.TOKENIZER_FILE))


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(vocabulary_path(queries.TOKENIZER_FILE)))
    tokenizer.encode_special_tokens = True
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END,
    ]


def make_topic_docs(n_docs: int) -> list[tuple[int, str]]:
    """Generate documents that mix common words with words from topic `doc_id % N_TOPICS`."""
    rng = Random(1)
    common_words = make_words(rng, 10)
    topics = [
        [f"topic{t}word{w}" for w in range(12)] + common_words for t in range(N_TOPICS)
    ]
    return [
        (n, " ".join(rng.choices(topics[n % N_TOPICS], k=rng.randint(10, 30))))
        for n in range(n_docs)
    ]


def terms_of(batch: pa.Array) -> RaggedArray:
    texts = TextArray.of(batch).lowered()
    return texts.hashes(texts.terms())


def scores_by_brute_force(
    texts: list[str], doc_freq_exponent: float
) -> dict[int, Counter]:
    """Score the non-seed documents against each seed, using all of the seed's terms."""
    bags = list(map(bag_of, texts))
    postings = defaultdict(dict)
    avg_doc_length = sum(bag.total() for bag in bags) / len(bags)
    doc_freq = Counter(term for bag in bags for term in bag)
    for doc, bag in enumerate(bags):
        norm = 1.2 * (0.25 + 0.75 * bag.total() / avg_doc_length)
        for term, tf in bag.items() if doc % 3 else ():
            idf = math.log(
                1 + (len(bags) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            postings[term][doc] = (
                idf * tf * 2.2 / (tf + norm) / doc_freq[term] ** doc_freq_exponent
            )
    scores = {seed: Counter() for seed in range(0, len(bags), 3)}
    for seed, seed_scores in scores.items():
        for term in bags[seed]:
            seed_scores.update(postings[term])
    return scores


def sort_by_sequence(pieces: list) -> list:
    return sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))


def get_adjacent_pairs(pieces: list) -> list[tuple]:
    return [
        (a, b)
        for a, b in pairwise(sort_by_sequence(pieces))
        if a.sequence_id == b.sequence_id
    ]


def test_token_terms_match_text_terms_regardless_of_token_boundaries(vocabulary):
    texts = [text for _, text in make_edge_case_rows()] + [
        "Window WINDOW window,\nwindow it's IT 4x4 x",
        "x",
    ]
    actual = TokenTerms.of(vocabulary.tokens).terms(vocabulary.encode(pa.array(texts)))
    expected = terms_of(pa.array(texts))
    np.testing.assert_array_equal(actual.bounds, expected.bounds)
    pairs = set(zip(actual.values, expected.values))
    assert len(pairs) == len(set(actual.values)) == len(set(expected.values))


def test_packing_groups_related_documents_regardless_of_partitioning(spark, vocabulary):
    docs = create_df(spark, make_topic_docs(600), DOC_SCHEMA)
    pieces = pack_documents(docs, vocabulary, END, window=512).collect()
    assert (
        np.mean(
            [
                (a.doc_id - b.doc_id) % N_TOPICS == 0
                for a, b in get_adjacent_pairs(pieces)
            ]
        )
        > 0.9
    )
    with temporary_settings(spark, NO_BROADCAST):
        repacked = pack_documents(docs.repartition(3), vocabulary, END, window=512)
        assert rows_of(repacked) == sorted(map(tuple, pieces))


def test_related_short_documents_are_packed_adjacently(spark, vocabulary):
    rng, n_topics = Random(1), 200
    topics = [[f"topic{t}word{w}" for w in range(12)] for t in range(n_topics)]
    rows = [(n, " ".join(rng.sample(topics[n // 2], 11))) for n in range(2 * n_topics)]
    pieces = pack_documents(
        create_df(spark, rows, DOC_SCHEMA), vocabulary, END
    ).collect()
    assert (
        sum(a.doc_id // 2 == b.doc_id // 2 for a, b in get_adjacent_pairs(pieces))
        > 0.6 * n_topics
    )


def test_out_of_vocabulary_eos_token_with_window_size_one(spark, vocabulary, ids_of):
    pieces = pack_documents(
        create_df(spark, [(1, "two words")], DOC_SCHEMA), vocabulary, 70_000, window=1
    )
    actual = [
        int.from_bytes(piece.ids, "little")
        for piece in sort_by_sequence(pieces.collect())
    ]
    assert actual == [*ids_of("two words")[:-1], 70_000]


def test_empty_input(spark, vocabulary):
    pieces = pack_documents(create_df(spark, [], DOC_SCHEMA), vocabulary, END)
    assert pieces.collect() == assemble_sequences(pieces).collect() == []


def test_query_packs_every_token_once_without_gaps(spark, ids_of):
    data_dir = data_folder("sf0.001")
    tokens_by_doc = {
        row.doc_id: ids_of(row.text) for row in read_corpus(spark, data_dir).collect()
    }
    doc_pos = defaultdict(int)
    seq_lengths = defaultdict(int)
    for piece in sort_by_sequence(queries.packed_pieces(spark, data_dir).collect()):
        tokens = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.offset) == (
            doc_pos[piece.doc_id],
            seq_lengths[piece.sequence_id],
        )
        piece_tokens = np.array(tokens[piece.start : piece.start + piece.length], "<u4")
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(piece_tokens),
            len(tokens),
        )
        doc_pos[piece.doc_id] += piece.length
        seq_lengths[piece.sequence_id] += piece.length
    assert doc_pos == {doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()}
    assert sorted(seq_lengths.values())[1:] == [2048] * (len(seq_lengths) - 1)


def test_documents_sharing_only_frequent_terms_are_searched_before_fallback(
    spark, vocabulary
):
    docs = create_df(spark, make_topic_docs(600), DOC_SCHEMA)
    pieces = pack_documents(
        docs, vocabulary, END, window=512, leftover_share=1
    ).collect()
    matched_pairs = [(a, b) for a, b in get_adjacent_pairs(pieces) if b.relevance > 0]
    assert len(matched_pairs) > 300
    assert (
        np.mean([(a.doc_id - b.doc_id) % N_TOPICS == 0 for a, b in matched_pairs]) > 0.9
    )
