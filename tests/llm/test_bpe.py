from __future__ import annotations

import base64
import hashlib
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from halfstar.llm import bpe, queries
from halfstar.llm.arrays import TextArray
from halfstar.llm.corpus import read_corpus
from halfstar.llm.pieces import SPLIT_PATTERN, piece_bounds
from tests.llm.corpora import DOC_SCHEMA, make_edge_case_docs, make_edge_case_rows
from tests.support import data_folder, create_df

FRAGMENTS = [
    *"ab Z19'’.!\n\t\r\x1c\x85\xa0　é½日😀́",
    "  ",
    "'s",
    "'re",
    "'ll",
    "'l",
    "the",
]
TEXT_BATCH_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=5
)


def load_tiktoken_encoding(path) -> tiktoken.Encoding:
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_texts(vocabulary: bpe.Vocabulary, texts: list[str]) -> list[list[int]]:
    return vocabulary.encode(pa.array(texts, pa.string())).to_arrow().to_pylist()


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_ranks(bpe.vocabulary_path(queries.RANKS_FILE))


@pytest.fixture(scope="module")
def library():
    return load_tiktoken_encoding(bpe.vocabulary_path(queries.RANKS_FILE))


@settings(max_examples=300, deadline=None)
@given(TEXT_BATCH_STRATEGY)
def test_pretokenization_matches_split_regex(batch):
    texts = TextArray.of(pa.array(batch, pa.string()))
    pieces = [
        texts.values[a:b].tobytes().decode() for a, b in pairwise(piece_bounds(texts))
    ]
    assert pieces == [
        piece for text in batch for piece in regex.findall(SPLIT_PATTERN, text)
    ]


@settings(max_examples=60, deadline=None)
@given(batch=TEXT_BATCH_STRATEGY)
def test_encode_matches_tiktoken(vocabulary, library, batch):
    assert encode_texts(vocabulary, batch) == [
        library.encode_ordinary(text) for text in batch
    ]


def test_encode_matches_tiktoken_across_piece_lengths(vocabulary, library):
    rng = Random(1)
    alphabets = ["a", "ab", "etaoinsh", "=-", "01", " \n", "日本語"]
    lengths = [*range(1, 70), 255, 256, 257, 3000]
    texts = [
        "".join(rng.choices(alphabet, k=n)) for alphabet in alphabets for n in lengths
    ]
    assert encode_texts(vocabulary, texts) == [
        library.encode_ordinary(text) for text in texts
    ]


@pytest.mark.parametrize("seed", range(5))
def test_encode_matches_tiktoken_with_shuffled_ranks(tmp_path, seed):
    """With shuffled ranks, a merge often creates a pair that outranks its remaining occurrences."""
    rng = Random(seed)
    multibyte = sorted(
        {bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(40)}
    )
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(
        multibyte, len(multibyte)
    )
    path = tmp_path / "ranks.tiktoken"
    path.write_bytes(
        b"".join(b"%s %d\n" % (base64.b64encode(t), n) for n, t in enumerate(tokens))
    )
    texts = ["".join(rng.choices("aab", k=n)) for n in [*range(1, 40), 300, 1000]] + [
        "a" * 999
    ]
    expected = load_tiktoken_encoding(path).encode_ordinary_batch(texts)
    assert encode_texts(bpe.Vocabulary.from_ranks(path), texts) == expected


def test_json_vocabulary_matches_huggingface_tokenizer():
    path = bpe.vocabulary_path(queries.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    rng = Random(1)
    texts = [(text or "")[:3000] for _, text in make_edge_case_rows()]
    texts += ["".join(rng.choices(FRAGMENTS, k=30)) for _ in range(300)]
    expected = [
        encoded.ids
        for encoded in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert encode_texts(bpe.Vocabulary.from_json(path), texts) == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.from_json(bpe.vocabulary_path("word_bpe_49k.json"))


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    docs = make_edge_case_docs(spark, "ids", "decoded")
    result = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    assert result.columns == docs.columns
    for row, (doc_id, text) in zip(
        result.toArrow().to_pylist(), make_edge_case_rows(), strict=True
    ):
        assert (row["doc_id"], row["text"], row["a.b"]) == (doc_id, text, "clutter")
        assert row["decoded"] == (text or "").encode()
        assert doc_id == 9 or row["ids"] == library.encode_ordinary(text or "")
    assert (
        bpe.decode(
            bpe.encode(create_df(spark, [], DOC_SCHEMA), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_unknown_ids_decode_to_null(spark, vocabulary):
    df = create_df(
        spark, [([64],), (None,), ([64, 10**6],), ([-5],), ([None],)], "ids ARRAY<INT>"
    )
    decoded = bpe.decode(df.coalesce(1), vocabulary).toArrow()["decoded"]
    assert decoded.to_pylist() == [b"a", b"", None, None, None]


def test_round_trip_query_digests_match_tiktoken(spark, library):
    data_dir = data_folder("sf0.001")
    texts = dict(read_corpus(spark, data_dir).select("doc_id", "text").collect())
    rows = queries.token_round_trip(spark, data_dir).collect()
    assert len(rows) == len(texts)
    for doc_id, n_tokens, ids_digest, text_digest in rows:
        ids = np.array(library.encode_ordinary(texts[doc_id]), "<u4")
        assert (n_tokens, ids_digest) == (len(ids), hashlib.sha256(ids).hexdigest())
        assert text_digest == hashlib.sha256(texts[doc_id].encode()).hexdigest()
