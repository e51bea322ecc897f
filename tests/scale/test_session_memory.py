"""Driver memory usage must not accumulate across completed steps."""

from __future__ import annotations
from halfstar.llm.bpe import Vocabulary, vocabulary_path
from halfstar.llm.packing import pack_documents
from halfstar.llm.queries import END_OF_DOCUMENT, TOKENIZER_FILE
from tests.llm.corpora import DOC_SCHEMA
from tests.llm.test_packing import make_topic_docs
from tests.support import create_df


def test_packing_broadcasts_vocabulary_only_once(spark, monkeypatch):
    original_broadcast = spark.sparkContext.broadcast
    broadcast_sizes = []

    def spy_broadcast(value):
        broadcast_sizes.append(len(value))
        return original_broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", spy_broadcast)
    vocabulary = Vocabulary.from_json(vocabulary_path(TOKENIZER_FILE))
    pieces = pack_documents(
        create_df(spark, make_topic_docs(12), DOC_SCHEMA),
        vocabulary,
        END_OF_DOCUMENT,
        window=256,
    )
    assert any(piece.relevance > 0 for piece in pieces.collect())
    assert len(broadcast_sizes) == 1
