"""BM25 ranked search, using integer arithmetic so that scores and ties are reproducible.

The index is sharded by document and built within the input partitions, so no text is shuffled. It
has one row per shard and term. A search shuffles only the posting lists of its query terms, runs
`maxscore` on each shard with corpus-wide term weights, and merges the per-shard top results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    ln,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from halfstar.llm.arrays import RaggedArray, TextArray, run_start_mask
from halfstar.llm.batches import (
    CACHED_SLICE_SIZE,
    apply_kernel,
    rebatch_by_size,
    release_memory,
    slice_by_size,
    sanitize_text,
)
from halfstar.llm.maxscore import find_top_k_documents
from halfstar.llm.postings import LIST_SCHEMA, PostingReader, build_posting_lists
from halfstar.operators.lookup import Lookup
from halfstar.operators.ordering import top_per_group
from halfstar.storage.scratch import materialise
from halfstar.storage.tables import Table

SHARD_BYTES = 2**23
LIST_BATCH_SIZE = 2**14

# Approximate number of query terms in each batch sent to a shard.
TERMS_PER_BATCH = 2**18

INDEX_SCHEMA = f"{LIST_SCHEMA}, ids ARRAY<BIGINT>, dampings ARRAY<BIGINT>, shard BIGINT"
HIT_SCHEMA = "query BIGINT, id BIGINT, score BIGINT"


@dataclass(frozen=True)
class LexicalIndex:
    """An inverted index of `INDEX_SCHEMA` rows. Each shard lists its documents in a null-term row."""

    rows: DataFrame
    n_docs: int

    def save(self, table: Table) -> None:
        table.replace(self.rows, n_docs=self.n_docs)

    @classmethod
    def load(cls, table: Table) -> LexicalIndex:
        return cls(table.read(), table.notes()["n_docs"])

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        *,
        key: str = "query_id",
        text: str = "text",
    ) -> DataFrame:
        """Return `(key, rank, doc_id, score)` for each query's top `k` documents scoring above 0.

        A score sums, over the query's distinct terms, the term's IDF weight times its impact in the
        document. The weight is `ln((N + 1) / (doc_freq + 0.5))` in thousandths, rounded down.

        Ties go to the smaller id, with nulls last. Long queries are not truncated. Rows with the
        same key form one query. Queries with a null key or no indexed terms return no rows, and the
        result is empty if either table is empty. Other columns are ignored.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        terms = apply_kernel(
            terms_of, sanitize_text(text), "ARRAY<STRING>", CACHED_SLICE_SIZE
        )
        tokenized = queries.select(
            col(key).cast("bigint").alias("query"), terms.alias("terms")
        )
        query_terms = tokenized.where("query IS NOT NULL").select(
            "query", explode("terms").alias("term")
        )
        query_terms = Lookup.store(query_terms.distinct(), ["query", "term"])
        hits = (
            self._visits(
                query_terms.rows,
                max(1, math.ceil(query_terms.n_keys / TERMS_PER_BATCH)),
            )
            .groupBy("shard", "batch")
            .applyInArrow(lambda rows: _search_shard(rows, k), HIT_SCHEMA)
        )
        top_hits = top_per_group(
            hits, ["query"], [desc("score"), asc_nulls_last("id")], k
        )
        return top_hits.select("query", "rank", "id", "score").toDF(
            key, "rank", "doc_id", "score"
        )

    def _visits(self, query_terms: DataFrame, n_batches: int) -> DataFrame:
        """Return the index rows each `batch` needs, with each term's `weight` and `queries`."""
        postings = Lookup.of_keys(query_terms, ["term"]).join(self.rows, how="semi")
        idf_ratio = (2 * self.n_docs + 2) / (2 * F.sum("n_holders") + 1)
        weights = postings.groupBy("term").agg(
            floor(1000 * ln(idf_ratio)).alias("weight")
        )
        batch = pmod(xxhash64("query"), lit(n_batches)).cast("int").alias("batch")
        batch_terms = query_terms.groupBy("term", batch).agg(
            collect_list("query").alias("queries")
        )
        batch_terms = Lookup.store(batch_terms.join(weights, "term"), ["term", "batch"])

        all_batch_ids = explode(sequence(lit(0), lit(n_batches - 1)))
        replicated_postings = postings.withColumn("batch", all_batch_ids)
        matched_postings = batch_terms.join(
            replicated_postings, "weight", "queries", how="inner"
        )
        doc_metadata = self.rows.where("term IS NULL").withColumn(
            "batch", all_batch_ids
        )
        return matched_postings.unionByName(doc_metadata, allowMissingColumns=True)


def build_lexical_index(
    docs: DataFrame,
    *,
    k1: float = 1.2,
    b: float = 0.75,
    shard_bytes: int = SHARD_BYTES,
    key: str = "doc_id",
    text: str = "text",
) -> LexicalIndex:
    """Build an inverted index of all terms. `k1` is rounded to tenths and `b` to hundredths.

    A term is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    Texts that are null, empty or have no terms do not count as documents. Every other row does,
    including duplicates and rows with a null id. Long texts are not truncated. Empty input produces
    an empty index. Other columns are ignored, and `shard_bytes` affects only performance.
    """
    if k1 < 0 or not 0 <= b <= 1:
        raise ValueError("k1 must not be negative, and b must lie between 0 and 1")
    texts = docs.select(
        col(key).cast("bigint").alias("id"), sanitize_text(text).alias("text")
    )
    lengths = apply_kernel(
        _count_terms, col("text"), "BIGINT", CACHED_SLICE_SIZE
    ).alias("n")
    n_docs, n_terms = (
        texts.select(lengths).selectExpr("count_if(n > 0)", "sum(n)").collect()[0]
    )
    k1_scaled = round(10 * k1)
    b_scaled = round(100 * b)

    def compute_length_norm(length: int) -> int:
        return k1_scaled * (
            100 - b_scaled + b_scaled * length * n_docs // max(n_terms, 1)
        )

    def index_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        shard_texts = shard["text"].combine_chunks()
        terms = pa.concat_arrays(
            [
                terms_of(shard_texts[span])
                for span in slice_by_size(shard_texts, CACHED_SLICE_SIZE)
            ]
        )
        length_norms = np.array(
            [compute_length_norm(n) for n in terms.value_lengths().to_pylist()],
            np.int64,
        )
        ids = pa.ListArray.from_arrays([0, len(shard)], shard["id"].combine_chunks())
        parts = build_posting_lists(terms, length_norms), pa.table(
            {"ids": ids, "dampings": [length_norms]}
        )
        rows = pa.concat_tables(parts, promote_options="default")
        return rows.append_column("shard", pa.repeat(shard["row"][0], len(rows)))

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_size(batches, "text", shard_bytes):
            yield from index_shard(shard).to_batches(LIST_BATCH_SIZE)
            release_memory()

    numbered = texts.withColumn("row", monotonically_increasing_id())
    return LexicalIndex(
        materialise(numbered.mapInArrow(index_partition, INDEX_SCHEMA)), n_docs
    )


def terms_of(batch: pa.Array) -> pa.ListArray:
    """Tokenize each text into an ordered list of terms."""
    texts = TextArray.of(batch).lowered()
    spans = texts.terms()
    return RaggedArray(texts.cut(spans.starts, spans.ends), spans.bounds).to_arrow()


def _count_terms(batch: pa.Array) -> pa.Array:
    return pa.array(np.diff(TextArray.of(batch).terms().bounds))


def _search_shard(rows: pa.Table, k: int) -> pa.Table:
    """Return the top `k` documents in one shard for each query in a batch."""
    doc_metadata = rows.filter(rows["term"].is_null())
    postings = rows.filter(rows["term"].is_valid())
    if not len(postings):
        return pa.table({})
    reader = PostingReader(postings, RaggedArray.of(doc_metadata["dampings"]).values)
    query_ids = RaggedArray.of(postings["queries"])
    weights = postings["weight"].to_numpy()
    order = np.argsort(query_ids.values, kind="stable")
    query_starts = np.flatnonzero(run_start_mask(query_ids.values[order]))
    lists_by_query = np.split(query_ids.owners[order], query_starts[1:])
    docs, scores = zip(
        *(
            find_top_k_documents(reader, list_ids, weights[list_ids], k)
            for list_ids in lists_by_query
        )
    )
    return pa.table(
        {
            "query": np.repeat(
                query_ids.values[order[query_starts]], list(map(len, docs))
            ),
            "id": doc_metadata["ids"][0].values.take(np.concatenate(docs)),
            "score": np.concatenate(scores),
        }
    )
