"""Queries that run each operator on a full table in a corpus directory, hashing large outputs.

Classifiers are trained on all but one fold of the documents. That fold is flagged as `held_out`, so
accuracy can be computed from the result. Each `<NAME>_SQL` constant is an unoptimised DuckDB
reference implementation of the query with the same name.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, sha2, size

from halfstar.llm import bpe, warc
from halfstar.llm.collocations import find_collocations
from halfstar.llm.corpus import read_corpus
from halfstar.llm.embeddings import find_near_duplicates
from halfstar.llm.jaccard import cluster_similar_texts
from halfstar.llm.language import fit_language_model, identify_language
from halfstar.llm.lexical import build_lexical_index
from halfstar.llm.packing import pack_documents
from halfstar.llm.pii import find_pii, fit_pii_model, format_spans
from halfstar.llm.pii_examples import generate_synthetic_examples
from halfstar.llm.pii_patterns import STRICT_PATTERNS
from halfstar.llm.pivots import build_pivot_index
from halfstar.llm.quality_classifier import fit_quality_classifier, score_quality
from halfstar.llm.quality_rules import (
    RESULT_TYPES,
    apply_quality_rules,
    fit_quality_trees,
)
from halfstar.llm.toxicity import fit_toxicity_model, score_toxicity
from halfstar.storage.scratch import materialise, new_scratch_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1

_LOWERCASE_TEXT_SQL = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with hashes of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.from_ranks(bpe.vocabulary_path(RANKS_FILE))
    return bpe.encode(read_corpus(spark, sf_dir), vocabulary).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(bpe.ids_as_bytes("ids"), 256).alias("ids_sha256"),
        sha2(bpe.decode_column("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each chunk."""
    vocabulary = bpe.Vocabulary.from_json(bpe.vocabulary_path(TOKENIZER_FILE))
    chunks = pack_documents(read_corpus(spark, sf_dir), vocabulary, END_OF_DOCUMENT)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "relevance",
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all PII spans per document, with counts and a hash of the strict matches."""
    with_pii = find_pii(
        read_corpus(spark, sf_dir), fit_pii_model(generate_synthetic_examples(spark))
    )
    strict_spans = F.filter("spans", lambda span: span.strict)

    def count_matches(kind: str) -> Column:
        return size(F.filter(strict_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    return with_pii.select(
        "doc_id",
        *(
            count_matches(pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in STRICT_PATTERNS
        ),
        sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive and deduplicate pages, then read back their WARC records with revisits resolved."""
    raw_path = new_scratch_path(spark, "captured")
    deduplicated_path = new_scratch_path(spark, "archives")
    warc.write_archives(read_corpus(spark, sf_dir, "pages"), raw_path)
    warc.deduplicate_archives(spark, raw_path, deduplicated_path)
    records = materialise(warc.read_archives(spark, deduplicated_path, payloads=False))
    return warc.resolve_revisits(records).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of each document."""
    docs = read_corpus(spark, sf_dir).withColumn("held_out", _in_fold(2, of=4))
    predictions = identify_language(
        docs, fit_language_model(docs.where("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's links and connected component at a cosine threshold of 0.95."""
    return find_near_duplicates(
        read_corpus(spark, sf_dir, "embeddings"), threshold=0.95
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the probability that each document is toxic."""
    docs = read_corpus(spark, sf_dir)
    model = fit_toxicity_model(docs, _read_training_labels(spark, sf_dir))
    return _select_predictions(score_toxicity(docs, model), threshold=0.5)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the probability that each document is high quality, using the rule ensemble."""
    docs = read_corpus(spark, sf_dir)
    model = fit_quality_classifier(docs, _read_training_labels(spark, sf_dir))
    return _select_predictions(score_quality(docs, model), threshold=0.3)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's count statistics and whether it passes the quality filter."""
    docs = read_corpus(spark, sf_dir)
    forest = fit_quality_trees(docs, _read_training_labels(spark, sf_dir))
    return apply_quality_rules(docs, forest).select(
        "doc_id", *RESULT_TYPES, _is_held_out()
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's connected component at 0.85 Jaccard similarity on 4-word shingles."""
    return cluster_similar_texts(read_corpus(spark, sf_dir), threshold=0.85, width=4)


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of 2-4 words that occur at least 30 times."""
    return find_collocations(
        read_corpus(spark, sf_dir), top=2000, min_count=30, max_words=4
    )


PHRASE_COLLOCATIONS_SQL = rf"""
    WITH clauses AS (
        SELECT lang, regexp_extract_all(clause, '[^ \t]+') AS words
        FROM (SELECT coalesce(lang, 'und') AS lang,
                     unnest(regexp_split_to_array({_LOWERCASE_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')) AS clause
              FROM documents)),
    counts AS (
        SELECT lang, words[first:first + width - 1] AS words, count(*) AS a
        FROM (SELECT *, unnest(range(1, len(words) + 1)) AS first FROM clauses),
             range(1, 5) AS widths(width)
        WHERE first + width - 1 <= len(words) GROUP BY ALL HAVING a >= 30),
    absorbers AS (
        SELECT lang, words[first:last] AS words, a AS n_longer
        FROM counts, range(1, 5) AS firsts(first), range(1, 5) AS lasts(last)
        WHERE last <= len(words) AND last - first + 1 BETWEEN 2 AND len(words) - 1),
    cuts AS (
        SELECT DISTINCT ON (whole.lang, whole.words)
               whole.lang, array_to_string(whole.words, ' ') AS phrase, whole.a,
               head.a AS l, tail.a AS r, (2000000::HUGEINT * whole.a // (l + r))::BIGINT AS score
        FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts) AS whole
            JOIN counts AS head ON head.lang = whole.lang AND head.words = whole.words[:k]
            JOIN counts AS tail ON tail.lang = whole.lang AND tail.words = whole.words[k + 1:]
            ANTI JOIN absorbers ON absorbers.lang = whole.lang AND absorbers.words = whole.words
                AND 100 * n_longer >= 80 * whole.a
        ORDER BY score, k),
    totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM clauses GROUP BY lang)
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
           phrase, a, l, r, n, score
    FROM cuts JOIN totals USING (lang) QUALIFY rank <= 2000"""


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 50 documents per benchmark item, ranked by BM25 with k1 = 2 and b = 0.5."""
    index = build_lexical_index(read_corpus(spark, sf_dir), k1=2.0, b=0.5)
    return index.search(read_corpus(spark, sf_dir, "benchmark"), 50, key="item_id")


_TERMS_SQL = rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')"

BENCHMARK_MATCHES_SQL = f"""
    WITH texts AS MATERIALIZED (
        SELECT row_number() OVER () AS doc, doc_id, {_TERMS_SQL} AS terms FROM documents
        WHERE len(terms) > 0),
    sizes AS (SELECT count(*) AS n_docs, sum(len(terms)) AS n_terms FROM texts),
    postings AS (
        SELECT doc, doc_id, n, term, count(*) AS tf
        FROM (SELECT doc, doc_id, len(terms) AS n, unnest(terms) AS term FROM texts) GROUP BY ALL),
    weights AS (
        SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
        FROM postings, sizes GROUP BY term, n_docs),
    asked AS (SELECT DISTINCT item_id, unnest({_TERMS_SQL}) AS term FROM benchmark),
    scores AS (
        SELECT item_id, doc_id,
               sum(w * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * n * n_docs // n_terms))))
                   ::BIGINT AS score
        FROM asked JOIN weights USING (term) JOIN postings USING (term), sizes
        GROUP BY item_id, doc, doc_id HAVING score > 0)
    SELECT item_id,
           row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
           doc_id, score
    FROM scores QUALIFY rank <= 50"""


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 5 neighbours by inner product for each vector whose id is divisible by 50."""
    vectors = read_corpus(spark, sf_dir, "embeddings")
    return build_pivot_index(vectors, scale=256).search(
        vectors.where("vec_id % 50 = 0"), 5
    )


NEAREST_EMBEDDINGS_SQL = """
    WITH points AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scores AS (
        SELECT query.vec_id AS query_id, points.vec_id,
               list_dot_product(query.vector, points.vector)::BIGINT AS score
        FROM points AS query JOIN points ON query.vec_id != points.vec_id
        WHERE query.vec_id % 50 = 0)
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
           vec_id, score
    FROM scores QUALIFY rank <= 5"""


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold


def _is_held_out() -> Column:
    return _in_fold(0, of=5).alias("held_out")


def _read_training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_corpus(spark, sf_dir, "labels").where(~_is_held_out())


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out(), "score", predicted)
