"""Find collocations: phrases whose parts rarely occur separately.

Phrases are counted over the deduplicated dictionary from `chunks`, weighted by chunk frequency, so
duplicates and boilerplate add no work. Counting runs one length at a time with Apriori pruning: an
n-gram can only be frequent if both of its (n-1)-grams are, so most others are dropped before the
shuffle. Counts are keyed by phrase text rather than by hash, so they are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, desc, expr, lit, struct

from halfstar.llm.batches import (
    CACHED_SLICE_SIZE,
    apply_kernel,
    release_memory,
    slice_by_size,
    sanitize_text,
)
from halfstar.llm.chunks import ChunkWords, build_chunk_dictionary
from halfstar.llm.language import UNDETERMINED
from halfstar.operators.lookup import Lookup
from halfstar.operators.ordering import top_per_group
from halfstar.session import SHUFFLE_CLEANUP_SETTINGS, temporary_settings
from halfstar.storage.scratch import materialise

PHRASE_KEYS = ("lang", "phrase")
SCORE_SCALE = 1_000_000

# The Bloom filter grows with the number of frequent phrases, up to 32 MiB. Beyond that, only the
# false positive rate increases.
BITS_PER_PHRASE, MAX_FILTER_BITS = 64, 2**28


@dataclass(frozen=True)
class PhraseCounts:
    """Frequent `phrases` as `(lang, phrase, n)` and per-language word `totals` as `(lang, n)`."""

    phrases: DataFrame
    totals: DataFrame


def count_phrases(
    docs: DataFrame,
    *,
    min_count: int = 30,
    max_words: int = 4,
    chunk_words: int = 32,
    lang: str = "lang",
    text: str = "text",
) -> PhraseCounts:
    """Count phrases of 1 to `max_words` words that occur at least `min_count` times in a language.

    ASCII letters are lowercased, and words are split on spaces and tabs. Phrases never span a line
    break or any of `.,;:!?`. Occurrences may overlap. `chunk_words` only affects performance.

    A null language becomes `und`, and null or empty texts contribute no words. Long texts are not
    truncated, and duplicate rows are each counted. Empty input gives empty output. Other columns
    are ignored.
    """
    if max_words < 2:
        raise ValueError("max_words must be at least 2")
    lang_col = coalesce(col(lang).cast("string"), lit(UNDETERMINED))
    texts = docs.select(lang_col, sanitize_text(text)).toDF("lang", "text")
    with temporary_settings(docs.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        chunks = materialise(build_chunk_dictionary(texts, max_words - 1, chunk_words))
        levels: list[Lookup] = []
        for n_words in range(1, max_words + 1):
            subphrase_filter = (
                _PhraseFilter.of(levels[-1], n_words - 1) if levels else None
            )
            frequent_ngrams = _count_ngrams(chunks, n_words, subphrase_filter).where(
                col("n") >= min_count
            )
            levels.append(Lookup.store(frequent_ngrams, PHRASE_KEYS))
    totals = chunks.groupBy("lang").agg(expr("sum(n_own * frequency) AS n"))
    return PhraseCounts(
        reduce(DataFrame.union, (level.rows for level in levels)), totals
    )


def find_collocations(
    docs: DataFrame, *, top: int = 2000, absorbed_percent: int = 80, **options
) -> DataFrame:
    """Return the `top` collocations per language as `(lang, rank, phrase, a, l, r, n, score)`.

    Candidates are the multi-word phrases from `count_phrases`; see it for `options` and edge
    cases. `a` is the phrase count and `n` the total word count. For a two-way split, `l` and `r`
    are the counts of the left and right parts, and `score` is their Dice coefficient in millionths,
    rounded down. The lowest-scoring split is used, taking the earliest on a tie. A candidate is
    dropped if a longer one contains it and has at least `absorbed_percent` percent of its count.
    Ranking ties are broken by descending phrase count, then by byte order.
    """
    counts = count_phrases(docs, **options)
    candidates = counts.phrases.selectExpr(
        *PHRASE_KEYS, "n AS a", "split(phrase, ' ') AS words"
    )
    candidates = candidates.where("size(words) > 1")
    not_subsumed = f"coalesce(100 * {_overflow_safe_sql('n_longer')} < {absorbed_percent} * {_overflow_safe_sql('a')}, true)"
    standalone = candidates.join(
        _max_superphrase_counts(candidates), list(PHRASE_KEYS), "left"
    ).where(not_subsumed)
    scored = _find_weakest_splits(
        standalone, Lookup.measure(counts.phrases, PHRASE_KEYS).shuffled()
    )
    top_phrases = top_per_group(
        scored, ["lang"], [desc("score"), desc("a"), "phrase"], top
    )
    return top_phrases.join(counts.totals, "lang").select(
        "lang", col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score"
    )


@dataclass(frozen=True)
class _PhraseFilter:
    """A single-hash Bloom filter of phrases. It allows false positives but no false negatives."""

    bits: np.ndarray

    @classmethod
    def of(cls, phrases: Lookup, n_words: int) -> _PhraseFilter:
        n_bits = min(
            MAX_FILTER_BITS, 2 ** (BITS_PER_PHRASE * phrases.n_keys + 63).bit_length()
        )

        def get_bit_positions(batch: pa.Array) -> pa.Array:
            words = ChunkWords.of(batch)
            return pa.array(
                words.hashes(n_words)[words.spans.bounds[:-1]] % n_bits, pa.int64()
            )

        nonzero_blocks = (
            phrases.rows.select(
                apply_kernel(get_bit_positions, col("phrase"), "BIGINT").alias("place")
            )
            .groupBy(expr("place DIV 64 AS cell"))
            .agg(expr("bit_or(shiftleft(1L, int(place % 64))) AS bits"))
            .toArrow()
        )
        bitmap = np.zeros(n_bits // 64, "<i8")
        bitmap[nonzero_blocks["cell"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
        return cls(bitmap.view(np.uint8))

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        bit_positions = hashes.view(np.int64) & (8 * len(self.bits) - 1)
        return (self.bits[bit_positions >> 3] >> (bit_positions & 7)) & 1 == 1


def _count_ngrams(
    chunks: DataFrame, n_words: int, subphrase_filter: _PhraseFilter | None
) -> DataFrame:
    """Return `(lang, phrase, n)` counts of n-grams whose two (n-1)-grams pass the filter."""

    def extract_ngrams(sub_batch: pa.RecordBatch) -> pa.Table:
        words = ChunkWords.of(sub_batch["chunk"])
        chunk_indices, starts = words.own_phrases(
            sub_batch["n_own"].to_numpy(), n_words
        )
        if subphrase_filter is not None:
            passes_filter = subphrase_filter.admits(words.hashes(n_words - 1))
            is_candidate = passes_filter[starts] & passes_filter[starts + 1]
            chunk_indices = chunk_indices[is_candidate]
            starts = starts[is_candidate]
        occurrences = pa.table(
            sub_batch.select(["lang", "frequency"]).take(chunk_indices)
        )
        return occurrences.append_column("phrase", words.spelled(starts, n_words))

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sub_batches = (
                batch[row_slice]
                for row_slice in slice_by_size(batch["chunk"], CACHED_SLICE_SIZE)
            )
            grouped = pa.concat_tables(map(extract_ngrams, sub_batches)).group_by(
                PHRASE_KEYS, use_threads=False
            )
            sums = grouped.aggregate([("frequency", "sum")])
            yield from sums.rename_columns([*PHRASE_KEYS, "n"]).to_batches()
        release_memory()

    # Batches are pre-aggregated, so repartition first to skip Spark's map-side partial aggregation.
    partial_sums = chunks.mapInArrow(
        aggregate_batches, "lang STRING, phrase STRING, n BIGINT"
    )
    return (
        partial_sums.repartition(*PHRASE_KEYS)
        .groupBy(*PHRASE_KEYS)
        .agg(F.sum("n").alias("n"))
    )


def _max_superphrase_counts(candidates: DataFrame) -> DataFrame:
    """Return `(lang, phrase, n_longer)`: the top count among longer candidates containing it."""
    return (
        candidates.where("size(words) > 2")
        .withColumn("width", expr("explode(sequence(2, size(words) - 1))"))
        .withColumn("first", expr("explode(sequence(1, size(words) - width + 1))"))
        .groupBy("lang", expr("array_join(slice(words, first, width), ' ') AS phrase"))
        .agg(F.max("a").alias("n_longer"))
    )


def _find_weakest_splits(candidates: DataFrame, counts: Lookup) -> DataFrame:
    """Return each candidate's lowest-scoring split as `(lang, phrase, a, score, l, r)`.

    Common words appear in many splits and skew the join, so their counts are used for salting.
    """
    splits = candidates.withColumnRenamed("phrase", "whole")
    splits = splits.withColumn("k", expr("explode(sequence(1, size(words) - 1))"))
    for side, slice_sql in {
        "l": "slice(words, 1, k)",
        "r": "slice(words, k + 1, size(words))",
    }.items():
        keyed = splits.withColumn("phrase", array_join(expr(slice_sql), " "))
        splits = counts.join(keyed, col("n").alias(side), how="inner")
    score = expr(
        f"{2 * SCORE_SCALE} * {_overflow_safe_sql('a')} DIV ({_overflow_safe_sql('l')} + r)"
    ).alias("score")
    return (
        splits.groupBy("lang", col("whole").alias("phrase"), "a")
        .agg(F.min(struct(score, "k", "l", "r")).alias("cut"))
        .select(*PHRASE_KEYS, "a", "cut.score", "cut.l", "cut.r")
    )


def _overflow_safe_sql(count_col: str) -> str:
    """Return SQL that casts a count to decimal so that multiplying it cannot overflow."""
    return f"CAST({count_col} AS DECIMAL(20, 0))"
