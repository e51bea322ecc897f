"""Toxicity scoring that is robust to obfuscated spelling.

Texts are first restored by `deobfuscation`, then scored by a sparse logistic regression over cues:
words and word prefixes that are much more frequent in documents labelled toxic than in the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, log

from halfstar.llm.arrays import RaggedArray, ByteSpans, TextArray, lengths_to_bounds
from halfstar.llm.batches import apply_kernel, slice_by_size, sanitize_text
from halfstar.llm.deobfuscation import (
    CharacterModel,
    DecodingSettings,
    fit_character_model,
    restore_batch,
    restore_text,
)
from halfstar.llm.lasso import fit_lasso
from halfstar.llm.sampling import (
    MAX_TRAINING_ROWS,
    collect_sample,
    sample_labelled_documents,
)
from halfstar.llm.trees import sigmoid
from halfstar.storage.scratch import materialise

STEM_BYTES = (3, 4, 5, 6, 7, 8)

# Minimum ratio of a cue's frequency in toxic documents to its frequency in non-toxic ones.
MIN_LIFT = 4

# Each cue has three binary feature levels: present, dense enough, and both dense and repeated.
N_LEVELS = 3
WORDS_PER_DENSE_CUE = 500


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. `cues` holds term hashes, `weights` one weight per cue and level."""

    characters: CharacterModel
    cues: np.ndarray
    intercept: float
    weights: np.ndarray
    decoding: DecodingSettings = DecodingSettings()

    def score(self, batch: pa.Array) -> pa.Array:
        features = extract_cue_features(
            restore_batch(batch, self.characters, self.decoding), self.cues
        )
        weight_sums = np.bincount(
            features.owners, self.weights[features.values], len(features)
        )
        return pa.array(sigmoid(self.intercept + weight_sums))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    decoding: DecodingSettings = DecodingSettings(),
    max_cues: int = 1000,
    penalty: float = 0.005,
    max_rows: int = MAX_TRAINING_ROWS,
    label: str = "toxic",
    key: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Fit the character model on all documents and the cues on up to `max_rows` labelled ones.

    Null labels are ignored and labelled rows are deduplicated. Unless both classes are present,
    every text gets the same score.
    """
    character_model = fit_character_model(docs, text=text)
    sample_df = sample_labelled_documents(
        docs, labels, label, max_rows, key, text
    ).distinct()
    sample_df = materialise(
        restore_text(sample_df, character_model, decoding=decoding).drop("text")
    )
    cues = _select_cue_terms(sample_df, max_cues)

    features = apply_kernel(
        lambda batch: extract_cue_features(batch, cues).to_arrow(),
        col("restored"),
        "ARRAY<BIGINT>",
    )
    table = collect_sample(
        sample_df.select("id", "label", features.alias("found")), max_rows
    )
    features = RaggedArray.of(table["found"])
    n_weights = N_LEVELS * len(cues)
    row_indices = features.owners[np.argsort(features.values, kind="stable")]
    rows_by_feature = np.split(
        row_indices, np.cumsum(np.bincount(features.values, minlength=n_weights))
    )[:-1]
    coefficients = fit_lasso(
        rows_by_feature, table["label"].to_numpy(), penalty * len(table) ** 0.5
    )
    return ToxicityModel(character_model, cues, *coefficients, decoding)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text: str = "text"
) -> DataFrame:
    """Add a `score` column with the probability that the text is toxic. Does not shuffle.

    Null and empty texts score the same as any text without cues. Long texts are not truncated.
    Rows are scored independently, so identical texts get the same score, duplicates are preserved
    and empty input yields empty output. An existing `score` column is overwritten; all other
    columns pass through unchanged, including nulls.
    """
    return docs.withColumn(
        "score", apply_kernel(model.score, sanitize_text(text), "DOUBLE")
    )


def extract_cue_features(restored: pa.Array, cues: np.ndarray) -> RaggedArray:
    """Return each text's active feature indices, encoded as `N_LEVELS * cue_index + level`."""
    words, terms = _hash_terms(restored)
    cue_lookup = pc.index_in(terms.ravel(), pa.array(cues)).fill_null(-1)
    cue_lookup = cue_lookup.to_numpy().reshape(terms.shape)
    matched_words = words.where((cue_lookup >= 0).any(axis=1)[words.values])
    matched_cues = cue_lookup[matched_words.values]
    pair_keys, counts = np.unique(
        (matched_words.owners[:, None] << 32 | matched_cues)[matched_cues >= 0],
        return_counts=True,
    )
    row_indices, cue_indices = np.divmod(pair_keys, 2**32)
    is_dense = counts * WORDS_PER_DENSE_CUE >= words.lengths[row_indices]
    pair_indices, levels = np.nonzero(
        np.column_stack([counts > 0, is_dense, is_dense & (counts > 1)])
    )
    lengths = np.bincount(row_indices[pair_indices], minlength=len(words))
    return RaggedArray(
        N_LEVELS * cue_indices[pair_indices] + levels, lengths_to_bounds(lengths)
    )


def _hash_terms(restored: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's word ids and a matrix of word and prefix hashes indexed by word id."""
    texts = TextArray.of(restored)
    spans = texts.runs((texts.values - ord("a") < 26) | (texts.values > 127))
    encoded = pa.array(texts.hashes(spans).values).dictionary_encode()
    word_hashes = encoded.dictionary.to_numpy()
    word_ids = encoded.indices.to_numpy()
    span_by_word = np.empty(len(word_hashes), np.intp)
    span_by_word[word_ids] = np.arange(len(word_ids))
    starts = spans.starts[span_by_word]
    ends = spans.ends[span_by_word]
    terms = [~word_hashes]
    for prefix_len in STEM_BYTES:
        prefix_hashes = texts.hashes(
            ByteSpans(
                starts,
                np.minimum(ends, starts + prefix_len),
                np.array([0, len(word_hashes)]),
            )
        )
        terms.append(np.where(ends - starts > prefix_len, prefix_hashes.values, 0))
    return RaggedArray(word_ids, spans.bounds), np.column_stack(terms).view(np.int64)


def _select_cue_terms(sample_df: DataFrame, max_cues: int) -> np.ndarray:
    """Select the terms most predictive of toxicity, ranked by log-likelihood ratio."""

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in slice_by_size(batch["restored"])
        ):
            words, terms = _hash_terms(chunk["restored"])
            words = words.distinct()
            doc_terms = RaggedArray(
                terms[words.values].ravel(), words.bounds * terms.shape[1]
            ).distinct()
            labels = np.repeat(chunk["label"].to_numpy(), doc_terms.lengths)
            grouped = pa.table({"term": doc_terms.values, "label": labels}).group_by(
                "term", False
            )
            partial_counts = grouped.aggregate([("label", "sum"), ("label", "count")])
            yield from partial_counts.rename_columns(
                ["term", "toxic", "n"]
            ).to_batches()

    n_rows, n_toxic = sample_df.agg(count("*"), F.sum("label")).collect()[0]
    if not n_rows or n_toxic in (0, n_rows):
        return np.empty(0, np.int64)
    toxic_rate = n_toxic / n_rows
    toxic_count = col("toxic")
    clean_count = col("n") - col("toxic")
    doc_count = col("n")
    clean_llr = coalesce(
        clean_count * log(clean_count / (doc_count * (1 - toxic_rate))), lit(0.0)
    )
    top_terms_df = (
        sample_df.select("label", "restored")
        .mapInArrow(count_document_frequencies, "term BIGINT, toxic BIGINT, n BIGINT")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
        .where((col("term") != 0) & (toxic_count > 1))
        .where(toxic_count * (1 - toxic_rate) >= MIN_LIFT * clean_count * toxic_rate)
        .orderBy(
            desc(toxic_count * log(toxic_count / (doc_count * toxic_rate)) + clean_llr),
            "term",
        )
        .limit(max_cues)
    )
    return np.array([row.term for row in top_terms_df.collect()], np.int64)
