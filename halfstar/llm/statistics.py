"""Surface-level text statistics (counts and ratios) shared by the two quality models.

Words are delimited by ASCII whitespace. The counts are:

- `n_words` and `word_chars`: words, and the code points they contain;
- `n_symbols`: characters in `#*$%&|<>`;
- `n_dup_lines`: non-blank lines that duplicate an earlier line;
- `n_repeat_words`: words covered by a repeated 5-gram, including its first occurrence.

Words, lines and n-grams are compared by 64-bit hash. Null or empty text yields all zeros.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from halfstar.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    TextArray,
    run_start_mask,
    hash_isin,
    find_duplicate_values,
    window_hashes,
)
from halfstar.llm.batches import (
    CACHED_SLICE_SIZE,
    apply_kernel,
    to_struct_array,
    sanitize_text,
)
from halfstar.llm.sampling import collect_sample

REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"
PUNCTUATION = b".,;:!?"
SENTENCE_ENDS = b".!?\"'"

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = (
    "log_words",
    "mean_word_length",
    "words_per_line",
    "symbol_share",
    "upper_share",
    "digit_share",
    "punctuation_share",
    "short_word_share",
    "distinct_word_share",
    "stutter_share",
    "repeat_share",
    "dup_line_share",
    "ended_line_share",
)
SCHEMA = ", ".join(
    [
        *(f"{name} BIGINT" for name in COUNT_COLUMNS),
        *(f"{name} DOUBLE" for name in FEATURES),
    ]
)


def text_statistics(text: str | Column) -> Column:
    """Return a struct column with all `COUNT_COLUMNS` and `FEATURES`."""
    return apply_kernel(
        lambda texts: to_struct_array(measure(texts)),
        sanitize_text(text),
        SCHEMA,
        CACHED_SLICE_SIZE,
    )


def collect_training_matrix(
    sample_df: DataFrame, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect features and labels for up to `max_rows` rows from `sample_labelled_documents`."""
    stats_df = sample_df.select(
        "id", "label", text_statistics("text").alias("statistics")
    )
    table = collect_sample(stats_df.select("id", "label", "statistics.*"), max_rows)
    return (
        np.column_stack([table[name] for name in FEATURES]),
        table["label"].to_numpy(),
    )


def measure(batch: pa.Array) -> dict[str, np.ndarray]:
    """Compute all `COUNT_COLUMNS` and `FEATURES` for a batch of texts."""
    texts = TextArray.of(batch)
    data, in_word = texts.values, ~texts.blanks()
    word_spans = texts.runs(in_word)
    line_spans = texts.runs(data != ord("\n"))
    words = texts.hashes(word_spans)
    all_lines = texts.hashes(line_spans)
    word_start_idx, word_end_idx = np.searchsorted(
        word_spans.starts, [line_spans.starts, line_spans.ends]
    )
    has_words = word_end_idx > word_start_idx
    lines = all_lines.where(has_words)
    last_bytes = data[word_spans.ends[word_end_idx[has_words] - 1] - 1]

    n_words, n_lines = words.lengths, lines.lengths
    word_chars = texts.count(in_word & (data & 0xC0 != 0x80))
    n_symbols = texts.count(_is_one_of(data, SYMBOLS))
    n_dup_lines = n_lines - lines.distinct().lengths
    n_repeat_words = words.count(_in_repeated_window(words))
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "log_words": np.log1p(n_words),
        "mean_word_length": _safe_ratio(word_chars, n_words),
        "words_per_line": _safe_ratio(n_words, n_lines),
        "symbol_share": _safe_ratio(n_symbols, word_chars),
        "upper_share": _safe_ratio(texts.count(data - ord("A") < 26), word_chars),
        "digit_share": _safe_ratio(texts.count(data - ord("0") < 10), word_chars),
        "punctuation_share": _safe_ratio(
            texts.count(_is_one_of(data, PUNCTUATION)), word_chars
        ),
        "short_word_share": _safe_ratio(
            words.count(word_spans.ends - word_spans.starts < 4), n_words
        ),
        "distinct_word_share": _safe_ratio(words.distinct().lengths, n_words),
        "stutter_share": _safe_ratio(
            words.count(~run_start_mask(_salt_hashes_by_text(words.values, words))),
            n_words,
        ),
        "repeat_share": _safe_ratio(n_repeat_words, n_words),
        "dup_line_share": _safe_ratio(n_dup_lines, n_lines),
        "ended_line_share": _safe_ratio(
            lines.count(_is_one_of(last_bytes, SENTENCE_ENDS)), n_lines
        ),
    }


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _is_one_of(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == byte for byte in byte_values])


def _salt_hashes_by_text(hashes: np.ndarray, words: RaggedArray) -> np.ndarray:
    """Salt hashes with their text's index so they only match within the same text."""
    return hashes + words.owners.view(np.uint64) * GOLDEN_RATIO_64


def _in_repeated_window(words: RaggedArray) -> np.ndarray:
    hashes, is_full = window_hashes(words, REPEAT_WINDOW)
    windows = _salt_hashes_by_text(hashes, words)[is_full]
    starts = np.flatnonzero(is_full)[hash_isin(windows, find_duplicate_values(windows))]
    is_covered = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return is_covered
