"""Language identification with a byte-level recurrent network.

The bidirectional network processes the full text and classifies every byte. The probabilities are
averaged over all bytes, so the result for a bilingual text reflects the proportion of each language.

Texts are split into fixed-width windows that are processed in parallel, so short and very long
texts can share a batch. Hidden states propagate across window boundaries: they are first estimated
from the bytes next to each boundary, and each window is then recomputed until its initial states
match the final states of its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, when, xxhash64

from halfstar.llm.arrays import RaggedArray, TextArray, lengths_to_bounds, concat_ranges
from halfstar.llm.batches import (
    apply_kernel,
    to_struct_array,
    sanitize_text,
    with_struct_fields,
)
from halfstar.llm.gru import PAD, GruNetwork, train
from halfstar.llm.sampling import MAX_TRAINING_ROWS, collect_sample, ticket

UNDETERMINED = "und"
WINDOW_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LanguageSettings:
    """Training and inference settings. `window`, `reading_window` and `warm_up` are in bytes.

    `n_units` is the hidden size per direction; increase it when there are many languages. Training
    backpropagates through `window` bytes. Inference uses windows of `reading_window` bytes, whose
    boundary states are estimated from `warm_up` bytes and must converge to within `tolerance`. With
    a tolerance of 0, those two lengths affect only speed.
    """

    n_units: int = 8
    window: int = 64
    n_steps: int = 250
    windows_per_step: int = 48
    rate: float = 0.04
    seed: int = 1
    reading_window: int = 512
    warm_up: int = 96
    tolerance: float = 0.05


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: GruNetwork
    settings: LanguageSettings

    def chances(self, texts: TextArray) -> np.ndarray:
        """Return each text's language probabilities, averaged over its bytes; zeros if empty."""
        width = self.settings.reading_window
        network = self.network
        n_windows = -(-texts.lengths // width)
        text_indices = np.repeat(np.arange(len(texts)), n_windows)
        offsets = width * concat_ranges(0, n_windows)
        initial_states, final_states = np.zeros(
            (2, 2, len(text_indices), self.settings.n_units), network.inputs.dtype
        )
        window_sums = np.zeros((len(text_indices), len(self.languages)))
        stale = np.arange(len(text_indices))

        def iter_batches(
            window_indices: np.ndarray,
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for start in range(0, len(window_indices), WINDOW_BATCH_SIZE):
                indices = window_indices[start : start + WINDOW_BATCH_SIZE]
                yield indices, _extract_windows(
                    texts, text_indices[indices], offsets[indices], width
                )

        for indices, windows in iter_batches(stale):
            final_states[:, indices] = network.leaving(
                windows, min(width, self.settings.warm_up)
            )
        expected_states = _carry_over_states(final_states, offsets)
        while len(stale):
            for indices, windows in iter_batches(stale):
                probs, final_states[:, indices] = network.read(
                    windows, expected_states[:, indices]
                )
                window_sums[indices], initial_states[:, indices] = (
                    probs.sum(axis=0, dtype=float).T,
                    expected_states[:, indices],
                )
            expected_states = _carry_over_states(final_states, offsets)
            stale = np.flatnonzero(
                abs(expected_states - initial_states).max(axis=(0, 2))
                > self.settings.tolerance
            )

        totals = np.zeros((len(texts), len(self.languages)))
        np.add.at(totals, text_indices, window_sums)
        return np.minimum(totals / np.maximum(texts.lengths, 1)[:, None], 1)


def fit_language_model(
    docs: DataFrame,
    *,
    settings: LanguageSettings = LanguageSettings(),
    max_rows: int = MAX_TRAINING_ROWS,
    lang: str = "lang",
    text: str = "text",
) -> LanguageModel:
    """Train on at most `max_rows` documents, sampled evenly across languages.

    Each step samples new windows at random offsets in the full texts. Rows with a null language or
    no letters are ignored, and duplicate rows count once. A model trained on no rows predicts
    `und`. The number of languages must not exceed `max_rows`.
    """
    texts = docs.select(col(lang), sanitize_text(text)).toDF("lang", "text")
    sampled_docs = _sample_balanced(texts.where("lang IS NOT NULL"), max_rows)
    sample = collect_sample(
        sampled_docs.selectExpr("lang", "row", "octet_length(text) AS size"), max_rows
    )
    sample = sample.sort_by("lang")
    languages, counts = np.unique(sample["lang"].to_pylist(), return_counts=True)
    rng = np.random.default_rng(settings.seed)
    network = GruNetwork.start(settings.n_units, len(languages), rng)
    if len(languages) > 1:
        labels = rng.integers(
            len(languages), size=(settings.n_steps, settings.windows_per_step)
        )
        rows = sample.take(
            (lengths_to_bounds(counts)[labels] + rng.integers(counts[labels])).ravel()
        )
        offsets = rng.integers(rows["size"].to_numpy())
        windows = _fetch_windows(sampled_docs, rows["row"], offsets, settings.window)
        train(
            network, list(zip(np.hsplit(windows, len(labels)), labels)), settings.rate
        )
    return LanguageModel(tuple(languages.tolist()), network, settings)


def identify_language(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add the predicted language `lang_pred`, its `score` from 0 to 1, and `chances`.

    `chances` holds the probability of each of `model.languages`. No shuffle is required.

    Texts that are null, empty or have no letters get `und` with score 0. Long texts are not
    truncated. Ties go to the language that sorts first. Duplicate rows are preserved, and empty
    input returns no rows. Existing columns with these three names are replaced; all others pass
    through.
    """
    language_codes = pa.array([UNDETERMINED, *model.languages])

    def predict_batch(batch: pa.Array) -> pa.Array:
        probs = model.chances(TextArray.of(batch))
        probs_with_und = np.pad(probs, [(0, 0), (1, 0)])
        prob_lists = RaggedArray(
            probs.ravel(), np.arange(len(batch) + 1) * len(model.languages)
        )
        best = {
            "lang_pred": language_codes.take(probs_with_und.argmax(axis=1)),
            "score": probs_with_und.max(axis=1),
        }
        return to_struct_array(best | {"chances": prob_lists.to_arrow()})

    valid_text = when(
        _has_letter(text) & lit(bool(model.languages)), sanitize_text(text)
    )
    schema = "lang_pred STRING, score DOUBLE, chances ARRAY<DOUBLE>"
    predictions = apply_kernel(predict_batch, valid_text, schema)
    return with_struct_fields(docs, predictions, ["lang_pred", "score", "chances"])


def _has_letter(text_col: str) -> Column:
    return col(text_col).rlike(r"\p{L}")


def _sample_balanced(docs: DataFrame, max_rows: int) -> DataFrame:
    """Sample about `max_rows` documents evenly across languages, adding a text hash as `row`."""
    counts = docs.groupBy("lang").count().limit(max_rows + 1).toArrow()
    if len(counts) > max_rows:
        raise ValueError("max_rows leaves no room for one document of each language")
    quota = max_rows / max(1, len(counts))
    return (
        docs.join(broadcast(docs.sparkSession.createDataFrame(counts)), "lang")
        .where((ticket("text") * col("count") < quota) & _has_letter("text"))
        .withColumn("row", xxhash64("text"))
    )


def _fetch_windows(
    docs: DataFrame, text_hashes: pa.Array, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Like `_extract_windows`, but slice on the executors to avoid collecting full texts."""
    requests = pa.table(
        {"number": np.arange(len(text_hashes)), "row": text_hashes, "offset": offsets}
    )
    windows = (
        docs.join(broadcast(docs.sparkSession.createDataFrame(requests)), "row")
        .groupBy("number")
        .agg(expr(f"min(substring(binary(text), offset + 1, {width})) AS bytes"))
    )
    slices = TextArray.of(windows.toArrow().sort_by("number")["bytes"].combine_chunks())
    return _extract_windows(
        slices, np.arange(len(slices)), np.zeros_like(offsets), width
    )


def _carry_over_states(final_states: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Derive each window's initial hidden states from the final states of its neighbours."""
    initial_states = np.zeros_like(final_states)
    non_first = np.flatnonzero(offsets)
    initial_states[0, non_first], initial_states[1, non_first - 1] = (
        final_states[0, non_first - 1],
        final_states[1, non_first],
    )
    return initial_states


def _extract_windows(
    texts: TextArray, text_indices: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Extract `width` bytes at each offset in the indexed texts, one padded column per window."""
    positions = texts.bounds[text_indices] + offsets + np.arange(width)[:, None]
    return np.where(
        positions < texts.bounds[text_indices + 1],
        texts.values.take(positions, mode="clip"),
        np.intp(PAD),
    )
