"""Normalize leetspeak, inserted spacing and repeated letters with a noisy channel model.

Each run of one character in a word has a few candidate readings, each with a channel cost for the
obfuscation it implies. The candidates form a lattice. Viterbi decoding finds the path that
minimizes channel cost plus character language model cost, so `1d10t` becomes `idiot` while `c1own`
becomes `clown`. Likely fragments of one word, such as `id iot`, share a lattice so that the decoder
can remove the space between them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from halfstar.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    TextArray,
    lengths_to_bounds,
    run_start_mask,
    concat_ranges,
)
from halfstar.llm.batches import apply_kernel, aggregate_slot_counts, sanitize_text
from halfstar.llm.viterbi import Arcs, Decoder

# Maps each digit or symbol to the letters it commonly replaces.
LEET = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
    "*": "aeiou",
}

# Channel costs in nats for a substitution, an inserted separator and a repeated letter.
LEET_COST = 3.0
SPACING_COST = 1.5
REPEAT_COST = 4.0

# Non-letter symbols have no language model cost, so they would always win in a word without
# letters. In such words, each symbol not decoded as a letter incurs this penalty in nats, and an
# extended substitution table applies.
SYMBOL_COST = 7.0
LETTERLESS_LEET = LEET | {"#": "h"}

# A space between single letters is an ordinary separator. Between longer fragments, removing it
# costs SPLIT_COST. It is marked with an uppercase sentinel, which cannot occur in lowercased text.
SPLIT_COST, SPLIT = 6.0, "S"

NGRAM_ORDER = 5
SYMBOL_BITS = 12
SLOT_BITS = 21
SMOOTHING = 5.0
BOUNDARY = 0

# Costs are quantized to multiples of this so that sums are exact in any order.
COST_STEP = 2.0**-16

MIN_SPACED_LETTERS = 3
GAP_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class DecodingSettings:
    """Decoder pruning settings. Infinite margins, as in `EXACT_DECODING`, give an exact search.

    Paths that cost `beam` nats more than the best path are pruned. Adjacent words share a lattice
    unless joining them is estimated, from the letters around the space, to cost over `split_margin`
    nats more than keeping them separate. `chunk_runs` only affects performance.
    """

    beam: float = 25.0
    split_margin: float = 1.0
    chunk_runs: int = 64


EXACT_DECODING = DecodingSettings(beam=math.inf, split_margin=math.inf)


@dataclass(frozen=True)
class CharacterModel:
    """Character language model backed by hashed counts of in-word n-grams up to `NGRAM_ORDER`.

    A state packs the last letters of the current word into an integer, and is 0 between words.
    """

    counts: np.ndarray

    def read(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cost in nats of each symbol given its state, and the next states.

        The estimate for each n-gram order is smoothed towards the next lower order.
        """
        ngrams = (states << SYMBOL_BITS) | symbols
        probs = (self.counts[_slots(ngrams, 1)] + 1) / (
            self.counts[-1] + 2**SYMBOL_BITS
        )
        for order in range(2, NGRAM_ORDER + 1):
            context_counts = self.counts[_slots(states, order - 1)]
            ngram_counts = np.minimum(
                self.counts[_slots(ngrams, order)], context_counts
            )
            probs = (ngram_counts + SMOOTHING * probs) / (context_counts + SMOOTHING)
        costs = np.rint(np.log(probs) / -COST_STEP) * COST_STEP
        return costs * (ngrams != 0), _latest(ngrams, NGRAM_ORDER - 1) * (
            symbols != BOUNDARY
        )

    @property
    def decisive_lead(self) -> float:
        """Maximum cost gap a path can recover, as a state affects only `NGRAM_ORDER - 1` more symbols."""
        return (
            (NGRAM_ORDER - 1) * NGRAM_ORDER * math.log(self.counts[-1] + 2**SYMBOL_BITS)
        )


def fit_character_model(docs_df: DataFrame, *, text: str = "text") -> CharacterModel:
    """Fit a fixed-size character n-gram model on the unobfuscated words of all documents."""
    counts = aggregate_slot_counts(
        docs_df.select(sanitize_text(text)), _count_char_ngrams, 2**SLOT_BITS + 1
    )
    return CharacterModel(counts.astype(np.float32))


def restore_text(
    docs_df: DataFrame,
    model: CharacterModel,
    *,
    decoding: DecodingSettings = DecodingSettings(),
    text: str = "text",
) -> DataFrame:
    """Add a `restored` column with the lowercased, deobfuscated text. Does not shuffle.

    Plain numbers and runs of a single symbol are left unchanged. Null text becomes an empty string,
    and long words are never truncated. Ties are broken deterministically, so duplicate rows get the
    same result. Empty input returns an empty DataFrame. An existing `restored` column is
    overwritten; all other columns pass through.
    """
    restored = apply_kernel(
        lambda batch: restore_batch(batch, model, decoding),
        sanitize_text(text),
        "STRING",
    )
    return docs_df.withColumn("restored", restored)


def restore_batch(
    batch: pa.Array,
    model: CharacterModel,
    decoding: DecodingSettings = DecodingSettings(),
) -> pa.Array:
    """Deobfuscate a batch of texts, decoding each distinct word or fragment group only once."""
    words, bounds = _split_words(TextArray.of(batch))
    vocab = pc.utf8_lower(words.dictionary)
    word_ids = words.indices.to_numpy().copy()
    restored_words = _restore_words(vocab, model, decoding)

    joins_next = _find_join_candidates(
        RaggedArray(word_ids, bounds), vocab, model, decoding.split_margin
    )
    joins_prev = np.roll(joins_next, 1)
    fragment_idx = np.flatnonzero(joins_next | joins_prev)
    fragments = TextArray.of(vocab.take(word_ids[fragment_idx]))
    marked_bytes = fragments.values.copy()
    marked_bytes[fragments.bounds[1:][joins_next[fragment_idx]] - 1] = ord(SPLIT)
    groups = TextArray(
        marked_bytes, fragments.bounds[np.append(~joins_prev[fragment_idx], True)]
    )
    groups = groups.to_arrow().view(pa.string()).dictionary_encode()

    restored_groups = _restore_words(groups.dictionary, model, decoding)
    word_ids[joins_next & ~joins_prev] = len(restored_words) + groups.indices.to_numpy()
    word_ids[joins_prev] = len(restored_words) + len(restored_groups)
    joined = TextArray.of(
        pa.concat_arrays([restored_words, restored_groups, pa.array([""])]).take(
            word_ids
        )
    )
    return TextArray(joined.values, joined.bounds[bounds]).to_arrow().view(pa.string())


def get_candidate_readings(
    char: str, run_length: int, letterless: bool = False
) -> list[tuple[str, int, float]]:
    """Return the `(character, count, cost)` candidates for `char` repeated `run_length` times.

    A count of -1 means that a non-letter run is left unchanged.
    """
    if char == SPLIT:
        return [(" ", -1, 0.0), (" ", 0, SPLIT_COST)]
    leet = LETTERLESS_LEET if letterless else LEET
    letters = (
        [(char, 0.0)]
        if char.isalpha()
        else [(x, LEET_COST) for x in leet.get(char, "")]
    )
    readings = [
        (letter, count, cost + REPEAT_COST * (count < run_length))
        for letter, cost in letters
        for count in range(min(run_length, 2), 0, -1)
    ]
    if char.isalpha():
        return readings
    if char.isdigit():
        return [(char, -1, LEET_COST), *readings]
    readings = [
        (char, -1, 0.0),
        (char, 0, SPACING_COST + LEET_COST * (char in leet)),
        *readings,
    ]
    penalty = SYMBOL_COST * (letterless and char in leet)
    return [
        (x, count, cost + penalty * (min(run_length, 2) - max(count, 0)))
        for x, count, cost in readings
    ]


def code_points_to_symbols(code_points: np.ndarray) -> np.ndarray:
    """Map the code points of letters to language model symbol IDs."""
    return code_points.astype(np.int64) % (2**SYMBOL_BITS - 1) + 1


def _build_arcs(
    code_points: np.ndarray, lengths: np.ndarray, letterless: np.ndarray
) -> Arcs:
    runs = zip(map(chr, code_points.tolist()), lengths.tolist(), letterless.tolist())
    run_readings = [get_candidate_readings(*run) for run in runs]
    flat = [
        (ord(char), count, cost)
        for readings in run_readings
        for char, count, cost in readings
    ]
    code_points, counts, costs = np.array(flat).reshape(-1, 3).T
    bounds = lengths_to_bounds([len(readings) for readings in run_readings])
    symbols = code_points_to_symbols(code_points) * (counts > 0)
    return Arcs(
        bounds, code_points.astype("<u4"), counts.astype(np.int64), costs, symbols
    )


def _split_words(texts: TextArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize texts, returning dictionary-encoded words and each text's word offset.

    Words keep their trailing whitespace. A sequence of spaced-out letters counts as one word.
    """
    spans = texts.runs(~texts.blanks())
    first_byte = texts.values[spans.starts]
    last_byte = texts.values[spans.ends - 1]
    n_extra_bytes = (
        spans.ends - spans.starts - 1 - (first_byte >= 0xC0) - (first_byte >= 0xE0)
    )
    is_single_char = (n_extra_bytes == 0) | (
        (n_extra_bytes == 1) & np.isin(last_byte, list(b".,;:!?"))
    )
    joins_prev = is_single_char & np.roll(is_single_char, 1)
    joins_prev[spans.bounds[spans.bounds < len(joins_prev)]] = False
    group_ids = np.cumsum(~joins_prev)
    joins_prev &= np.bincount(group_ids)[group_ids] >= MIN_SPACED_LETTERS

    is_word_start = np.zeros(len(texts.values) + 1, bool)
    is_word_start[spans.starts[~joins_prev]] = is_word_start[texts.bounds] = True
    word_bounds = np.flatnonzero(is_word_start)
    words = (
        TextArray(texts.values, word_bounds)
        .to_arrow()
        .view(pa.string())
        .dictionary_encode()
    )
    return words, np.searchsorted(word_bounds, texts.bounds)


def _to_code_points(words: pa.Array) -> RaggedArray:
    encoded = TextArray.of(words).values.tobytes().decode().encode("utf-32-le")
    return RaggedArray(
        np.frombuffer(encoded, "<u4"),
        lengths_to_bounds(pc.utf8_length(words).to_numpy()),
    )


def _from_code_points(chars: RaggedArray) -> pa.Array:
    data = np.frombuffer(chars.values.tobytes().decode("utf-32-le").encode(), np.uint8)
    starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    return TextArray(data, starts[chars.bounds]).to_arrow().view(pa.string())


def _map_chars(code_points: np.ndarray, func: Callable[[str], int]) -> np.ndarray:
    encoded = pa.array(code_points).dictionary_encode()
    values = [func(chr(code_point)) for code_point in encoded.dictionary.to_pylist()]
    return np.array(values, np.int64)[encoded.indices.to_numpy()]


def _is_letter(char: str) -> bool:
    return char.isalpha() and char != SPLIT


def _likely_symbol(char: str) -> int:
    letter = LEET.get(char, char)[0]
    return (
        code_points_to_symbols(np.array(ord(letter))) if letter.isalpha() else BOUNDARY
    )


@dataclass(frozen=True)
class _WordBoundaries:
    """Word prefixes and suffixes, used to estimate the cost of joining adjacent words.

    `heads` holds each word's leading symbols by position, and `tails` its final model state.
    `openings` and `closings` are the costs of the leading symbols and of the word ending when the
    word is kept separate. The tail is 0 unless the word ends in a letter and a single space. In
    words that contain letters, a leet character is treated as its first candidate letter.
    """

    heads: np.ndarray
    openings: np.ndarray
    tails: np.ndarray
    closings: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, model: CharacterModel) -> _WordBoundaries:
        chars = _to_code_points(words)
        lengths = pc.utf8_length(words).to_numpy()
        has_letters = np.repeat(
            chars.count(_map_chars(chars.values, _is_letter)) > 0, lengths
        )
        symbols = _map_chars(chars.values, _likely_symbol) * has_letters
        positions = np.c_[: NGRAM_ORDER - 1]

        def take_letters(indices: np.ndarray, in_bounds: np.ndarray) -> np.ndarray:
            selected = symbols.take(indices, mode="clip") * in_bounds
            return selected * np.logical_and.accumulate(selected != BOUNDARY)

        heads = take_letters(chars.bounds[:-1] + positions, positions < lengths)
        ends_in_space = chars.values[chars.bounds[1:] - 1] == ord(" ")
        reversed_suffixes = take_letters(
            chars.bounds[1:] - 2 - positions, (positions + 1 < lengths) & ends_in_space
        )
        tails = (reversed_suffixes << positions * SYMBOL_BITS).sum(axis=0)
        prefix_costs, states = 0, np.zeros_like(tails)
        for head in heads:
            costs, states = model.read(states, head)
            prefix_costs += costs
        return cls(
            heads, prefix_costs, tails, model.read(tails, np.zeros_like(tails))[0]
        )


def _find_join_candidates(
    words: RaggedArray, vocab: pa.Array, model: CharacterModel, margin: float
) -> np.ndarray:
    """Return a mask of the words that could form a single word with the next one."""
    boundaries = _WordBoundaries.of(vocab, model)
    joins_next = np.zeros(len(words.values), bool)
    tails = boundaries.tails[words.values]
    next_ids = np.roll(words.values, -1)
    tails[words.bounds[1:][words.lengths > 0] - 1] = 0
    tails[boundaries.heads[0, next_ids] == BOUNDARY] = 0
    all_gaps = np.flatnonzero(tails)

    def filter_gaps_by_cost(
        gaps: np.ndarray, states: np.ndarray
    ) -> Iterator[np.ndarray]:
        budget = (
            boundaries.closings[words.values[gaps]]
            + boundaries.openings[next_ids[gaps]]
        )
        budget += margin - SPLIT_COST
        for head in boundaries.heads:
            symbols = head[next_ids[gaps]]
            yield gaps[(budget > 0) & (symbols == BOUNDARY)]
            active_idx = np.flatnonzero((budget > 0) & (symbols != BOUNDARY))
            costs, states = model.read(states[active_idx], symbols[active_idx])
            gaps = gaps[active_idx]
            budget = budget[active_idx] - costs
        yield gaps[budget > 0]

    for gaps in np.split(
        all_gaps, range(GAP_BATCH_SIZE, len(all_gaps), GAP_BATCH_SIZE)
    ):
        # A short word may itself continue the previous word, so also score it with that context.
        n_letters = sum(
            tails[gaps] >> position * SYMBOL_BITS > 0
            for position in range(NGRAM_ORDER - 1)
        )
        prev_context = (
            _latest(tails[gaps - 1], NGRAM_ORDER - 1 - n_letters)
            << n_letters * SYMBOL_BITS
        )
        states = np.append(tails[gaps], (prev_context | tails[gaps])[prev_context > 0])
        for candidates in filter_gaps_by_cost(
            np.append(gaps, gaps[prev_context > 0]), states
        ):
            joins_next[candidates] = True
    return joins_next


def _restore_words(
    words: pa.Array, model: CharacterModel, decoding: DecodingSettings
) -> pa.Array:
    chars = _to_code_points(words)
    is_run_start = np.append(run_start_mask(chars.values), True)
    is_run_start[chars.bounds] = True
    run_bounds = np.flatnonzero(is_run_start)
    code_points = chars.values[run_bounds[:-1]]
    lengths = np.diff(run_bounds)
    word_bounds = np.searchsorted(run_bounds, chars.bounds)
    fragments = RaggedArray(
        code_points,
        np.sort(np.append(word_bounds, np.flatnonzero(code_points == ord(SPLIT)))),
    )
    letterless = np.repeat(
        fragments.count(_map_chars(code_points, _is_letter)) == 0, fragments.lengths
    )
    encoded_runs = pa.array(
        8 * code_points + 2 * np.minimum(lengths, 3) + letterless
    ).dictionary_encode()
    run_keys = encoded_runs.dictionary.to_numpy()
    arcs = _build_arcs(*np.divmod(run_keys // 2, 4), run_keys % 2 == 1)
    run_types = RaggedArray(encoded_runs.indices.to_numpy(), word_bounds)

    decoder = Decoder(
        run_types.values, arcs, model.read, min(decoding.beam, model.decisive_lead)
    )
    for run_idx, arc_idx in decoder.best_arcs(
        *_find_lattice_ranges(run_types, arcs), decoding.chunk_runs
    ):
        code_points[run_idx] = arcs.points[arc_idx]
        lengths[run_idx] = np.where(
            arcs.counts[arc_idx] < 0, lengths[run_idx], arcs.counts[arc_idx]
        )
    return _from_code_points(
        RaggedArray(
            np.repeat(code_points, lengths),
            lengths_to_bounds(lengths)[run_types.bounds],
        )
    )


def _find_lattice_ranges(
    run_types: RaggedArray, arcs: Arcs
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first run index and the run count of each word that needs a lattice.

    Words whose letters have only one reading are skipped. A word without letters needs a lattice
    only if it has multiple runs of leet characters, not all of them digits.
    """
    is_letter = (arcs.counts[arcs.bounds[:-1]] > 0)[run_types.values]
    is_digit = np.isin(arcs.points[arcs.bounds[:-1]], list(b"0123456789"))[
        run_types.values
    ]
    n_letter_arcs = RaggedArray(arcs.counts, arcs.bounds).count(arcs.counts > 0)[
        run_types.values
    ]
    after_gap = is_letter & ~np.roll(is_letter, 1)
    after_gap[run_types.bounds[:-1]] = False
    n_ambiguous = run_types.count(after_gap | (n_letter_arcs > is_letter))
    is_word_like = run_types.count((n_letter_arcs > 0) & ~is_digit) > 0
    word_idx = np.flatnonzero(
        is_word_like & (n_ambiguous >= np.where(run_types.count(is_letter), 1, 2))
    )
    return run_types.bounds[word_idx], run_types.lengths[word_idx]


def _latest(ngrams: np.ndarray, n_symbols: np.ndarray | int) -> np.ndarray:
    return ngrams & (2 ** (n_symbols * SYMBOL_BITS) - 1)


def _slots(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Hash the last `order` symbols to a slot. Slot 0 counts word boundaries for all orders."""
    keys = _latest(ngrams, order).view(np.uint64) * (2 * order + 1) * GOLDEN_RATIO_64
    return (((keys ^ (keys >> 32)) * GOLDEN_RATIO_64) >> (64 - SLOT_BITS)).view(
        np.int64
    )


def _count_char_ngrams(batch: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield slots and counts for the n-grams of alphabetic words. The last slot holds the total."""
    words, _ = _split_words(TextArray.of(batch))
    trimmed = pc.ascii_trim(pc.utf8_lower(words.dictionary), " \t\n\v\f\r.,;:!?\"'()")
    encoded = trimmed.dictionary_encode()
    counts = np.bincount(
        encoded.indices.take(words.indices), minlength=len(encoded.dictionary)
    )
    is_alpha = pc.utf8_is_alpha(encoded.dictionary)
    chars = _to_code_points(encoded.dictionary.filter(is_alpha))
    weights = np.repeat(
        counts[is_alpha.to_numpy(zero_copy_only=False)], chars.lengths + 1
    )
    symbols = np.insert(
        code_points_to_symbols(chars.values), chars.bounds[1:], BOUNDARY
    )
    positions = concat_ranges(0, chars.lengths + 1)
    ngrams = np.zeros_like(symbols)
    for lag in range(NGRAM_ORDER):
        ngrams |= (np.roll(symbols, lag) * (positions >= lag)) << lag * SYMBOL_BITS
        yield _slots(ngrams, lag + 1), weights
    yield np.array([2**SLOT_BITS]), weights.sum(keepdims=True)
