"""The insults and their obfuscated spellings are synthetic test data."""

from __future__ import annotations

import base64
import math
from collections import Counter
from itertools import count, groupby, product
from random import Random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm import queries, toxicity
from halfstar.llm.corpus import read_corpus
from halfstar.llm.deobfuscation import (
    EXACT_DECODING,
    SPLIT,
    CharacterModel,
    DecodingSettings,
    fit_character_model,
    get_candidate_readings,
    restore_batch,
    code_points_to_symbols,
)
from halfstar.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpora import DOC_SCHEMA, make_edge_case_docs, prose, make_words
from tests.support import data_folder, create_df

INSULTS = ["idiot", "clown", "worthless", "stupid", "loser"]
OBFUSCATED_WORDS = {
    "1d10t": "idiot",
    "C1OWN!": "clown!",
    "w0rthle$$": "worthless",
    "worthlesssss": "worthless",
    "stuuuupid": "stupid",
    "i d i o t.": "idiot.",
    "l.o.s.e.r": "loser",
    "s-t-u-p-1-d": "stupid",
    "l*ser": "loser",
    "2024 555-0100": "2024 555-0100",
    " On  the\n": " on  the\n",
}
SPLIT_WORDS = {
    "id iot": "idiot",
    "st up id": "stupid",
    "On the ST UP ID cl 0wn!": "on the stupid clown!",
    "1d 10t": "idiot",
    "wo rt hl es s": "worthless",
}
LABELLED_SCHEMA = f"{DOC_SCHEMA}, toxic INT"


@pytest.fixture(scope="module")
def docs(spark):
    rng = Random(1)
    rows = [(-1, None, 0), (-2, "idiot", None), (None, "idiot", 0)]
    for n in range(400):
        words = make_words(rng, 60) + rng.choices(INSULTS, k=2 * (n % 4 == 0))
        rows.append((n, " ".join(rng.sample(words, len(words))), int(n % 4 == 0)))
    return create_df(spark, rows, LABELLED_SCHEMA).coalesce(2)


@pytest.fixture(scope="module")
def model(docs):
    return fit_toxicity_model(docs, docs)


def make_base64_blob(rng: Random, n_chars: int) -> str:
    return base64.b64encode(rng.randbytes(n_chars * 3 // 4)).decode()


def decoding_costs_by_brute_force(word: str, model: CharacterModel) -> dict[str, float]:
    """Return the minimum cost of each decoding by enumerating all paths in the word's lattice."""
    runs = [(char, len(list(run))) for char, run in groupby(word)]
    costs = {}
    for path in product(*(get_candidate_readings(char, n) for char, n in runs)):
        decoded = "".join(
            c * (n if k < 0 else k) for (c, k, _), (_, n) in zip(path, runs)
        )
        state = np.zeros(1, np.int64)
        total = sum(cost for _, _, cost in path)
        for char in decoded + " ":
            cost, state = model.read(
                state, code_points_to_symbols(np.array([ord(char)])) * char.isalpha()
            )
            total += cost[0]
        costs[decoded] = min(total, costs.get(decoded, total))
    return costs


def test_restores_obfuscated_words(model):
    restored = restore_batch(
        pa.array(list(OBFUSCATED_WORDS)), model.characters
    ).to_pylist()
    assert dict(zip(OBFUSCATED_WORDS, restored)) == OBFUSCATED_WORDS


def test_viterbi_finds_minimum_cost_path(model):
    rng = Random(2)
    words = ["t" + "".join(rng.choices("hheer10$3.-", k=5)) for _ in range(40)]
    for word, decoded in zip(
        words, restore_batch(pa.array(words), model.characters).to_pylist()
    ):
        costs = decoding_costs_by_brute_force(word, model.characters)
        assert costs[decoded] == pytest.approx(min(costs.values()), abs=1e-4), word


def test_long_letter_spaced_passage_is_fully_decoded(model):
    passages = [
        "- " * n + "i d i o t" for n in [*range(40, 52), *range(120, 132), 1006]
    ]
    restored = restore_batch(pa.array(passages), model.characters).to_pylist()
    assert restored == [passage.replace("i d i o t", "idiot") for passage in passages]


def test_restores_letterless_words_but_preserves_numbers_and_punctuation(spark, docs):
    profanity_df = create_df(spark, [(999, "ass shit " * 20, 1)], LABELLED_SCHEMA)
    char_model = fit_character_model(docs.union(profanity_df))
    clean_text = "$5 $100 455 +1 (555) 10! 100!!! 3+4 **1** @ | ### !!! (*)"
    restored = restore_batch(
        pa.array(["@$$", "$#!7", clean_text]), char_model
    ).to_pylist()
    assert restored == ["ass", "shit", clean_text]


def test_character_model_counts_every_document(docs, model):
    doubled = fit_character_model(docs.union(docs))
    np.testing.assert_array_equal(doubled.counts, 2 * model.characters.counts)


def test_flags_obfuscated_insults_but_not_clean_text(model):
    rng = Random(3)
    clean = [prose(rng, n) for n in (8, 60, 20_000)]
    insults = ["1d10t and c l o w n", "$tuuupid l0ser"]
    toxic = [f"{text} {insult}" for text in clean[:2] for insult in insults]
    scores = model.score(pa.array(clean + toxic)).to_numpy()
    assert scores[:3].max() < 0.1 and scores[3:].min() > 0.9


def test_detects_insults_at_end_of_long_text(model):
    clean = prose(Random(4), 20_000)
    before, after = model.score(
        pa.array([clean, f"{clean} {' '.join(INSULTS)}"])
    ).to_pylist()
    assert before < 0.5 < after


def test_model_is_robust_to_duplicate_mislabelled_rows(spark, docs):
    clean_text = "lovely quiet garden party"
    with_duplicates = docs.union(
        create_df(spark, [(999, clean_text, 1)] * 200, LABELLED_SCHEMA)
    )
    scores = fit_toxicity_model(with_duplicates, with_duplicates).score(
        pa.array([clean_text, "idiot clown"])
    )
    assert scores[0].as_py() < 0.1 and scores[1].as_py() > 0.9


def test_handles_edge_case_rows(spark, model):
    docs = make_edge_case_docs(spark, "score", "restored")
    result = score_toxicity(docs, model)
    scores = result.toArrow()["score"].to_pylist()
    assert result.columns == docs.columns and len(scores) == 11
    assert len(set(scores[:3])) == len(set(scores[4:7])) == 1
    assert all(0 <= score < 0.5 for score in scores)


def test_handles_empty_input(spark):
    empty_df = create_df(spark, [], LABELLED_SCHEMA)
    empty_model = fit_toxicity_model(empty_df, empty_df)
    assert score_toxicity(empty_df, empty_model).collect() == []
    assert empty_model.score(pa.array(["1d10t", None])).to_pylist() == [0.5, 0.5]


def test_query_is_accurate_on_held_out_documents(spark):
    folder = data_folder("sf0.01")
    scored = queries.toxicity_scores(spark, folder).where("held_out")
    rows = scored.join(read_corpus(spark, folder, "labels"), "doc_id").collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.7
    assert np.mean([row.predicted for row in rows if not row.toxic]) < 0.03


def test_rejoins_split_words_and_preserves_word_boundaries(model):
    intact_text = prose(Random(5), 2000).lower() + " the idiot and the loser"
    restored = restore_batch(
        pa.array([*SPLIT_WORDS, intact_text, "id", "iot"]), model.characters
    ).to_pylist()
    assert restored == [*SPLIT_WORDS.values(), intact_text, "id", "iot"]


def test_exact_decoding_minimises_cost_over_full_text(model):
    rng = Random(6)
    fragments = ["id", "iot", "st", "up", "the", "er", "los", "cl0", "wn"]
    texts = [" ".join(rng.choices(fragments, k=5)) for _ in range(40)]
    restored = restore_batch(
        pa.array(texts), model.characters, EXACT_DECODING
    ).to_pylist()
    assert sum(decoded.count(" ") < 4 for decoded in restored) > 5
    for text, decoded in zip(texts, restored):
        costs = decoding_costs_by_brute_force(
            text.replace(" ", SPLIT), model.characters
        )
        assert costs[decoded] == pytest.approx(min(costs.values()), abs=1e-4), text


@pytest.mark.parametrize("beam", [5, 25, math.inf])
def test_chunked_decoding_matches_serial_decoding(model, beam):
    rng = Random(7)
    texts = ["".join(rng.choices("hheer10$3.-*id", k=n)) for n in (7, 14, 15, 300)]
    texts += [
        "a" + "1." * 150,
        "idi" + ".," * 200 + "ot",
        "i d 1 0 t " * 40,
        make_base64_blob(rng, 400),
    ]
    serial = restore_batch(
        pa.array(texts), model.characters, DecodingSettings(beam, chunk_runs=10**9)
    )
    for chunk_runs in (1, 7, 64):
        settings = DecodingSettings(beam, chunk_runs=chunk_runs)
        assert restore_batch(pa.array(texts), model.characters, settings) == serial


@pytest.mark.parametrize("kind", ["base64", "chinese", "periodic"])
def test_model_calls_are_bounded_for_large_text_without_spaces(model, kind):
    rng = Random(8)
    cjk_chars = [*map(chr, range(0x4E00, 0x4F00)), *"，。" * 10]
    texts = {
        "base64": make_base64_blob(rng, 10**6),
        "chinese": "".join(rng.choices(cjk_chars, k=10**6 // 3)),
        "periodic": "a1." * (10**6 // 3),
    }
    original_read = CharacterModel.read
    call_counter = count()
    with mock.patch.object(
        CharacterModel,
        "read",
        lambda *args: (next(call_counter), original_read(*args))[1],
    ):
        restored = restore_batch(
            pa.array([f"{texts[kind]}?w0rthle$$"]), model.characters
        )
    assert restored[0].as_py().endswith("worthless") and next(call_counter) < 20_000


def test_cues_and_scores_match_python_reference(spark):
    def extract_terms(word: str) -> list[str]:
        return [word, *(f"{word[:n]}-" for n in range(3, min(9, len(word))))]

    rng, rows = Random(9), []
    for n in range(200):
        insults = rng.choices([*INSULTS, "idiots"], k=rng.randint(1, 3) * (n % 4 == 0))
        rows.append((n, " ".join(make_words(rng, 30) + insults), int(n % 4 == 0)))
    term_counts = [
        Counter(t for word in text.split() for t in extract_terms(word))
        for _, text, _ in rows
    ]
    toxic_doc_freq, doc_freq = (
        Counter(term for bag in bags for term in bag)
        for bags in (term_counts[::4], term_counts)
    )
    cues = {
        term
        for term, n in toxic_doc_freq.items()
        if n > 1 and n / 50 >= 4 * (doc_freq[term] - n) / 150
    }

    labelled = create_df(spark, rows, LABELLED_SCHEMA)
    model = fit_toxicity_model(labelled, labelled)
    vocabulary = sorted({word for _, text, _ in rows for word in text.split()})
    _, hashes = toxicity._hash_terms(pa.array(vocabulary))
    term_by_hash = {
        h: t
        for word, word_hashes in zip(vocabulary, hashes)
        for t, h in zip(extract_terms(word), word_hashes)
    }
    weights = dict(zip(map(term_by_hash.get, model.cues), model.weights.reshape(-1, 3)))
    assert weights.keys() == cues

    texts = [text for _, text, _ in rows[:20]] + ["idiot clown clown" + " the" * 700]
    for text, score in zip(texts, model.score(pa.array(texts)).to_pylist()):
        margin = model.intercept
        n_words = len(text.split())
        for term, n in Counter(
            t for word in text.split() for t in extract_terms(word)
        ).items():
            is_dense = 500 * n >= n_words
            margin += weights.get(term, np.zeros(3)) @ [1, is_dense, is_dense and n > 1]
        assert score == pytest.approx(1 / (1 + math.exp(-margin)))
