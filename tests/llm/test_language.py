from __future__ import annotations

import zlib
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm import queries
from halfstar.llm.arrays import TextArray
from halfstar.llm.corpus import read_corpus
from halfstar.llm.gru import PAD, GruNetwork
from halfstar.llm.language import (
    LanguageModel,
    LanguageSettings,
    fit_language_model,
    identify_language,
)
from tests.llm.corpora import (
    DOC_SCHEMA,
    SYLLABLES,
    make_edge_case_docs,
    prose,
    write_corpus,
)
from tests.support import data_folder, create_df

LABELLED_SCHEMA = f"{DOC_SCHEMA}, lang STRING"


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    languages = ["aa"] * 8 + ["bb", "cc"]
    rows = [
        (n, prose(rng, 60, languages[n % 10]), languages[n % 10]) for n in range(200)
    ]
    rows += [(200, None, "aa"), (201, "123", "zz"), (202, "text", None)]
    docs = create_df(spark, rows, LABELLED_SCHEMA)
    return fit_language_model(docs, settings=LanguageSettings(n_steps=60))


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = GruNetwork(
        *(param.astype(float) for param in GruNetwork.start(3, 2, rng))
    )
    windows = np.array([[1, 2, 0], [2, 2, 1], [0, 1, PAD], [1, PAD, PAD]])
    labels = np.array([0, 1, 1])

    def compute_loss() -> float:
        return -np.log(
            network.label(windows)[:, labels, np.arange(3)][windows != PAD]
        ).mean()

    for weights, gradient in zip(network, network.gradient(windows, labels)):
        for _ in range(3):
            delta = 1e-6 * rng.normal(size=weights.shape)
            weights += delta
            loss_plus = compute_loss()
            weights -= 2 * delta
            loss_minus = compute_loss()
            weights += delta
            assert (loss_plus - loss_minus) / 2 == pytest.approx(
                (gradient * delta).sum(), rel=1e-5
            )


def test_padding_does_not_affect_predictions():
    network = GruNetwork.start(4, 3, np.random.default_rng(1))
    unpadded = np.array([[5], [6]])
    padded = np.array([[5], [6], [PAD], [PAD]])
    np.testing.assert_allclose(
        network.label(padded)[:2], network.label(unpadded), atol=1e-6
    )
    assert not network.label(padded)[2:].any()


def test_probabilities_reflect_language_proportions(model):
    rng = Random(2)
    aa_text = prose(rng, 3000, "aa")
    bb_text = prose(rng, 9000, "bb")
    texts = [prose(rng, 16, lang) for lang in SYLLABLES] + [aa_text + bb_text]
    *monolingual_probs, mixed_probs = model.chances(TextArray.of(pa.array(texts)))
    assert (
        model.languages == tuple(SYLLABLES) and np.diag(monolingual_probs).min() > 0.8
    )
    aa_fraction = len(aa_text.encode()) / len(texts[-1].encode())
    assert mixed_probs == pytest.approx([aa_fraction, 1 - aa_fraction, 0], abs=0.05)


def probabilities_by_brute_force(network: GruNetwork, text: str) -> np.ndarray:
    """Run the GRU over the full text in both directions and average the per-byte probabilities."""

    def get_logits(direction: int, data: bytes) -> np.ndarray:
        state = np.zeros(network.outputs.shape[-1])
        states = []
        for byte in data:
            input_proj = network.inputs[:, direction, byte]
            hidden_proj = state @ network.recurrent[:, direction]
            update, reset = 1 / (1 + np.exp(-2 * (input_proj[:2] + hidden_proj[:2])))
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            states.append(state)
        return states @ network.outputs[direction].T

    exp_logits = np.exp(
        get_logits(0, text.encode())
        + get_logits(1, text.encode()[::-1])[::-1]
        + network.bias
    )
    return (exp_logits / exp_logits.sum(axis=1, keepdims=True)).mean(axis=0)


@pytest.mark.parametrize(
    ("reading", "error"),
    [({}, 2e-3), ({"reading_window": 7, "warm_up": 1, "tolerance": 0}, 1e-5)],
)
def test_windowed_inference_matches_full_sequence_inference(model, reading, error):
    rng = Random(3)
    mixed_text = " ".join(
        prose(rng, 8, lang) for lang in rng.choices(list(SYLLABLES), k=40)
    )
    texts = ["x", "seven b", mixed_text, prose(rng, 300, "bb"), "0" * 1024]
    windowed = replace(model, settings=replace(model.settings, **reading))
    expected = [probabilities_by_brute_force(model.network, text) for text in texts]
    np.testing.assert_allclose(
        windowed.chances(TextArray.of(pa.array(texts))), expected, atol=error
    )


def test_persistent_hidden_state_propagates_to_end_of_text():
    network = GruNetwork.start(8, 2, np.random.default_rng(4))
    network.inputs[0, :, ord(" ")] = 100
    texts = ["a" + " " * 3000, "b" + " " * 3000]
    model = LanguageModel(("aa", "bb"), network, LanguageSettings())
    expected = [probabilities_by_brute_force(network, text) for text in texts]
    assert abs(expected[0] - expected[1]).max() > 1e-3
    np.testing.assert_allclose(
        model.chances(TextArray.of(pa.array(texts))), expected, atol=1e-5
    )


def test_training_covers_all_parts_of_long_document(spark):
    parts = {"aa": ["ab", "cd", "ef"], "bb": ["gh", "ij", "kl"]}
    rows = [
        (1, "".join(part * 5000 for part in bigrams), lang)
        for lang, bigrams in parts.items()
    ]
    docs = create_df(spark, rows, LABELLED_SCHEMA)
    model = fit_language_model(docs, settings=LanguageSettings(n_steps=40))
    probs = model.chances(
        TextArray.of(pa.array([part * 20 for part in parts["aa"] + parts["bb"]]))
    )
    assert probs[:3, 0].min() > 0.9 and probs[3:, 1].min() > 0.9


def test_ties_are_broken_by_language_sort_order(spark, model):
    network = model.network
    tied_network = network._replace(
        outputs=0 * network.outputs, bias=np.float32([0, 1, 1])
    )
    docs = create_df(spark, [(1, "text")], DOC_SCHEMA)
    row = identify_language(docs, replace(model, network=tied_network)).first()
    assert row.lang_pred == "bb" and row.chances[1] == row.chances[2] == row.score


def test_edge_case_rows(spark, model):
    docs = make_edge_case_docs(spark, "lang_pred", "score", "chances")
    result = identify_language(docs, model)
    rows = result.drop("text").collect()
    assert result.columns == docs.columns
    assert [(row.lang_pred, row.score) for row in rows[:3]] == [("und", 0)] * 3
    assert [row.lang_pred for row in rows if row.doc_id in (5, 6, 7, None)] == [
        "aa"
    ] * 5
    assert all(row.lang_pred in SYLLABLES and 0 < row.score <= 1 for row in rows[3:])
    no_letters_df = create_df(spark, [(1, "12 + 3 😀")], DOC_SCHEMA)
    assert identify_language(no_letters_df, model).first().lang_pred == "und"


def test_training_with_zero_or_one_language(spark):
    empty_df = create_df(spark, [], LABELLED_SCHEMA)
    single_df = create_df(spark, [(1, "abc", "aa")], LABELLED_SCHEMA)
    empty_model = fit_language_model(empty_df)
    assert identify_language(empty_df, empty_model).collect() == []
    assert identify_language(single_df, empty_model).first().lang_pred == "und"
    assert (
        identify_language(single_df, fit_language_model(single_df)).first().lang_pred
        == "aa"
    )


def test_query_is_accurate_on_held_out_documents(spark, tmp_path):
    docs = read_corpus(spark, data_folder("sf0.01")).collect()
    held_out = {
        row.doc_id: row.lang for row in docs if zlib.crc32(b"%d" % row.doc_id) % 4 == 2
    }
    masked = [
        (*row[:2], "zz" if row.doc_id in held_out else row.lang, *row[3:])
        for row in docs
    ]
    rows = queries.document_languages(
        spark, write_corpus(tmp_path, documents=masked)
    ).collect()
    assert len(rows) == len(docs) and {
        row.doc_id for row in rows if row.held_out
    } == set(held_out)
    assert (
        np.mean([row.lang_pred == held_out[row.doc_id] for row in rows if row.held_out])
        > 0.95
    )
