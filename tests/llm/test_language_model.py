"""Test the network against finite differences and a reference GRU, and scores against token counts."""

import math
from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pytest

from dealvault.llm import recurrent
from dealvault.llm.language_model import ModelSettings, score_documents, train_model
from dealvault.llm.recurrent import Network, NetworkShape
from dealvault.llm.words import counts_to_bounds
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    lower,
    generate_zipf_text,
    collect_rows,
    with_conflicting_columns,
    split_words,
)

TINY_SHAPE = NetworkShape(classes=3, class_size=4, hidden=5)
SMALL_SETTINGS = ModelSettings(
    NetworkShape(classes=8, class_size=8, hidden=16), broadcast_tokens=100
)


def tokens(text):
    return [*split_words(lower(text)), None]


def random_network():
    return Network(
        TINY_SHAPE,
        np.random.default_rng(0).normal(0, 0.7, len(Network(TINY_SHAPE).weights)),
    )


def reference_log_likelihoods(network, symbols):
    state, previous, log_likelihoods = (
        np.zeros(TINY_SHAPE.hidden),
        TINY_SHAPE.symbols,
        [],
    )
    for symbol in symbols:
        input_proj = np.split(
            network.from_input @ network.embedding[previous] + network.gate_bias[:, 0],
            3,
        )
        hidden_proj = np.split(network.from_state @ state, 3)
        reset, update = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, member_id = divmod(symbol, TINY_SHAPE.class_size)
        class_exp, member_exp = (
            np.exp(layer @ [*state, 1])
            for layer in (network.to_class, network.to_member[class_id])
        )
        log_likelihoods.append(
            math.log(
                class_exp[class_id]
                / class_exp.sum()
                * member_exp[member_id]
                / member_exp.sum()
            )
        )
        previous = symbol
    return log_likelihoods


def test_hidden_state_persists_within_texts_and_resets_between_them(monkeypatch):
    monkeypatch.setattr(recurrent, "SCORED_TOGETHER", 7)
    network = random_network()
    rng = np.random.default_rng(1)
    texts = [
        rng.integers(0, TINY_SHAPE.symbols, length) for length in (3, 90, 1, 17, 17)
    ]
    actual = network.log_likelihoods(
        np.concatenate(texts), counts_to_bounds([len(text) for text in texts])
    )
    assert actual == pytest.approx(
        [value for text in texts for value in reference_log_likelihoods(network, text)]
    )


def test_backpropagation_matches_finite_differences():
    network = random_network()
    symbols = np.random.default_rng(2).integers(0, TINY_SHAPE.symbols, 12)
    bounds = np.array([0, 4, 6, 12])
    inputs, targets = (
        stream.reshape(2, 6).T
        for stream in (network.inputs_for(symbols, bounds), symbols)
    )
    gradient, _ = network.gradient(inputs, targets, np.ones((TINY_SHAPE.hidden, 2)))

    def loss(delta):
        return (
            -Network(TINY_SHAPE, network.weights + delta)
            .log_likelihoods(symbols, bounds)
            .mean()
        )

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-6 for step in np.eye(len(gradient)) * 1e-6
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-7)


@pytest.mark.parametrize("extreme", [-1e3, 1e3])
def test_limit_outputs_keeps_log_likelihoods_finite(extreme):
    network = Network(TINY_SHAPE, np.full_like(Network(TINY_SHAPE).weights, extreme))
    network.to_member[:, 0] *= -1
    network.limit_outputs()
    assert np.isfinite(
        network.log_likelihoods(
            np.arange(TINY_SHAPE.symbols), np.array([0, TINY_SHAPE.symbols])
        )
    ).all()


def test_counts_are_exact_and_broadcast_scores_match_joined_scores(spark):
    rng = Random(0)
    training_texts = [
        *EDGE_CASE_TEXTS[::2],
        *(generate_zipf_text(rng, 80) for _ in range(60)),
    ]
    texts = [*EDGE_CASE_TEXTS, *training_texts[-5:], generate_zipf_text(rng, 20_000)]
    docs = with_conflicting_columns(documents(spark, texts), "token", "score", "rare")
    training_docs = (
        documents(spark, training_texts).coalesce(1).sortWithinPartitions("doc_id")
    )
    joined_scores, broadcast_scores = (
        collect_by_id(
            score_documents(
                docs,
                train_model(
                    training_docs,
                    replace(SMALL_SETTINGS, passes=1, broadcast_tokens=limit),
                ),
            )
        )
        for limit in (100, 10**6)
    )
    counts = Counter(token for text in training_texts for token in tokens(text))
    for doc_id, text in enumerate(texts):
        row, frequencies = joined_scores[doc_id], [
            counts[token] for token in tokens(text)
        ]
        assert (row["n_tokens"], row["n_known"]) == (
            len(frequencies),
            np.count_nonzero(frequencies),
        )
        assert row["train_tokens"] == counts.total()
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in frequencies
        )
        assert row["base_score"] == pytest.approx(base_score, rel=1e-12)
        assert -math.inf < row["score"] < 0
        assert row == pytest.approx(broadcast_scores[doc_id])


def test_model_learns_word_order_and_language_context(spark):
    rng = Random(1)

    def generate_text():
        """Generate sequentially numbered words in one of two synthetic languages, alternating with "and"."""
        stem, start = rng.choice("ab"), rng.randrange(10)
        return " ".join(f"{stem}{(start + step) % 10} and" for step in range(30))

    model = train_model(
        documents(spark, [generate_text() for _ in range(1500)]), SMALL_SETTINGS
    )
    held_out = [generate_text() for _ in range(20)]
    shuffled = [" ".join(rng.sample(text.split(), 60)) for text in held_out]
    scores = collect_by_id(
        score_documents(documents(spark, held_out + shuffled), model)
    )
    for doc_id in range(20):
        # A bigram model could do no better than probability 1/20 for each of the 30 numbered words.
        assert (
            scores[doc_id]["score"]
            > 15 * math.log10(1 / 20)
            > scores[doc_id]["base_score"]
        )
        assert scores[doc_id + 20]["score"] < scores[doc_id + 20]["base_score"]


def test_model_trained_on_empty_input_scores_duplicate_rows_and_null_ids(spark):
    model = train_model(documents(spark, []), replace(SMALL_SETTINGS, passes=1))
    rows = collect_rows(
        score_documents(documents(spark, ["a b"] * 3, ids=[1, 1, None]), model)
    )
    assert Counter(row["doc_id"] for row in rows) == {1: 2, None: 1}
    assert {
        (row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"])
        for row in rows
    } == {(3, 0, 0, 0)}
    assert [row["score"] for row in rows] == pytest.approx([0] * 3, abs=0.01)
