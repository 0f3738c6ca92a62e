"""Test the network against the GRU equations and finite differences, and scores against reference token counts."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakewright.llm.recurrent import EOS_ID, Network, frequency_class_bounds
from lakewright.llm.scoring import ModelSpec, score_documents
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, documents
from tests.support import assert_rows, collect_rows, values

BOUNDS, WIDTH = np.array([0, 1, 2, 5, 9]), 3


def make_random_network() -> Network:
    return Network(
        BOUNDS,
        WIDTH,
        np.random.default_rng(0).normal(size=len(Network(BOUNDS, WIDTH).weights)),
    )


def compute_reference_score(network: Network, tokens: list[int]) -> float:
    state, log_likelihood = np.zeros(WIDTH), 0.0
    for previous, token in zip([EOS_ID, *tokens], tokens):
        input_proj = (
            network.from_input @ [*network.embedding[:, previous], 1]
        ).reshape(3, WIDTH)
        hidden_proj = (network.from_state @ [*state, 1]).reshape(3, WIDTH)
        reset_gate, update_gate = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update_gate * state + (1 - update_gate) * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        )
        class_scores = np.exp(network.to_class @ [*state, 1])
        token_scores = np.exp(network.to_token @ [*state, 1])
        class_id = network.classes[token]
        log_likelihood += math.log(
            class_scores[class_id]
            / class_scores.sum()
            * token_scores[token]
            / token_scores[network.classes == class_id].sum()
        )
    return log_likelihood


def test_hidden_state_carries_across_windows():
    rng = random.Random(7)
    network = make_random_network()
    docs = [
        [*rng.choices(range(1, 9), k=length), EOS_ID]
        for length in (9000, 0, *rng.choices(range(30), k=600))
    ]
    actual = network.log_likelihoods(
        np.concatenate(docs), np.cumsum([0, *map(len, docs)])
    )
    assert actual == pytest.approx(
        [compute_reference_score(network, doc) for doc in docs]
    )


def test_gradient_matches_finite_differences():
    network = make_random_network()
    rng = np.random.default_rng(1)
    window = (
        rng.integers(9, size=(6, 4)),
        rng.integers(9, size=(6, 4)),
        rng.normal(size=(WIDTH, 4)),
    )

    def compute_loss(step: np.ndarray) -> float:
        return Network(BOUNDS, WIDTH, network.weights + step).backpropagate(*window)[0]

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(network.weights))
    ]
    assert network.backpropagate(*window)[1] == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_untrained_network_matches_unigram_model():
    frequencies = np.array([5, 50, *range(40, 0, -1)], float)
    network = Network.untrained(
        frequencies, frequency_class_bounds(frequencies, singles=2), 4
    )
    tokens = np.array([7, 1, 41, 2, EOS_ID])
    expected = np.log(frequencies[tokens] / frequencies.sum()).sum()
    assert network.log_likelihoods(tokens, np.array([0, 5])) == pytest.approx(
        [expected], rel=1e-5
    )


def test_edge_case_scores_are_independent_of_broadcast_size(no_broadcast):
    tokens = [
        [*(row[1] or "").encode().lower().split(), None] for row in EDGE_CASE_ROWS
    ]
    counts = Counter(
        token
        for row, doc_tokens in zip(EDGE_CASE_ROWS, tokens)
        if row[0] not in (5, None)
        for token in doc_tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            row[0],
            row[0] in (5, None),
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            counts.total(),
        )
        + (
            sum(
                math.log10((counts[token] + 0.5) / smoothed_total)
                for token in doc_tokens
            ),
        )
        for row, doc_tokens in zip(EDGE_CASE_ROWS, tokens)
    ]
    small_broadcast_df, large_broadcast_df = (
        score_documents(
            documents(*EDGE_CASE_ROWS).repartition(num_partitions),
            F.col("doc_id") != 5,
            ModelSpec(20, 4, 10_000, broadcast_words),
        )
        for num_partitions, broadcast_words in ((1, 20), (3, 5000))
    )
    assert_rows(small_broadcast_df.drop("score"), expected)
    assert_rows(small_broadcast_df, large_broadcast_df)
    assert small_broadcast_df.filter("score < 0").count() == len(EDGE_CASE_ROWS)


def test_model_learns_word_order_from_training_rows_only():
    rng = random.Random(8)
    sequences = [
        [f"n{(start + step) % 30}" for step in range(80)]
        for start in rng.choices(range(30), k=600)
    ]
    texts = [" ".join(words) for words in (*sequences, rng.sample(sequences[0], 80))]

    def score_held_out_pair(*extra_rows: tuple) -> list[tuple]:
        docs = documents(*enumerate(texts), *extra_rows)
        scored = score_documents(
            docs, F.col("doc_id") < 599, ModelSpec(shard_tokens=15_000)
        )
        return collect_rows(
            scored.filter("doc_id IN (599, 600)").orderBy("doc_id"),
            "base_score",
            "score",
        )

    (baseline, ordered_score), (_, shuffled_score) = scores = score_held_out_pair()
    assert ordered_score > baseline / 5 and shuffled_score < baseline
    assert np.array(score_held_out_pair((700, "n3 n2 n1 " * 5000))) == pytest.approx(
        np.array(scores), rel=1e-4
    )


def test_order_of_words_without_dedicated_ids_affects_score():
    rng = random.Random(9)
    sequences = [
        [f"n{(start + step) % 30}" for step in range(80)]
        for start in rng.choices(range(30), k=600)
    ]
    texts = [
        "the " * 5 + " ".join(words)
        for words in (*sequences, rng.sample(sequences[-1], 80))
    ]
    scored = score_documents(
        documents(*enumerate(texts)), F.col("doc_id") < 599, ModelSpec(named_words=1)
    )
    held_out_df = scored.filter("doc_id >= 599").orderBy("doc_id")
    (baseline, ordered_score), (shuffled_baseline, shuffled_score) = collect_rows(
        held_out_df, "base_score", "score"
    )
    assert (
        baseline == pytest.approx(shuffled_baseline)
        and ordered_score > baseline / 5
        and shuffled_score < baseline
    )


def test_all_unseen_words_score_identically():
    docs = documents(
        (0, LONG_TEXT),
        *[(doc_id, f"word996 new{doc_id} word2") for doc_id in range(1, 40)],
    )
    scored = score_documents(
        docs, F.col("doc_id") == 0, ModelSpec(named_words=5, broadcast_words=5)
    )
    scores = values(scored.filter("held_out"), "score")
    assert scores == pytest.approx([scores[0]] * 39, rel=1e-5)


def test_class_factored_scores_match_baseline_before_training(monkeypatch):
    monkeypatch.setattr("lakewright.llm.scoring._train", lambda *_: None)
    scored = score_documents(
        documents(*EDGE_CASE_ROWS),
        F.col("doc_id") != 5,
        ModelSpec(named_words=20, broadcast_words=99),
    )
    scores, baselines = zip(*collect_rows(scored, "score", "base_score"))
    assert scores == pytest.approx(baselines, rel=1e-5)


def test_handles_empty_training_set():
    scored = score_documents(documents((1, "a b"), (2, None)), F.lit(False))
    assert_rows(
        scored.drop("score"), [(1, True, 3, 0, 0, 0.0), (2, True, 1, 0, 0, 0.0)]
    )
    assert all(
        score == pytest.approx(n * math.log10(0.5))
        for n, score in collect_rows(scored, "n_tokens", "score")
    )
    assert score_documents(documents(), F.lit(True)).isEmpty()
