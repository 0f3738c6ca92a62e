"""Test the forward algorithm against brute-force segmentation, and held-out accuracy on synthetic languages."""

import math
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from lakewright.llm.language import (
    Lattice,
    build_trie,
    fit_language_models,
    filter_by_language,
    log_likelihoods,
)
from tests.llm.support import EDGE_CASE_ROWS, generate_random_text, documents
from tests.support import assert_rows, collect_rows, values

VOCABULARY = [
    *(bytes([byte]) for byte in range(256)),
    b"ab",
    b"ba",
    b"abab",
    b" a",
    b" ab",
    "é".encode(),
    b"ka",
    b"ak",
]
# The first two languages use the same letters, so only multi-character tokens distinguish them.
SYLLABLES = {"ab": ["ab", "ak"], "ba": ["ba", "ka"], "zz": ["zé", "ro", "森"]}


def iter_segmentations(text: bytes) -> Iterator[list[int]]:
    if not text:
        yield []
    for token_id, token in enumerate(VOCABULARY):
        if text.startswith(token):
            yield from (
                [token_id, *rest] for rest in iter_segmentations(text[len(token) :])
            )


def test_likelihood_sums_over_all_segmentations():
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(VOCABULARY)), 3).T
    texts = ["ababab ab aé", "", "ABAB  aba\nb", " "]
    expected = [
        sum(
            probabilities[token_ids].prod(axis=0)
            for token_ids in iter_segmentations(text.lower().encode())
        )
        for text in texts
    ]
    actual = log_likelihoods(
        pa.array(texts), build_trie(VOCABULARY), np.log(probabilities)
    )
    assert actual == pytest.approx(np.log(expected))


def test_expected_counts_weight_segmentations_by_probability():
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(VOCABULARY)))
    word_counts = {b" ababa": 3, b"kak": 1}
    expected = np.zeros(len(VOCABULARY))
    for word, count in word_counts.items():
        total = sum(
            probabilities[token_ids].prod() for token_ids in iter_segmentations(word)
        )
        for token_ids in iter_segmentations(word):
            np.add.at(
                expected, token_ids, count * probabilities[token_ids].prod() / total
            )
    lattice = Lattice(pa.array(list(word_counts)), build_trie(VOCABULARY))
    assert lattice.expected_counts(
        np.log(probabilities), np.array([3, 1])
    ) == pytest.approx(expected)


def test_very_long_word_does_not_underflow():
    actual = log_likelihoods(
        pa.array(["z" * 20_000]),
        build_trie(VOCABULARY),
        np.full((len(VOCABULARY), 1), math.log(0.01)),
    )
    assert actual[0, 0] == pytest.approx(20_000 * math.log(0.01))


@pytest.fixture(scope="module")
def models():
    rng = random.Random(5)
    rows = [
        (n, generate_random_text(rng, SYLLABLES[lang], 30), lang)
        for n, lang in enumerate(list(SYLLABLES) * 40)
    ]
    return fit_language_models(
        documents(*rows, (-1, None, "ab"), (None, "", "ba"), (-2, "abab", None)),
        VOCABULARY,
        25,
    )


def test_identifies_held_out_documents_from_full_text(models):
    rng = random.Random(6)
    rows = [
        (n, generate_random_text(rng, SYLLABLES[lang], 8), lang)
        for n, lang in enumerate(list(SYLLABLES) * 30)
    ]
    rows.append(
        (
            99,
            generate_random_text(rng, SYLLABLES["ab"], 2000)
            + " "
            + generate_random_text(rng, SYLLABLES["zz"], 30_000),
            "zz",
        )
    )
    for lang, prediction in collect_rows(
        documents(*rows).select("lang", models.identify("text"))
    ):
        assert prediction["lang"] == lang and 0.9 < prediction["score"] <= 1


def test_texts_without_letters_are_undetermined_and_rejected(models):
    docs = documents(*EDGE_CASE_ROWS, (8, "12 + 3 = 15!"))
    for doc_id, prediction in collect_rows(
        docs.select("doc_id", models.identify("text"))
    ):
        assert (prediction == {"lang": "und", "score": 0}) == (doc_id in (1, 2, 3, 8))
    assert_rows(
        filter_by_language(docs, models, min_score=0),
        docs.filter("doc_id IS NULL OR doc_id BETWEEN 4 AND 7"),
    )
    multilingual_docs = documents((1, "zéro"), (2, "abab ak"), (3, "q"))
    assert values(
        filter_by_language(multilingual_docs, models, languages=["zz"]), "doc_id"
    ) == [1]


def test_unseen_language_scores_low_and_is_rejected(models):
    rng = random.Random(7)
    unseen_texts = [
        generate_random_text(rng, syllables, 200)
        for syllables in (["жи", "ло", "ну"], ["qu", "ix", "em", "ab"])
    ]
    docs = documents(
        *enumerate(
            [
                *unseen_texts,
                generate_random_text(rng, SYLLABLES["ab"], 200) + " жило quix",
            ]
        )
    )
    predictions = dict(collect_rows(docs.select("doc_id", models.identify("text"))))
    assert all(
        predictions[doc_id]["lang"] in SYLLABLES and predictions[doc_id]["score"] < 0.01
        for doc_id in (0, 1)
    )
    assert values(filter_by_language(docs, models), "doc_id") == [2]


def test_handles_ties_and_empty_training_set():
    docs = documents((1, "ab", "second"), (2, "ab", "first"))
    assert (
        values(docs.select(fit_language_models(docs, VOCABULARY).identify("text")))
        == [{"lang": "first", "score": 0.5}] * 2
    )
    empty_models = fit_language_models(documents(), VOCABULARY)
    assert values(docs.select(empty_models.identify("text")["lang"])) == ["und", "und"]
    assert (
        filter_by_language(docs, empty_models).isEmpty()
        and filter_by_language(documents(), empty_models).isEmpty()
    )
