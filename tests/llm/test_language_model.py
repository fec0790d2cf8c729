"""Test language model gradients, probabilities and counts against reference values, and held-out likelihood."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rentledger.llm.language_model import LanguageModel
from rentledger.llm.log_bilinear import LogBilinear
from rentledger.llm.queries import language_model_scores
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, split_words


def tokens(text):
    return [word.encode().lower().decode() for word in split_words(text)] + [""]


def compute_logits(network, prev2, prev1):
    context_vector = np.append(
        1, (network.weights[0, prev2] + network.weights[1, prev1])[1:]
    )
    return network.weights[2, :-1] @ context_vector


def softmax(network, prev2, prev1):
    odds = network.noise * np.exp(compute_logits(network, prev2, prev1))
    return odds / odds.sum()


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.5, (3, 7, 4))
    weights[:2, :, 0] = 0
    return LogBilinear(rng.dirichlet(np.ones(6)), weights)


def test_probabilities_match_softmax(network):
    trigrams = np.array(list(np.ndindex(7, 7, 6)))
    actual = np.exp(network.log_probabilities(trigrams, network.log_normalisers()))
    assert actual == pytest.approx(
        np.concatenate([softmax(network, *context) for context in np.ndindex(7, 7)])
    )


def test_nce_gradient_matches_finite_differences(network):
    trigrams = np.array([[6, 6, 1], [6, 1, 2], [1, 2, 2]])
    samples = np.array([[0, 2, 2], [5, 3, 1]])

    def objective(weights):
        total = 0
        for (prev2, prev1, target), noise in zip(trigrams, samples[[0, 0, 1]]):
            odds = (
                np.exp(
                    compute_logits(LogBilinear(network.noise, weights), prev2, prev1)
                )
                / 3
            )
            total += (
                np.log(odds[target] / (1 + odds[target])) - np.log1p(odds[noise]).sum()
            )
        return total

    steps = 1e-6 * np.eye(network.weights.size).reshape(-1, *network.weights.shape)
    expected = [
        (objective(network.weights + step) - objective(network.weights - step)) / 2e-6
        for step in steps
    ]
    assert network.gradient(trigrams, samples).ravel() == pytest.approx(
        expected, abs=1e-6
    )


def test_scores_match_reference_for_common_and_rare_tokens(spark):
    train_texts = [generate_text(seed, 40, "a B É c") for seed in range(30)] + [
        None,
        "w" * 100,
    ]
    eval_texts = [
        *train_texts[-4:],
        "aB ab Éa éa never",
        "",
        generate_text(77, 50, "a B d"),
    ]
    model = LanguageModel.fit(
        documents(spark, train_texts), own_symbols=8, shared_symbols=5, common_tokens=20
    )
    counts = Counter(token for text in train_texts for token in tokens(text))
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))

    def look_up_symbols(words):
        return model.symbols.look_up(pa.array(words))[1].tolist()

    mass = np.bincount(
        look_up_symbols(list(counts)), np.array(list(counts.values())) + 0.1, 13
    ) + 0.1 * (np.arange(13) >= 8)
    for row in model.score(documents(spark, eval_texts)).collect():
        doc_tokens = tokens(eval_texts[row.doc_id])
        history = [13, 13, *look_up_symbols(doc_tokens)]
        steps = zip(doc_tokens, history, history[1:], history[2:])
        trigram_probs = [
            softmax(model.network, a, b)[c] * (counts[token] + 0.1) / mass[c]
            for token, a, b, c in steps
        ]
        unigram_probs = [
            (counts[token] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))
            for token in doc_tokens
        ]
        assert (row.n_tokens, row.n_known) == (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
        )
        assert row.base_score == pytest.approx(
            sum(map(math.log10, unigram_probs)), abs=1e-9
        )
        assert row.score == pytest.approx(sum(map(math.log10, trigram_probs)), abs=1e-3)


def test_long_common_token_uses_local_lookup_and_is_distinct_from_variants(spark):
    long_token, variant, unseen = (
        f"é{'x' * 5000}{middle}{'y' * 5000}語" for middle in "abc"
    )
    model = LanguageModel.fit(
        documents(spark, [long_token] * 30 + [variant]),
        shared_symbols=5,
        common_tokens=1,
    )
    assert (
        model.symbols.counts.tolist() == [31, 30] and model.symbols.tokens.nbytes < 100
    )
    rows = (
        model.score(documents(spark, [long_token, variant, unseen]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_known for row in rows] == [2, 2, 1]
    expected = [math.log10((count + 0.1) * 31.1 / 62.4**2) for count in (30, 1, 0)]
    assert [row.base_score for row in rows] == pytest.approx(expected)


def test_context_distinguishes_frequent_words_with_same_prefix_and_suffix(spark):
    train_texts = ["left the taxing right the towing " * 50] * 600
    model = LanguageModel.fit(
        documents(spark, train_texts, partitions=1), own_symbols=4, shared_symbols=5
    )
    eval_texts = [
        "left the taxing",
        "left the towing",
        "right the towing",
        "right the taxing",
    ]
    scores = [
        row.score
        for row in model.score(documents(spark, eval_texts)).orderBy("doc_id").collect()
    ]
    assert scores[0] > scores[1] + 1 and scores[2] > scores[3] + 1
    assert model.symbol_mass.sum() == pytest.approx(
        model.train_tokens + 0.1 * (model.distinct_tokens + 5), abs=1e-6
    )


def test_probabilities_sum_to_one_for_large_vocabulary(network):
    rng = np.random.default_rng(1)
    offsets = rng.normal(0, 0.5, (5000, 4))
    large_network = LogBilinear(
        rng.dirichlet(np.ones(5006)), network.weights, rng.integers(3, 6, 5000), offsets
    )
    probs = np.exp(
        large_network.log_probabilities(
            np.array(list(np.ndindex(7, 7, 5006))), large_network.log_normalisers()
        )
    )
    assert probs.reshape(49, -1).sum(axis=1) == pytest.approx(1)


def test_held_out_likelihood_exceeds_unigram_baseline(spark, sample_tables):
    held_out = language_model_scores(spark, sample_tables).where("held_out").toPandas()
    assert (held_out.score > held_out.base_score).mean() > 0.9
    assert (
        held_out.score.sum() - held_out.base_score.sum()
    ) / held_out.n_tokens.sum() > 0.2


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    expected_lengths = Counter(
        (doc_id, len(tokens(text))) for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    for train_df, known_fraction in ((odd_docs, 1), (no_docs, 0)):
        model = LanguageModel.fit(train_df)
        rows = model.score(odd_docs).collect()
        assert Counter((row.doc_id, row.n_tokens) for row in rows) == expected_lengths
        assert all(
            row.n_known == known_fraction * row.n_tokens and -math.inf < row.score < 0
            for row in rows
        )
    assert model.score(no_docs).collect() == []
