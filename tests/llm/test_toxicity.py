"""Tests for boosted trees, calibration, toxicity feature extraction and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from rentledger.llm.boosting import BoostedTrees, IsotonicCalibrator
from rentledger.llm.toxicity import FEATURES, Lexicon, ToxicityModel
from tests.llm.corpora import LABELS_SCHEMA, documents, generate_text, split_words


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 3))
    labels = ((features[:, 0] > 0.3) != (features[:, 1] > 0.6)).astype(int)
    model = BoostedTrees.fit(
        features[:2000], labels[:2000], trees=30, depth=3, learning_rate=0.3
    )
    assert ((model.margins(features[2000:]) > 0) == labels[2000:]).mean() > 0.96


def test_isotonic_calibration_matches_max_min_formula():
    rng = np.random.default_rng(0)
    scores = rng.integers(0, 12, 80)
    labels = rng.random(80) < scores / 12

    def positive_rate(low, high):
        return labels[(scores >= low) & (scores <= high)].mean()

    unique_scores = np.unique(scores)
    expected = [
        max(
            min(positive_rate(low, high) for high in range(score, 12))
            for low in range(score + 1)
        )
        for score in unique_scores
    ]
    assert IsotonicCalibrator.fit(scores, labels)(unique_scores) == pytest.approx(
        expected
    )


def test_features_detect_obfuscation_and_respect_document_boundaries():
    # The insults are synthetic test data.
    texts = ["YOU are an 1d10t!!", "moron one two three four five six you", ""]
    features = Lexicon(np.zeros(0, np.int64), np.zeros((6, 0))).features(
        pa.array(texts), np.zeros(3, int)
    )
    obfuscated_insult, distant_insult, _ = (
        dict(zip(FEATURES, row)) for row in features
    )
    rate_names = (
        "insult_density",
        "capital_word_rate",
        "exclamation_rate",
        "punctuation_run_rate",
        "obfuscation_rate",
    )
    assert [obfuscated_insult[name] for name in rate_names] == [0.25] * 5
    assert (
        obfuscated_insult["hits_near_second_person"],
        obfuscated_insult["obfuscated_hits"],
    ) == (1, 1)
    assert (
        distant_insult["lexicon_hits"],
        distant_insult["hits_near_second_person"],
    ) == (1, 0)
    assert not features[2].any()


def test_detects_unseen_forms_of_learned_stem_in_held_out_texts(spark):
    # "grumf" is a synthetic insult; no two texts use the same form of it.
    labels = [seed % 5 == 0 for seed in range(400)]
    texts = [
        f"{generate_text(seed, 5 + seed % 90)} {f'grumf{generate_text(-seed, 1)}' * is_toxic}"
        for seed, is_toxic in enumerate(labels)
    ]
    docs_df = documents(spark, texts)
    model = ToxicityModel.fit(
        docs_df,
        spark.createDataFrame(
            [(i, 1, int(labels[i])) for i in range(300)], LABELS_SCHEMA
        ),
    )
    held_out = (
        docs_df.where("doc_id >= 300").select("doc_id", model.score("text")).collect()
    )
    assert [
        doc_id for doc_id, score in held_out if (score >= 0.7) != labels[doc_id]
    ] == []


def test_handles_edge_case_rows_and_empty_input(
    odd_docs, odd_labels, no_docs, no_labels
):
    model = ToxicityModel.fit(odd_docs, odd_labels)
    scores = odd_docs.select("text", model.score("text")).collect()
    assert all(0 <= score <= bool(split_words(text)) for text, score in scores)
    assert no_docs.select(model.score("text")).collect() == []
    assert set(
        odd_docs.select(ToxicityModel.fit(no_docs, no_labels).score("text")).collect()
    ) == {(0,)}
