"""Test text statistics and k-NN scores against reference implementations, and learned rules against ground truth."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentledger.llm.decision_list import DecisionList
from rentledger.llm.quality_neighbours import NeighbourClassifier, predict_knn_scores
from rentledger.llm.quality_rules import QualityRules
from rentledger.llm.queries import quality_scores
from rentledger.llm.tables import in_fold, sample_labelled_docs, read_corpus_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    split_words,
)


def evaluate_base_rules(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    stats = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
    )
    return doc_id, *stats, failed, not failed, None


def test_applies_only_base_rules_without_labels(spark, odd_docs, no_docs, no_labels):
    texts = [
        "a b\n\n \n \na b\na b \na b\r\n<a|b> 5$",
        "x " * 5,
        "x " * 6,
        generate_text(1, 9),
        generate_text(1, 10),
    ]
    texts += [
        f"a b c d e {generate_text(2, n_words)} a b c d e" for n_words in (39, 40)
    ] + ["a b c d e A b c d e"]
    rules = QualityRules.fit(no_docs, no_labels)
    for docs, rows in (
        (documents(spark, texts), enumerate(texts)),
        (odd_docs, EDGE_CASE_ROWS),
        (no_docs, []),
    ):
        assert sort_rows(rules.judge(docs).collect()) == sort_rows(
            evaluate_base_rules(*r[:2]) for r in rows
        )


def test_decision_list_recovers_rules_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    true_labels = (features[:, 0] > 0.8) | (features[:, 1] <= 0.3) & (
        features[:, 2] > 0.6
    )
    noisy_labels = true_labels ^ (rng.random(3000) < 0.02)
    model = DecisionList.fit(
        dict(zip("abc", features[:2000].T)),
        noisy_labels[:2000],
        max_rules=12,
        max_conditions=4,
    )
    held_out_df = spark.createDataFrame(
        features[2000:].tolist(), "a double, b double, c double"
    )
    matches = [
        match
        for (match,) in held_out_df.select(model.first_match(F.struct("*"))).collect()
    ]
    held_out_rows = [dict(zip("abc", row)) for row in features[2000:]]
    assert matches == [
        next((str(rule) for rule in model.rules if rule.holds(row)), None)
        for row in held_out_rows
    ]
    assert (
        np.mean([match is not None for match in matches] == true_labels[2000:]) > 0.97
    )


def test_learned_rules_held_out_accuracy(spark, sample_tables):
    docs, labels = (
        read_corpus_table(spark, sample_tables, table)
        for table in ("documents", "labels")
    )
    predictions_df = (
        QualityRules.fit(docs, labels.where(~in_fold(0, 3)))
        .judge(docs)
        .join(labels, "doc_id")
    )
    held_out_df = predictions_df.where(in_fold(0, 3) & ~predictions_df.base_failed)
    assert held_out_df.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.98


def test_knn_scores_match_brute_force_including_ties():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-2, 3, (3400, 4))
    vectors = np.round(
        2048 * vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    )
    queries = vectors[:400]
    examples = vectors[400:]
    labels = rng.integers(0, 2, 3000)
    expected = []
    for cosines in queries @ examples.T / 2048**2:
        is_neighbour = (cosines >= np.sort(cosines)[-9]) & (cosines > 0)
        expected.append(
            np.average(
                labels[is_neighbour], weights=(1.01 - cosines[is_neighbour]) ** -2
            )
            if is_neighbour.any()
            else 0
        )
    assert predict_knn_scores(
        queries.astype(np.float32), examples.astype(np.float32), labels, 9
    ) == pytest.approx(expected)


def test_knn_held_out_accuracy(spark, sample_tables):
    scored_df = quality_scores(spark, sample_tables).join(
        read_corpus_table(spark, sample_tables, "labels"), "doc_id"
    )
    assert (
        scored_df.where("held_out")
        .selectExpr("avg(int(predicted = quality))")
        .first()[0]
        > 0.95
    )


def test_sample_selects_labelled_docs_with_smallest_id_hashes(spark):
    df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'text' AS text", "int(id % 2) AS quality"
    )
    expected = df.orderBy(F.xxhash64("doc_id")).take(40)
    assert sort_rows(
        sample_labelled_docs(df, df, "quality", 40).collect()
    ) == sort_rows(expected)


def test_handles_edge_case_and_empty_labels(odd_docs, odd_labels, no_docs, no_labels):
    assert QualityRules.fit(odd_docs, odd_labels).judge(odd_docs).count() == len(
        EDGE_CASE_ROWS
    )
    model = NeighbourClassifier.fit(odd_docs, odd_labels)
    scores = odd_docs.select("text", model.score("text")).collect()
    assert all(0 <= score <= bool(split_words(text)) for text, score in scores)
    assert no_docs.select(model.score("text")).collect() == []
    assert set(
        odd_docs.select(
            NeighbourClassifier.fit(no_docs, no_labels).score("text")
        ).collect()
    ) == {(0,)}
