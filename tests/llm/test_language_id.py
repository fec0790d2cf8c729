"""Test Viterbi decoding against brute force, mixed-language span detection, and held-out accuracy."""

from itertools import pairwise, product

import numpy as np

from rentledger.llm.language_id import LanguageIdentifier, viterbi
from rentledger.llm.queries import document_languages
from rentledger.llm.tables import read_corpus_table
from tests.llm.corpora import documents, generate_text

SYLLABLES = {"aa": "ba de fi go", "bb": "str ump wyx olk", "cc": "да не ли го"}


def identify_languages(model, docs):
    return [
        row.found
        for row in docs.orderBy("doc_id")
        .select(model.identify("text").alias("found"))
        .collect()
    ]


def test_viterbi_matches_brute_force():
    lengths = np.array([3, 0, 7, 1, 7, 5, 0])
    scores = np.random.default_rng(0).normal(size=(lengths.sum(), 3))
    offsets = np.cumsum(lengths)[:-1]
    for doc_scores, labels in zip(
        np.split(scores, offsets), np.split(viterbi(scores, lengths, 0.8), offsets)
    ):
        paths = list(product(range(3), repeat=len(doc_scores)))
        path_scores = [
            sum(row[k] for row, k in zip(doc_scores, p))
            - 0.8 * sum(a != b for a, b in pairwise(p))
            for p in paths
        ]
        assert tuple(labels) == paths[np.argmax(path_scores)]


def test_detects_spans_in_mixed_language_texts(spark):
    train_rows = [
        (seed, generate_text(seed, 50, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(5)
    ]
    model = LanguageIdentifier.fit(documents(spark, train_rows))
    a, b, c = (
        generate_text(9, n_words, SYLLABLES[lang])
        for lang, n_words in (("aa", 40), ("bb", 10), ("cc", 1))
    )
    texts = [f"{a} {b} 1 2 {b}", f"{a} ol {a}", f"{a} {c} {a}", "щ", "日本語"]
    mixed, noisy, quoted, unseen_letter, unknown_script = identify_languages(
        model, documents(spark, texts)
    )
    assert list(map(tuple, mixed.spans)) == [(0, 40, "aa"), (40, 22, "bb")]
    assert mixed.lang == "aa" and 0.5 < mixed.score < 0.7
    assert list(map(tuple, noisy.spans)) == [(0, 81, "aa")]
    assert list(map(tuple, quoted.spans)) == [
        (0, 40, "aa"),
        (40, 1, "cc"),
        (41, 40, "aa"),
    ]
    assert unseen_letter.lang == "cc" and unknown_script.lang in SYLLABLES


def test_held_out_accuracy(spark, sample_tables):
    docs = read_corpus_table(spark, sample_tables, "documents")
    predictions_df = document_languages(spark, sample_tables).join(docs, "doc_id")
    assert (
        predictions_df.where("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.98
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    model = LanguageIdentifier.fit(odd_docs)
    for text, prediction in odd_docs.select("text", model.identify("text")).collect():
        if any(map(str.isalpha, text or "")):
            assert prediction.lang in ("aa", "bb") and 0 < prediction.score <= 1
        else:
            assert tuple(prediction) == ("und", 0, [])
    assert identify_languages(model, no_docs) == []
    assert {
        prediction.lang
        for prediction in identify_languages(LanguageIdentifier.fit(no_docs), odd_docs)
    } == {"und"}
