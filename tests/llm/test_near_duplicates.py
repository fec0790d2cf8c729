"""Test signatures against exact similarities and near-duplicate clusters against an all-pairs comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rentledger.llm.components import connected_components
from rentledger.llm.darts import WeightedJaccard, WeightedSets, compute_signatures
from rentledger.llm.near_duplicates import NearDuplicateDetector
from tests.llm.corpora import (
    documents,
    replace_random_words,
    sort_rows,
    generate_text,
    split_words,
)


def shingle_weights(text):
    words = split_words((text or "").lower())
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def weighted_jaccard(left, right):
    intersection = sum(
        min(weight, right.get(shingle, 0)) for shingle, weight in left.items()
    )
    return intersection / (sum(left.values()) + sum(right.values()) - intersection)


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[endpoint] for endpoint in edge)
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def test_signature_match_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(0)
    weights = rng.uniform(0.05, 6, 40) * rng.uniform([[1], [0.8], [0.1]], 1, (3, 40))
    sets = WeightedSets(
        np.tile(np.arange(40, dtype=np.uint64), 3), weights.ravel(), np.full(3, 40)
    )
    signatures = compute_signatures(sets, 8192)
    for i in (1, 2):
        expected = (
            np.minimum(weights[0], weights[i]).sum()
            / np.maximum(weights[0], weights[i]).sum()
        )
        assert (signatures[0] == signatures[i]).mean() == pytest.approx(
            expected, abs=0.02
        )
    assert signatures.all()
    assert (compute_signatures(sets.take(np.array([2])), 8192) == signatures[2]).all()


def test_similarities_are_exact():
    text = generate_text(1, 60)
    texts = [
        text,
        replace_random_words(text, 2, 2).upper(),
        f"{text} {text}",
        "a b",
        "A\nb",
        "b a",
        "",
        "a " * 30,
        "a " * 9,
    ]
    jaccard = WeightedJaccard(WeightedSets.of_shingles(pa.array(texts), 5))
    for i, left in enumerate(texts):
        expected = [
            weighted_jaccard(shingle_weights(left), shingle_weights(right))
            for right in texts
        ]
        assert jaccard.between(i, np.arange(len(texts))) == pytest.approx(expected)


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (7, 7),
        (900, 901),
        (901, 900),
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (node, root) for node, root in roots.items() if node != root
    )


@pytest.mark.parametrize(
    "finder",
    [
        NearDuplicateDetector(),
        NearDuplicateDetector(bands=12, band_size=1, tile_bytes=20_000),
    ],
)
def test_clusters_match_all_pairs_comparison(spark, finder):
    texts = [generate_text(seed, 100) for seed in range(10)]
    texts += [
        replace_random_words(texts[0], seed, 1 + seed % 4) for seed in range(50)
    ] + [texts[1]] * 20
    texts += [
        f"{texts[2]} {generate_text(seed, 10 + seed % 30)}" for seed in range(100, 130)
    ]
    for seed in range(12):
        texts.append(replace_random_words(texts[-1], seed, 2))
    random.Random(0).shuffle(texts)
    weights = list(map(shingle_weights, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if weighted_jaccard(weights[a], weights[b]) >= 0.8
    ]
    assert dict(
        finder.classes(documents(spark, texts)).collect()
    ) == find_connected_components(range(len(texts)), edges)


def test_edge_case_deduplication_preserves_columns_and_drops_only_blank_duplicates(
    odd_docs,
):
    deduplicated_df = NearDuplicateDetector().drop(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert sort_rows(deduplicated_df.collect()) == sort_rows(
        row for row in odd_docs.collect() if row.doc_id not in (2, 3)
    )


def test_empty_input_returns_no_clusters(no_docs):
    assert NearDuplicateDetector().classes(no_docs).collect() == []
