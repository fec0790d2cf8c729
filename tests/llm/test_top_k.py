"""Test pruned top-k search against brute-force scoring of all pairs."""

import duckdb
import numpy as np
import pytest

from rentledger.llm.__main__ import main
from rentledger.llm.sql import NEAREST_VECTORS_SQL
from rentledger.llm.top_k import BlockMaxIndex, TopKSearch, quantise
from rentledger.session import overridden
from tests.llm.corpora import sort_rows, with_conflicting_columns


def brute_force_top_k(vectors, queries, k):
    for query_id, query in queries:
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in vectors
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize(
    "search", [TopKSearch(5), TopKSearch(5, block_size=3, shard_size=40, batch_size=7)]
)
def test_handles_ties_duplicates_and_mixed_dimensions(spark, search):
    vectors = list(
        enumerate(np.random.default_rng(0).integers(-2, 3, (150, 4)).tolist(), -20)
    )
    vectors += [(200 + i, [2, 2, -1, 0]) for i in range(70)] + [
        (301, []),
        (308, [9]),
        (315, [1] * 6),
    ]
    queries = [row for row in vectors if row[0] % 7 == 0]
    vectors_df = spark.createDataFrame(
        vectors + [(308, [9])], "vec_id bigint, vector array<int>"
    )
    result_df = search.search(
        vectors_df, vectors_df.where("vec_id % 7 = 0").toDF("query_id", "vector")
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force_top_k(vectors + [(308, [9])], queries, 5)
    )


def test_prunes_most_blocks_when_vectors_are_clustered_by_id():
    rng = np.random.default_rng(0)
    ids = np.arange(1600)
    vectors = np.repeat(rng.integers(-100, 100, (100, 12)), 16, axis=0) + rng.integers(
        -5, 5, (1600, 12)
    )
    index = BlockMaxIndex(ids, vectors, 16)
    _, top_ids, scores = index.top(vectors[::80], ids[::80], 5)
    rows = list(enumerate(vectors.tolist()))
    assert list(zip(top_ids, scores)) == [
        row[2:] for row in brute_force_top_k(rows, rows[::80], 5)
    ]
    assert index.visits < 0.05 * 20 * 100


@pytest.mark.parametrize("size", [2**24, 2**29])
def test_large_scores_do_not_lose_precision(size):
    vectors = size + np.random.default_rng(0).integers(-1, 2, (60, 8))
    ids = np.arange(60)
    _, top_ids, scores = BlockMaxIndex(ids, vectors, 4).top(vectors, ids, 5)
    rows = list(enumerate(vectors.tolist()))
    assert list(zip(top_ids.tolist(), scores.tolist())) == [
        row[2:] for row in brute_force_top_k(rows, rows, 5)
    ]


def test_ignores_invalid_vectors(spark):
    rows = [
        (1, [0.5, -0.001]),
        (2, [1.0, 1.0]),
        (None, [1.0]),
        (3, None),
        (4, [None, 1.0]),
    ]
    rows += [(5, [float("nan")]), (6, [float("-inf")]), (7, [1e30])]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    )
    vectors_df = vectors_df.withColumns(
        {"vector": quantise("embedding", 256), "query_id": vectors_df.vec_id}
    )
    assert sort_rows(TopKSearch(5).search(vectors_df, vectors_df).collect()) == [
        (1, 1, 2, 32512),
        (2, 1, 1, 32512),
    ]
    assert TopKSearch(5).search(vectors_df.limit(0), vectors_df).collect() == []
    assert TopKSearch(5).search(vectors_df, vectors_df.limit(0)).collect() == []


def test_cli_job_matches_reference_sql(spark, sample_tables, output):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_tables}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = conn.sql(NEAREST_VECTORS_SQL).fetchall()
    with overridden(spark, {"spark.sql.session.timeZone": "UTC"}):
        main(["nearest_vectors", "--input", sample_tables, "--output", output])
    assert sort_rows(spark.read.parquet(output).collect()) == sort_rows(expected)
